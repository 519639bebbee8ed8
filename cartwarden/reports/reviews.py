"""Labels from manual review, and sampling of orders to review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, max_by, struct, xxhash64

from cartwarden.functions.rules import FRAUD, GENUINE
from cartwarden.operators.firsts import top_n_per_key
from cartwarden.operators.joins import add_optimizer_barrier
from cartwarden.reports.common import with_order_day


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return (order_id, confirmed) from each order's latest review with a `fraud` or `legit` outcome.

    `confirmed` is true if that review found fraud. Reviews with a null timestamp are treated as the oldest.
    """
    return (
        reviews.filter(col("outcome").isin("fraud", "legit"))
        .groupBy("order_id")
        .agg(
            max_by(col("outcome") == "fraud", struct("reviewed_at", "review_id")).alias(
                "confirmed"
            )
        )
    )


def join_labels(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join orders to their latest review label, dropping unlabelled orders."""
    return orders.join(get_latest_labels(reviews), "order_id")


def sample_unreviewed_orders(
    orders: DataFrame, reviews: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a sample of unreviewed orders stratified by day and status, with weights for estimating totals.

    Sampling is uniform within each stratum. It uses a hash of the order ID, so the result is deterministic
    regardless of row order or task retries.
    """
    stratum_keys = ["order_day", "status"]
    # The optimizer barrier makes both branches below read the same columns, so they reuse the anti-join's shuffle.
    unreviewed = add_optimizer_barrier(
        with_order_day(orders.filter(col("status").isin(FRAUD, GENUINE)))
        .select("order_id", *stratum_keys, "amount")
        .join(reviews.select("order_id").distinct(), "order_id", "left_anti")
    )
    sampled = top_n_per_key(
        unreviewed,
        stratum_keys,
        [xxhash64(lit(seed), "order_id"), "order_id"],
        per_stratum,
    )
    stratum_sizes = unreviewed.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *unreviewed.columns, "stratum_size", weight.alias("weight")
    )
