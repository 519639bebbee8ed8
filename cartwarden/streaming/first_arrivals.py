"""Jobs that deduplicate orders, keeping the first valid message regardless of how late a duplicate arrives.

Seen ids are stored in a table rather than in streaming state: they never expire, and Spark's built-in
deduplication would keep an arbitrary duplicate within a micro-batch instead of the first.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from cartwarden.functions.rules import DEFAULT_POLICY, Policy, is_fraud
from cartwarden.functions.times import to_utc_ntz
from cartwarden.operators.firsts import top_n_per_key
from cartwarden.operators.joins import prefilter_by_keys
from cartwarden.plans import marts
from cartwarden.plans.messages import decode, deduplicate_by_first_arrival, score
from cartwarden.plans.models import FACT_DDL, to_staging, with_product_details
from cartwarden.schemas import ORDER_FIELDS, ORDERS, PRODUCTS, to_ddl
from cartwarden.session import cached
from cartwarden.sources.compacting import CompactingTable
from cartwarden.sources.shop import TableSource
from cartwarden.sources.tables import AppendTable, UpsertTable
from cartwarden.streaming.job import InOrderJob

_COMMITS_PER_COMPACTION = 64


def _open_indexed_orders_table(
    spark: SparkSession, path: str, ddl: str
) -> CompactingTable:
    """Open an orders table that periodically indexes its ids to avoid a full scan in every batch."""
    return CompactingTable(
        spark, path, ddl, "order_id", compact_after=_COMMITS_PER_COMPACTION
    )


class OrderDeduplicator(InOrderJob):
    """Emit each order exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.orders = _open_indexed_orders_table(
            spark, f"{root}/orders", f"{to_ddl(ORDER_FIELDS)}, arrival_seq bigint"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode(messages).select(*self.orders.schema.names)

    def write(self, batch: DataFrame, commit_id: str) -> None:
        self.orders.insert_new(batch, "order_id", "arrival_seq", commit_id)

    def result(self) -> DataFrame:
        return self.orders.read()


class FactAppender(InOrderJob):
    """Enrich new orders with current product data and append them to a fact table partitioned by `order_day`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        masters: TableSource,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, root, policy)
        self.masters = masters
        self.known = _open_indexed_orders_table(
            spark, f"{root}/known_orders", "order_id string"
        )
        self.fact = AppendTable(
            spark, f"{root}/fact_orders", f"{FACT_DDL}, order_day date", ["order_day"]
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            score(messages, self.policy)
            .select("arrival_seq", *ORDERS.columns)
            .drop("voucher_code")
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        with cached(batch) as batch_size, self.known.unseen(
            deduplicate_by_first_arrival(batch), "order_id"
        ) as new_orders:
            products = prefilter_by_keys(
                self.masters.read(PRODUCTS), "product_id", batch, batch_size
            )
            enriched_orders = with_product_details(
                to_staging(new_orders, ORDERS), products, origin=batch
            )
            fact_rows = enriched_orders.withColumn(
                "order_day", to_date(to_utc_ntz(col("created_at")))
            )
            appended_rows = self.fact.append(
                fact_rows.hint("rebalance", "order_day"), commit_id
            )
        # Write the ids last so that a replayed micro-batch identifies the same orders as new.
        self.known.append(appended_rows, commit_id)

    def result(self) -> DataFrame:
        return self.fact.read().drop("order_day")


class SavingsTicker(InOrderJob):
    """Incrementally update the single-row savings summary with each micro-batch's new orders."""

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY):
        super().__init__(spark, root, policy)
        self.counted = _open_indexed_orders_table(
            spark,
            f"{root}/counted_orders",
            "order_id string, amount bigint, status string",
        )
        self.summary = UpsertTable(
            spark,
            f"{root}/summary",
            "total_saved_amount bigint, total_revenue bigint, total_transaction_value bigint, "
            "total_fraud_cases bigint, saved_rate_percentage double",
            keys=[],
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return score(messages, self.policy).select(
            "arrival_seq", *self.counted.schema.names
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        batch_totals = marts.aggregate_savings(
            self.counted.insert_new(batch, "order_id", "arrival_seq", commit_id)
        )
        partial_totals = batch_totals.unionByName(
            self.summary.read().select(*batch_totals.columns)
        )
        totals = partial_totals.agg(
            *(F.sum(name).alias(name) for name in batch_totals.columns)
        )
        self.summary.upsert(marts.with_saved_rate(totals), commit_id)

    def result(self) -> DataFrame:
        """Return the current summary, which has one row even before the first message arrives."""
        return (
            self.summary.read()
            if self.summary.commits()
            else marts.summarize_savings(self.counted.read())
        )


class RepeatOffenders(InOrderJob):
    """Add a user to the watch list when their fraud order count reaches `limit`.

    Each user's first `limit` fraud orders are stored as numbered strikes; later ones are ignored.
    """

    needs_total_order = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limit: int = 3,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, root, policy)
        self.limit = limit
        order_ddl = "user_id string, arrival_seq bigint, order_id string"
        strike_ddl = f"{order_ddl}, received_at timestamp_ntz, amount bigint"
        self.counted = _open_indexed_orders_table(
            spark, f"{root}/counted_orders", f"{strike_ddl}, status string"
        )
        self.strikes = AppendTable(
            spark, f"{root}/strikes", f"{strike_ddl}, strike int, fraud_amount bigint"
        )
        self.watch_list = AppendTable(
            spark,
            f"{root}/watch_list",
            f"{order_ddl}, listed_at timestamp_ntz, fraud_amount bigint",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return score(messages, self.policy).select(*self.counted.schema.names)

    def write(self, batch: DataFrame, commit_id: str) -> None:
        new_orders = self.counted.insert_new(
            batch, "order_id", "arrival_seq", commit_id
        )
        fraud_orders = new_orders.filter(is_fraud() & col("user_id").isNotNull()).drop(
            "status"
        )
        strikes = self.strikes.append(self._new_strikes(fraud_orders), commit_id)
        flagged_users = strikes.filter(col("strike") == self.limit).withColumnRenamed(
            "received_at", "listed_at"
        )
        self.watch_list.append(flagged_users, commit_id)

    def result(self) -> DataFrame:
        return self.watch_list.read()

    def _new_strikes(self, fraud_orders: DataFrame) -> DataFrame:
        existing_strikes = self.strikes.read().join(
            fraud_orders.select("user_id").distinct(), "user_id", "left_semi"
        )
        candidates = fraud_orders.withColumn("is_new", lit(True)).unionByName(
            existing_strikes.select(*fraud_orders.columns, lit(False).alias("is_new"))
        )
        sort_cols = ["is_new", "arrival_seq"]
        ranked_strikes = top_n_per_key(
            candidates, ["user_id"], sort_cols, self.limit, place="strike"
        )
        cumulative_window = Window.partitionBy("user_id").orderBy(*sort_cols)
        return ranked_strikes.withColumn(
            "fraud_amount", F.sum("amount").over(cumulative_window)
        ).filter("is_new")
