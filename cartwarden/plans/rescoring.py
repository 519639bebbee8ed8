"""Rescore historical orders with the current rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartwarden.files import overwrite_table
from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.session import run_concurrently


def find_verdict_changes(
    orders_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the orders whose stored status is null or differs from the policy's verdict."""
    verdicts_df = orders_df.select(
        "order_id",
        col("status").alias("old_status"),
        policy.status().alias("new_status"),
        policy.reasons().alias("reasons"),
    )
    return verdicts_df.filter(~col("old_status").eqNullSafe(col("new_status")))


def rescore(
    orders_df: DataFrame, root: str, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Write and return the rescored orders and an audit table of verdict changes. The input is not modified."""
    rescored_df, changes_df = run_concurrently(
        orders_df.sparkSession,
        [
            lambda: overwrite_table(
                orders_df.withColumn("status", policy.status()), root, "rescored_orders"
            ),
            lambda: overwrite_table(
                find_verdict_changes(orders_df, policy), root, "verdict_changes"
            ),
        ],
    )
    return rescored_df, changes_df
