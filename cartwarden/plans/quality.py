"""Data quality checks on stored orders: referential integrity and validity of the fields the marts depend on."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from cartwarden.files import overwrite_table
from cartwarden.functions.rules import is_fraud, is_genuine
from cartwarden.functions.text import null_as_false, is_non_empty
from cartwarden.operators.joins import add_optimizer_barrier
from cartwarden.schemas import MASTERS, ORDERS, TableSpec
from cartwarden.session import run_concurrently
from cartwarden.sources.shop import TableSource
from cartwarden.workspace import Scratch


def _failure_conditions() -> dict[str, Column]:
    return {
        "user_known": col("user_id").isNull() | col("not_in_users"),
        "product_known": col("product_id").isNull() | col("not_in_products"),
        "voucher_known": col("not_in_vouchers"),
        "status_accepted": ~(is_fraud() | is_genuine()),
        "quantity_positive": ~null_as_false(col("quantity") > 0),
        "amount_positive": ~null_as_false(col("amount") > 0),
        "dated": col("created_date").isNull(),
    }


def find_failed_checks(source: TableSource, scratch: Scratch) -> DataFrame:
    """Return one row per order and failed check.

    Only the orders' distinct keys are joined to the master tables. The orphan keys are materialized so that Spark
    knows how small they are and broadcasts them, which avoids shuffling the orders.
    """
    orders = source.read(ORDERS)

    def find_orphan_keys(spec: TableSpec) -> DataFrame:
        # The barrier stops the optimizer from pushing the anti join below the aggregation.
        orphan_keys = add_optimizer_barrier(
            orders.select(spec.key).dropna().distinct()
        ).join(source.read(spec), spec.key, "left_anti")
        return scratch.keep(orphan_keys.withColumn(f"not_in_{spec.name}", lit(True)))

    unknown_users, unknown_products, unknown_vouchers = run_concurrently(
        orders.sparkSession, [partial(find_orphan_keys, spec) for spec in MASTERS]
    )
    voucher_orders = orders.filter(col("voucher_code") != "").join(
        unknown_vouchers, "voucher_code", "left"
    )
    flagged_df = voucher_orders.unionByName(
        orders.filter(~is_non_empty("voucher_code")), allowMissingColumns=True
    )
    flagged_df = flagged_df.join(unknown_users, "user_id", "left").join(
        unknown_products, "product_id", "left"
    )
    failed_check_names = array(
        *(when(condition, name) for name, condition in _failure_conditions().items())
    )
    return flagged_df.select(
        explode(failed_check_names).alias("check_name"), "order_id"
    ).filter(col("check_name").isNotNull())


def run_checks(source: TableSource, root: str) -> DataFrame:
    """Write the failing order ids to `failed_checks` and return one summary row per check, including passing checks."""
    check_names = list(_failure_conditions())
    with Scratch(source.read(ORDERS).sparkSession) as scratch:
        failures = overwrite_table(
            find_failed_checks(source, scratch), root, "failed_checks"
        )
    counts = failures.agg(
        *(count_if(col("check_name") == name).alias(name) for name in check_names)
    )
    return counts.unpivot([], check_names, "check_name", "failed_rows").select(
        "check_name",
        source.read(ORDERS).agg(count("*")).scalar().alias("checked_rows"),
        "failed_rows",
        (col("failed_rows") == 0).alias("passed"),
    )
