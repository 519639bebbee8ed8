"""Order producer: price checkouts, withhold the invalid ones, and publish the rest as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from cartwarden import files
from cartwarden.functions.order_json import serialize_order
from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.functions.text import is_non_empty
from cartwarden.operators.joins import unseen_rows
from cartwarden.operators.ordered import with_row_number
from cartwarden.plans.master_keys import VIOLATION_FLAGS, with_violation_flags
from cartwarden.schemas import CHECKOUT_DDL, ORDER_COLUMNS, PRODUCTS, USERS
from cartwarden.sources.shop import TableSource
from cartwarden.sources.tables import AppendTable
from cartwarden.sources.topics import Topic

_REQUIRED_COLUMNS = ("order_id", "quantity", "base_price", "created_date")
JOURNAL_DDL = f"{CHECKOUT_DDL}, amount bigint, prescreen string, withheld_reason string"


class NoMasterDataError(RuntimeError):
    """Raised on an attempt to publish orders before users and products have been ingested."""


def with_prices(checkouts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add `gross`, `amount` and `prescreen`. Any voucher gives a flat 10% discount; `amount` is truncated toward zero."""
    # Divide before multiplying to compute 90% of any 64-bit integer without overflow or precision loss.
    discounted_amount = expr("gross div 10 * 9 + gross % 10 * 9 div 10")
    return (
        checkouts.withColumn(
            "gross", col("base_price").cast("bigint") * col("quantity")
        )
        .withColumn(
            "amount",
            when(is_non_empty("voucher_code"), discounted_amount).otherwise(
                col("gross")
            ),
        )
        .withColumn("prescreen", policy.prescreen())
    )


def _withheld_reason() -> Column:
    null_checks = [
        when(col(name).isNull(), f"missing_{name}") for name in _REQUIRED_COLUMNS
    ]
    return coalesce(*null_checks, *(when(col(flag), flag) for flag in VIOLATION_FLAGS))


def screen_checkouts(
    checkouts: DataFrame, masters: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Price and validate every checkout, setting `withheld_reason` to the first failed check, if any."""
    return screen_flagged_checkouts(with_violation_flags(checkouts, masters), policy)


def screen_flagged_checkouts(
    flagged_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Like `screen_checkouts`, but for checkouts that already have violation flags."""
    return (
        with_prices(flagged_df, policy)
        .withColumn("withheld_reason", _withheld_reason())
        .drop(*VIOLATION_FLAGS)
    )


def require_master_data(masters: TableSource) -> None:
    for spec in (USERS, PRODUCTS):
        if masters.read(spec).isEmpty():
            raise NoMasterDataError(
                f"there are no {spec.name}; ingest them before publishing orders"
            )


def get_withheld_checkouts(screened_df: DataFrame) -> DataFrame:
    return screened_df.filter(col("withheld_reason").isNotNull())


def to_messages(screened_df: DataFrame) -> DataFrame:
    valid_df = screened_df.filter(col("withheld_reason").isNull())
    return valid_df.select(
        col("checkout_seq").alias("arrival_seq"),
        "order_id",
        serialize_order().alias("value"),
    )


def publish_checkouts(
    checkouts: DataFrame,
    masters: TableSource,
    topic: Topic,
    root: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the valid checkouts and return the journal under `root`, which records each checkout's outcome.

    Checkouts already in the journal are skipped. If a run stops after writing the journal but before publishing,
    the next run publishes the pending commits, so the job is safe to rerun on a growing table.
    """
    spark = checkouts.sparkSession
    require_master_data(masters)
    journal = AppendTable(spark, f"{root}/journal", JOURNAL_DDL)
    with unseen_rows(checkouts, journal.read(), "checkout_seq") as new_checkouts:
        journal.append(screen_checkouts(new_checkouts, masters, policy))

    marker_dir = f"{root}/published"
    pending_commits = set(journal.commits()) - set(
        files.list_visible_entries(spark, marker_dir)
    )
    for commit in sorted(pending_commits):
        topic.publish(to_messages(journal.read(commit)), commit)
        files.make_directory(spark, f"{marker_dir}/{commit}")
    return journal.read()


def get_published_checkouts(messages: DataFrame, journal: DataFrame) -> DataFrame:
    """Join a topic's messages to their `amount` and `prescreen` values in the journal."""
    published_df = messages.select(col("arrival_seq").alias("checkout_seq"), "value")
    return published_df.join(journal, "checkout_seq").select(
        "checkout_seq", "order_id", "amount", "prescreen", "value"
    )


def to_replay_messages(orders: DataFrame) -> DataFrame:
    """Serialize stored orders as messages, numbered consecutively from 1 by `created_date` (nulls last), then by id."""
    sortable_df = orders.select(
        *ORDER_COLUMNS, col("created_date").isNull().alias("undated")
    )
    numbered_df = with_row_number(
        sortable_df, [], ["undated", "created_date", "order_id"], "arrival_seq"
    )
    return numbered_df.select(
        "arrival_seq", "order_id", serialize_order().alias("value")
    )
