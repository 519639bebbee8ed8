"""Streaming event-time aggregations. Late rows always update their window, regardless of its age."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, window

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import DEFAULT_POLICY, Policy, is_fraud
from cartwarden.functions.text import null_as_false, is_non_empty
from cartwarden.plans.messages import score
from cartwarden.sources.tables import UpsertTable
from cartwarden.streaming.job import AggregatingJob

_HOUR_DDL = "hour_start timestamp_ntz, country string, deliveries bigint, alerts bigint, alert_amount bigint"
_BURST_DDL = "user_id string, window_start timestamp_ntz, checkout_count bigint, quantity_total bigint, voucher_checkouts bigint"
_SLOT_DDL = (
    "user_id string, slot_start timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, "
    "checkout_count bigint, quantity_total bigint, foreign_checkouts bigint"
)


def _time_window(length: timedelta, step: timedelta | None = None) -> Column:
    return window(
        "created_date",
        *(f"{int(span.total_seconds())} seconds" for span in (length, step or length)),
    )


def _filter_with_user_and_time(checkouts: DataFrame) -> DataFrame:
    return checkouts.filter(
        col("user_id").isNotNull() & col("created_date").isNotNull()
    )


class HourlyMonitor(AggregatingJob):
    """Aggregate deliveries and fraud alerts by order hour and country, including redeliveries."""

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY):
        super().__init__(
            spark,
            root,
            UpsertTable(spark, f"{root}/hours", _HOUR_DDL, ["hour_start", "country"]),
            policy,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            score(messages, self.policy)
            .groupBy(_time_window(timedelta(hours=1)), "country")
            .agg(
                count("*").alias("deliveries"),
                count_if(is_fraud()).alias("alerts"),
                total("amount", where=is_fraud()).alias("alert_amount"),
            )
            .withColumn("hour_start", col("window.start"))
        )


class BurstMonitor(AggregatingJob):
    """Detect sliding windows in which a user submitted at least `min_checkouts` checkouts."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: timedelta = timedelta(minutes=10),
        step: timedelta = timedelta(minutes=5),
        min_checkouts: int = 4,
    ):
        super().__init__(
            spark,
            root,
            UpsertTable(
                spark, f"{root}/bursts", _BURST_DDL, ["user_id", "window_start"]
            ),
        )
        self.length = length
        self.step = step
        self.min_checkouts = min_checkouts

    def transform(self, checkouts: DataFrame) -> DataFrame:
        # Counts only increase, so a window that passes the filter never needs to be retracted.
        return (
            _filter_with_user_and_time(checkouts)
            .groupBy("user_id", _time_window(self.length, self.step))
            .agg(
                count("*").alias("checkout_count"),
                total("quantity").alias("quantity_total"),
                count_if(is_non_empty("voucher_code")).alias("voucher_checkouts"),
            )
            .filter(col("checkout_count") >= self.min_checkouts)
            .withColumn("window_start", col("window.start"))
        )


class SessionTracker(AggregatingJob):
    """Sessionize each user's checkouts. Consecutive checkouts at most `gap` apart share a session.

    Spark's session window either needs a watermark or rewrites all sessions in every micro-batch. The stream
    instead aggregates into tumbling windows (slots) of length `gap`. All checkouts in a slot belong to the same
    session, so sessions are built by merging slots. The number of slots per user is bounded by the time range,
    regardless of checkout volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=30),
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(
            spark,
            root,
            UpsertTable(spark, f"{root}/slots", _SLOT_DDL, ["user_id", "slot_start"]),
            policy,
        )
        self.gap = gap

    def transform(self, checkouts: DataFrame) -> DataFrame:
        return (
            _filter_with_user_and_time(checkouts)
            .groupBy("user_id", _time_window(self.gap))
            .agg(
                F.min("created_date").alias("first_at"),
                F.max("created_date").alias("last_at"),
                count("*").alias("checkout_count"),
                total("quantity").alias("quantity_total"),
                count_if(self.policy.is_foreign()).alias("foreign_checkouts"),
            )
            .withColumn("slot_start", col("window.start"))
        )

    def result(self) -> DataFrame:
        """Return the current sessions. A late checkout can merge two previously separate sessions."""
        user_window = Window.partitionBy("user_id").orderBy("slot_start")
        continues_session = null_as_false(
            col("first_at") <= lag("last_at").over(user_window) + self.gap
        )
        return (
            self.table.read()
            .withColumn("opens_session", ~continues_session)
            .withColumn("session", count_if("opens_session").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("first_at").alias("session_start"),
                F.max("last_at").alias("session_end"),
                *(
                    F.sum(name).alias(name)
                    for name in (
                        "checkout_count",
                        "quantity_total",
                        "foreign_checkouts",
                    )
                ),
            )
            .drop("session")
        )
