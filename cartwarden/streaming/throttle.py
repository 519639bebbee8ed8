"""Rate-limit alerts to at most one per user per cooldown period, to reduce noise in the alert channel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, struct

from cartwarden.functions.rules import DEFAULT_POLICY, Policy, is_fraud
from cartwarden.functions.times import to_epoch_micros
from cartwarden.operators.ordered import with_row_number
from cartwarden.operators.throttle import throttle_events
from cartwarden.plans.messages import score
from cartwarden.sources.tables import AppendTable, UpsertTable
from cartwarden.streaming.job import InOrderJob
from cartwarden.workspace import Scratch


class AlertThrottle(InOrderJob):
    """Send an alert only if it was received at least `cooldown` after the user's last sent alert.

    Suppressed alerts are counted but do not extend the cooldown. Alerts with a null user id share one cooldown.
    """

    needs_total_order = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cooldown: timedelta = timedelta(hours=1),
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, root, policy)
        self.quiet_micros = cooldown // timedelta(microseconds=1)
        self.outbox = AppendTable(
            spark,
            f"{root}/outbox",
            "arrival_seq bigint, order_id string, user_id string, held_before bigint",
        )
        self.quiet_periods = UpsertTable(
            spark,
            f"{root}/quiet_periods",
            "user_id string, open_at bigint, held bigint",
            ["user_id"],
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        alerts = score(messages, self.policy).filter(is_fraud())
        return alerts.select(
            "arrival_seq",
            "order_id",
            "user_id",
            to_epoch_micros(col("received_at")).alias("at"),
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        with Scratch(self.spark) as scratch:
            # Number each user's alerts so that the gap between two sent alerts gives the suppressed count.
            numbered_alerts = with_row_number(
                scratch.keep(batch), ["user_id"], ["arrival_seq"], "seq", scratch
            )
            # Wrap `user_id` in a struct to get a null-safe join key.
            alerts = scratch.keep(numbered_alerts).withColumn("key", struct("user_id"))
            user_state = scratch.keep(self._users(alerts))
            sent_alerts = throttle_events(
                alerts, user_state.select("key", "open_at"), self.quiet_micros, scratch
            )
            self.outbox.append(
                alerts.join(
                    self._with_held_counts(sent_alerts, user_state), ["key", "seq"]
                ),
                commit_id,
            )
            # Write the cooldown state last so that a replayed micro-batch starts from the same state.
            self.quiet_periods.upsert(
                self._next_quiet_periods(sent_alerts, user_state), commit_id
            )

    def result(self) -> DataFrame:
        return self.outbox.read()

    def _users(self, alerts: DataFrame) -> DataFrame:
        """Return the batch alert count, next allowed send time and suppressed count for each user in the batch."""
        batch_stats = alerts.groupBy("key").agg(
            count("*").alias("alerts"), F.min("at").alias("first_at")
        )
        stored_state = self.quiet_periods.read(matching=alerts).withColumn(
            "key", struct("user_id")
        )
        return batch_stats.join(stored_state, "key", "left").select(
            "key",
            "alerts",
            coalesce("open_at", "first_at").alias("open_at"),
            coalesce("held", lit(0)).alias("held"),
        )

    def _with_held_counts(
        self, sent_alerts: DataFrame, user_state: DataFrame
    ) -> DataFrame:
        # Each user has at most one sent alert per cooldown period, which bounds the window partition size.
        previous_seq = lag("seq").over(Window.partitionBy("key").orderBy("seq"))
        suppressed_count = col("seq") - coalesce(previous_seq, -col("held")) - 1
        return sent_alerts.join(user_state, "key").select(
            "key", "seq", suppressed_count.alias("held_before")
        )

    def _next_quiet_periods(
        self, sent_alerts: DataFrame, user_state: DataFrame
    ) -> DataFrame:
        last_sent = sent_alerts.groupBy("key").agg(
            F.max("seq").alias("sent_seq"), F.max("at").alias("sent_at")
        )
        return user_state.join(last_sent, "key", "left").select(
            "key.user_id",
            coalesce(col("sent_at") + self.quiet_micros, "open_at").alias("open_at"),
            (col("alerts") - coalesce("sent_seq", -col("held"))).alias("held"),
        )
