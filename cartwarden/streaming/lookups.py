"""Jobs that join the order stream with master data and manual review outcomes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit

from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.functions.times import to_epoch_seconds
from cartwarden.operators.joins import prefilter_by_keys
from cartwarden.plans.master_keys import (
    VIOLATION_FLAGS,
    has_any_violation,
    with_violation_flags_as_of,
)
from cartwarden.plans.messages import decode, score
from cartwarden.schemas import MASTERS, REVIEW_DDL
from cartwarden.session import cached, run_concurrently
from cartwarden.sources.store import Store
from cartwarden.sources.tables import AppendTable
from cartwarden.streaming.job import StreamJob


class MasterKeyMonitor(StreamJob):
    """Record messages that reference a user, product or voucher that was not valid at arrival time."""

    def __init__(self, store: Store, root: str):
        super().__init__(store.spark, root)
        self.store = store
        flags_ddl = ", ".join(f"{flag} boolean" for flag in VIOLATION_FLAGS)
        self.violations = AppendTable(
            self.spark,
            f"{root}/violations",
            f"arrival_seq bigint, order_id string, {flags_ddl}",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode(messages).drop("quantity", "amount", "amount_text", "country")

    def write(self, batch: DataFrame, commit_id: str) -> None:
        with cached(batch) as batch_size:
            # Reread the store for each micro-batch; a stream-static join would miss rows ingested later.
            masters = {
                spec: prefilter_by_keys(
                    self.store.table(spec).read(), spec.key, batch, batch_size
                )
                for spec in MASTERS
            }
            flagged_orders = with_violation_flags_as_of(
                batch, masters, col("received_at")
            )
            self.violations.append(
                flagged_orders.filter(has_any_violation()), commit_id
            )

    def result(self) -> DataFrame:
        return self.violations.read()


class ReviewMatcher(StreamJob):
    """Join each delivery to its order's reviews made within `horizon` after it. Either side may arrive first.

    Both sides can be arbitrarily late, so they are stored in tables. This lets a skewed key (a frequently
    redelivered order) be split across tasks, whereas stream-stream join state would keep it in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        horizon: timedelta = timedelta(days=7),
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, root, policy)
        self.horizon = horizon
        self.deliveries = AppendTable(
            spark,
            f"{root}/deliveries",
            "arrival_seq bigint, order_id string, status string, received_at timestamp_ntz",
        )
        self.reviews = AppendTable(spark, f"{root}/reviews", REVIEW_DDL)
        self.matches = AppendTable(
            spark,
            f"{root}/matches",
            "arrival_seq bigint, review_id bigint, order_id string, status string, outcome string",
        )

    def transform(self, messages: DataFrame, reviews: DataFrame) -> DataFrame:
        deliveries = score(messages, self.policy).select(*self.deliveries.schema.names)
        return deliveries.unionByName(
            reviews.filter(col("reviewed_at").isNotNull()), allowMissingColumns=True
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        is_review = col("review_id").isNotNull()
        with cached(batch):
            new_deliveries, new_reviews, min_timestamp = run_concurrently(
                self.spark,
                [
                    lambda: self.deliveries.append(batch.filter(~is_review), commit_id),
                    lambda: self.reviews.insert_new(
                        batch.filter(is_review), "review_id", "reviewed_at", commit_id
                    ),
                    lambda: batch.agg(
                        F.min(coalesce("received_at", "reviewed_at")).cast("string")
                    ).first()[0],
                ],
            )
        # A literal bound enables predicate pushdown, so scans skip history too old to match any new row.
        lower_bound = lit(min_timestamp).cast("timestamp_ntz")
        reviews = self.reviews.read().filter(col("reviewed_at") >= lower_bound)
        old_deliveries = self.deliveries.read_without(commit_id).filter(
            col("received_at") >= lower_bound - self.horizon
        )
        # Each match is emitted once, in the first micro-batch where both sides are available.
        matches = self._pairs(new_deliveries, reviews).unionByName(
            self._pairs(old_deliveries, new_reviews)
        )
        self.matches.append(matches, commit_id)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _pairs(self, deliveries: DataFrame, reviews: DataFrame) -> DataFrame:
        """Range-join on order id and time bucket, comparing a delivery only to reviews in the same or next bucket."""

        def time_bucket(timestamp_col: str) -> Column:
            return floor(
                to_epoch_seconds(col(timestamp_col))
                / (self.horizon // timedelta(seconds=1) + 1)
            )

        arrival_bucket = time_bucket("received_at")
        deliveries = deliveries.withColumn(
            "period", explode(array(arrival_bucket, arrival_bucket + 1))
        )
        reviews = reviews.withColumn("period", time_bucket("reviewed_at"))
        is_within_horizon = col("reviewed_at").between(
            col("received_at"), col("received_at") + self.horizon
        )
        return deliveries.join(reviews, ["order_id", "period"]).filter(
            is_within_horizon
        )
