"""Streaming job that runs the checkout producer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.operators.joins import prefilter_by_keys
from cartwarden.plans.master_keys import with_violation_flags_as_of
from cartwarden.plans.producer import (
    JOURNAL_DDL,
    require_master_data,
    screen_flagged_checkouts,
    to_messages,
)
from cartwarden.schemas import MASTERS
from cartwarden.session import cached
from cartwarden.sources.store import Store
from cartwarden.sources.tables import AppendTable
from cartwarden.sources.topics import Topic
from cartwarden.streaming.job import InOrderJob


class CheckoutPublisher(InOrderJob):
    """Validate, price and publish incoming checkouts. Each is recorded in the journal with any rejection reason.

    The store is reread for every batch, so new master data takes effect without a restart. A row ingested from
    a feed is valid only for checkouts created since its load time, so processing a backlog never publishes more
    than real-time processing would have.
    """

    sequence = "checkout_seq"

    def __init__(
        self, store: Store, topic: Topic, root: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(store.spark, root, policy)
        self.store = store
        self.topic = topic
        self.journal = AppendTable(self.spark, f"{root}/journal", JOURNAL_DDL)

    def start(
        self, *streams: DataFrame, every: str | None = None, progress: str | None = None
    ) -> StreamingQuery:
        require_master_data(self.store)
        return super().start(*streams, every=every, progress=progress)

    def transform(self, checkouts: DataFrame) -> DataFrame:
        return checkouts

    def write(self, batch: DataFrame, commit_id: str) -> None:
        with cached(batch) as batch_size:
            masters = {
                spec: prefilter_by_keys(
                    self.store.table(spec).read(), spec.key, batch, batch_size
                )
                for spec in MASTERS
            }
            flagged_checkouts = with_violation_flags_as_of(
                batch, masters, col("created_date")
            )
            journal_entries = self.journal.append(
                screen_flagged_checkouts(flagged_checkouts, self.policy), commit_id
            )
        # Publish from the journal so that a replayed batch sends the same messages even if master data was added.
        self.topic.publish(to_messages(journal_entries), commit_id)

    def result(self) -> DataFrame:
        return self.journal.read()
