"""Base classes for streaming jobs, providing checkpointing and commit ids for idempotent micro-batch writes."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from cartwarden import files
from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.sources.shop import get_messages_per_batch
from cartwarden.sources.tables import UpsertTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that writes to tables under `root`.

    After a crash, Spark replays the last micro-batch. Each table skips commit ids it has already written, so a
    job can safely write to any number of tables. No job sets a watermark: event times can be years behind or
    ahead of processing time, and no order may be dropped as late data.
    """

    output_mode = "append"
    # Whether the job requires arrival order to be preserved across different order ids.
    needs_total_order = False

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY):
        self.spark = spark
        self.root = root
        self.policy = policy

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input streams."""

    @abstractmethod
    def write(self, batch: DataFrame, commit_id: str) -> None:
        """Write one micro-batch of the transformed stream under the given commit id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table. Safe to call while the job is running."""

    def start(
        self, *streams: DataFrame, every: str | None = None, progress: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '10 seconds'), or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._streamed(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", progress or f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def drain(self, *streams: DataFrame, progress: str | None = None) -> DataFrame:
        """Process all data available since the last run and return the result."""
        query = self.start(*streams, progress=progress)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _streamed(self, *streams: DataFrame) -> DataFrame:
        return self.transform(*streams)

    def _handle(self, batch: DataFrame, commit_id: str) -> None:
        self.write(batch, commit_id)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so include the query id to keep commit ids unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self._handle(batch, f"batch-{query_id}-{batch_id:010d}")


class InOrderJob(StreamJob):
    """A job that must process a single stream in order of the unique numeric column named by `sequence`.

    A backlog of more than `batch_size` rows (default: the session setting) is staged once, range-partitioned by
    that column. The partitions are processed in ascending order as separately committed batches, so a restart
    rereads neither the source nor completed partitions. Commit ids depend on `batch_size`, so change it only
    after a clean shutdown.
    """

    sequence = "arrival_seq"
    batch_size: int | None = None

    def _streamed(self, messages: DataFrame) -> DataFrame:
        # Defer parsing until oversized batches have been split.
        return messages

    def _handle(self, batch: DataFrame, commit_id: str) -> None:
        spark = batch.sparkSession
        backlog_dir = f"{self.root}/_backlogs"
        if files.exists(spark, f"{backlog_dir}/done/{commit_id}"):
            return
        is_new = not files.exists(spark, f"{backlog_dir}/{commit_id}")
        if is_new:
            row_count, min_seq, max_seq = batch.agg(
                count("*"), F.min(self.sequence), F.max(self.sequence)
            ).first()
            max_rows = self.batch_size or get_messages_per_batch(spark)
            if row_count <= max_rows or min_seq == max_seq:
                self.write(self.transform(batch), commit_id)
                return
            # Sequence numbers have gaps, so target 75% of the row limit. Oversized ranges are split recursively.
            range_width = (max_seq - min_seq) // math.ceil(
                row_count / (0.75 * max_rows)
            ) + 1
            part_col = expr(
                f"(CAST({self.sequence} AS DECIMAL(20)) - ({min_seq})) div {range_width}"
            )
            files.write_whole(
                batch.withColumn("part", part_col).hint("rebalance", "part"),
                backlog_dir,
                commit_id,
                ["part"],
            )

        part_dirs = files.list_visible_entries(spark, f"{backlog_dir}/{commit_id}")
        for part_id in sorted(int(name.removeprefix("part=")) for name in part_dirs):
            sub_batch = spark.read.schema(batch.schema).parquet(
                f"{backlog_dir}/{commit_id}/part={part_id}"
            )
            self._handle(sub_batch, f"{commit_id}-{part_id:06d}")
            files.make_directory(spark, f"{backlog_dir}/done/{commit_id}-{part_id:06d}")
        files.make_directory(spark, f"{backlog_dir}/done/{commit_id}")
        if is_new:
            file_system, staging_path = files.resolve_path(
                spark, f"{backlog_dir}/{commit_id}"
            )
            file_system.delete(staging_path, True)


class AggregatingJob(StreamJob):
    """A streaming aggregation job that upserts each micro-batch's updated groups into `table`."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: UpsertTable,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, root, policy)
        self.table = table

    def write(self, batch: DataFrame, commit_id: str) -> None:
        if self.table.has(commit_id):
            # Spark commits state while evaluating the batch, so a replayed batch must still be evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch, commit_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def start(
        self, *streams: DataFrame, every: str | None = None, progress: str | None = None
    ) -> StreamingQuery:
        """Start the query with the RocksDB state store, unless the session configures another provider.

        State is never evicted, so it is kept on disk by default.
        """
        if self.spark.conf.get(_STATE_STORE_SETTING, None):
            return super().start(*streams, every=every, progress=progress)
        self.spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            return super().start(*streams, every=every, progress=progress)
        finally:
            self.spark.conf.unset(_STATE_STORE_SETTING)
