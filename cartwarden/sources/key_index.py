"""A bucketed index of a table's keys. A lookup reads only the buckets that its keys hash to.

Buckets have a fixed target size, so the bucket count grows with the table. Each bucket has a Bloom filter shard
that is checked before its sorted keys, so looking up a new key (the common case) normally reads only that shard.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartwarden import files
from cartwarden.operators import bloom
from cartwarden.session import run_concurrently
from cartwarden.sources.tables import create_empty_df

KEYS_PER_BUCKET_SETTING = "spark.cartwarden.keysPerIndexBucket"
DEFAULT_KEYS_PER_BUCKET = 1_000_000


class KeyIndex(NamedTuple):
    """The metadata needed to read an index: its bucket count and Bloom filter block count."""

    buckets: int
    blocks: int

    @classmethod
    def build(cls, df: DataFrame, key: str, row_count: int, path: str) -> "KeyIndex":
        bucket_size = int(
            df.sparkSession.conf.get(
                KEYS_PER_BUCKET_SETTING, str(DEFAULT_KEYS_PER_BUCKET)
            )
        )
        index = cls(
            max(1, math.ceil(row_count / bucket_size)),
            bloom.required_block_count(row_count),
        )

        def write(bucketed_df: DataFrame, subdir: str, sort_column: str) -> None:
            sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
                "bucket", sort_column
            )
            sorted_df.write.partitionBy("bucket").parquet(f"{path}/{subdir}")

        keys_df = df.select(
            key, index._bucket(bloom.get_block_index(key, index.blocks))
        )
        bloom_df = bloom.build_bloom_filter(df, key, index.blocks).select(
            "*", index._bucket(col("block"))
        )
        run_concurrently(
            df.sparkSession,
            [
                lambda: write(keys_df, "keys", key),
                lambda: write(bloom_df, "filter", "block"),
            ],
        )
        return index

    def keys_near(self, incoming_df: DataFrame, key: str, path: str) -> DataFrame:
        """Return the stored keys of every bucket that may contain an incoming key, with no false negatives."""
        probes_df = incoming_df.select(key, bloom.get_block_index(key, self.blocks))
        bloom_df = self._buckets_of(
            probes_df, f"{path}/filter", StructType.fromDDL(bloom.BLOCK_DDL)
        )
        candidates_df = probes_df.join(bloom_df, "block").filter(
            bloom.might_contain(key)
        )
        return self._buckets_of(
            candidates_df, f"{path}/keys", incoming_df.select(key).schema
        )

    def _bucket(self, block: Column) -> Column:
        return (block % self.buckets).alias("bucket")

    def _buckets_of(
        self, probes_df: DataFrame, base_path: str, schema: StructType
    ) -> DataFrame:
        # Collects at most one ID per bucket directory, which is less data than a directory listing would fetch.
        spark = probes_df.sparkSession
        buckets_df = probes_df.select(self._bucket(col("block"))).distinct()
        bucket_ids = (
            [0]
            if self.buckets == 1
            else [bucket_id for (bucket_id,) in buckets_df.collect()]
        )
        paths = [
            path
            for bucket_id in bucket_ids
            if files.exists(spark, path := f"{base_path}/bucket={bucket_id}")
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
