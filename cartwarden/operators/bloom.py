"""A Bloom filter stored as a distributed table, so it never has to fit on a single machine.

It is a blocked filter (Putze, Sanders and Singler, 2007): a key's hash selects one block (a row of eight 64-bit
words) and one bit in each word. The filter is built with a `bit_or` per block and probed with a join on the block.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cartwarden.files import overwrite_table
from cartwarden.functions.text import null_as_false

_TABLE = "bloom_blocks"
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
BLOCK_DDL = ", ".join(f"{name} bigint" for name in ("block", *_WORD_COLUMNS))


def required_block_count(key_count: int, bits_per_key: int = 14) -> int:
    """Return the number of blocks needed. At 14 bits per key, the false positive rate is about 0.2%."""
    return max(1, math.ceil(key_count * bits_per_key / _BLOCK_BITS))


def get_block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count)).alias("block")


def build_bloom_filter(df: DataFrame, key: str, block_count: int) -> DataFrame:
    """Build a Bloom filter from the non-null keys in `df`. Empty blocks are omitted."""
    one = lit(1).cast("bigint")
    words = [
        bit_or(call_function("shiftleft", one, _bit_mask(key, i))).alias(name)
        for i, name in enumerate(_WORD_COLUMNS)
    ]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(get_block_index(key, block_count))
        .agg(*words)
    )


def might_contain(key: str) -> Column:
    """Return whether all of the key's bits are set. The row must already be joined to its block."""
    all_bits_set = reduce(
        and_,
        (getbit(name, _bit_mask(key, i)) == 1 for i, name in enumerate(_WORD_COLUMNS)),
    )
    return col(key).isNotNull() & null_as_false(all_bits_set)


def _bit_mask(key: str, word_index: int) -> Column:
    """Return the key's bit position in the given word, taken from six bits of a second hash."""
    return (
        shiftright(xxhash64(lit("bits"), key), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )


class BloomTable:
    """A persisted Bloom filter for key membership tests with no false negatives."""

    def __init__(self, spark: SparkSession, root: str):
        """Load a saved filter."""
        self.blocks = spark.read.schema(f"block_count bigint, {BLOCK_DDL}").parquet(
            f"{root}/{_TABLE}"
        )
        first_row = self.blocks.select("block_count").first()
        self.block_count = first_row.block_count if first_row else 1

    @classmethod
    def build(
        cls, df: DataFrame, key: str, root: str, bits_per_key: int = 14
    ) -> "BloomTable":
        """Build a filter from the keys in `df` and save it under `root`."""
        block_count = required_block_count(df.count(), bits_per_key)
        blocks = build_bloom_filter(df, key, block_count)
        overwrite_table(
            blocks.withColumn("block_count", lit(block_count).cast("bigint")),
            root,
            _TABLE,
        )
        return cls(df.sparkSession, root)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add `output_col`: true if the key may be in the filter, false if it is null or definitely absent."""
        joined = df.withColumn("block", get_block_index(key, self.block_count)).join(
            self.blocks, "block", "left"
        )
        return joined.select(*df.columns, might_contain(key).alias(output_col))
