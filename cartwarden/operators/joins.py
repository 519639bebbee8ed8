"""Join strategies for inputs that are skewed or very different in size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from cartwarden.workspace import Scratch

MAX_BROADCAST_KEYS_SETTING = "spark.cartwarden.maxBroadcastKeys"
# Keys are numeric or at most 50 characters long, so this limits a broadcast to tens of megabytes.
DEFAULT_MAX_BROADCAST_KEYS = 500_000
# A key is hot if it has more than this fraction of the rows. At this support, freqItems returns at most 100 keys.
HOT_KEY_FRACTION = 0.01


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a single-row generator, which is opaque to the optimizer.

    Downstream filters then reuse expensive columns instead of recomputing them, and downstream operators shuffle
    by their own keys instead of reusing the current partitioning.
    """
    return df.select(inline(array(struct(*df.columns))))


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate grouped by the join key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, but an
    aggregate would be joined in its existing partitions. The optimizer barrier costs one extra shuffle of the
    small side and lets AQE spread a hot key over many tasks.
    """
    return df.join(add_optimizer_barrier(aggregate_df), on, how)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, origin: DataFrame | None = None
) -> DataFrame:
    """Left join with salting, spreading rows with hot or null join keys across all tasks.

    AQE splits a skewed partition only once it is both large and several times the median size. This join replicates
    the lookup rows of each hot key and matches every row of `df` to one replica. The choice of hot keys does not
    affect the result. Detecting them takes one eager scan of the key column; if `df` is expensive to compute, pass
    the DataFrame its keys come from as `origin`. A stream can't be scanned in advance and is joined without salting.
    """
    columns = [*df.columns, *(name for name in lookup_df.columns if name != key)]
    if df.isStreaming:
        return df.join(lookup_df, key, "left").select(*columns)
    (hot_keys,) = (
        (df if origin is None else origin).freqItems([key], HOT_KEY_FRACTION).first()
    )
    is_hot = col(key).isin([value for value in hot_keys if value is not None])
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt with a hash rather than a random number, so that a retried task sends each row to the same partition.
    salt = when(
        is_hot | col(key).isNull(), pmod(F.hash(*df.columns), lit(num_salts))
    ).otherwise(0)
    replicated = lookup_df.withColumn(
        "_copy", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return (
        df.withColumn("_copy", salt)
        .join(replicated, [key, "_copy"], "left")
        .select(*columns)
    )


def prefilter_by_keys(
    lookup_df: DataFrame, key: str, keys_df: DataFrame, row_count: int
) -> DataFrame:
    """Filter a large lookup table to the keys in `keys_df`, if its `row_count` is small enough to broadcast.

    A left outer or anti-join can't broadcast its left side, so it shuffles the whole table however small that side
    is. A broadcast semi-join needs only a scan. Above the broadcast limit, the table is returned unfiltered.
    """
    if row_count > int(
        keys_df.sparkSession.conf.get(
            MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS)
        )
    ):
        return lookup_df
    return lookup_df.join(broadcast(keys_df.select(key)), key, "left_semi")


@contextmanager
def unseen_rows(offered: DataFrame, stored: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield the `offered` rows whose key is not in `stored`.

    The result is valid only inside the `with` block. The key must be unique on each side.
    """
    stored_keys = stored.select(key)
    if stored_keys.isEmpty():
        yield offered
        return
    with Scratch(offered.sparkSession) as scratch:
        offered = scratch.keep(offered)
        yield offered.join(
            prefilter_by_keys(stored_keys, key, offered, offered.count()),
            key,
            "left_anti",
        )
