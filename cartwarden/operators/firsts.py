"""Select the first or top N rows per key. Rows are reduced map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct

# The largest limit for which Spark also applies the rank filter before the shuffle (its window group limit).
MAX_PER_GROUP = 1000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the smallest `order_by` value for each key. Tied rows must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order_by).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the first `count` rows per key by `order_by`, with a 1-based row number in the column `place`."""
    if not 0 < count <= MAX_PER_GROUP:
        raise ValueError(f"count must be from 1 to {MAX_PER_GROUP}, not {count}")
    ranked = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(place) <= count)
