"""Reproducible training. MLlib seeds and sums by position, so its results depend on partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_ROWS_PER_TASK = 200_000


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by `keys` so that the layout depends only on the data. Rows must be unique on `keys`."""
    return df.repartition(1 + row_count // _ROWS_PER_TASK, *keys).sortWithinPartitions(
        *keys
    )
