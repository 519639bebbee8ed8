"""Window computations over ordered groups of any size.

A window function processes a whole group in one task. This module splits large groups into *slices* of consecutive
rows, runs a window over each slice, and joins in the small amount of state it needs from the preceding slices.

Slice boundaries (`_cuts`) are rows sampled by hash, so a group's slice count is proportional to its size regardless
of skew over time, and most groups are not split at all. Boundaries are sampled once and materialized, so a retried
task sees the same slices. The input is scanned up to three times and should be cheap to read.

Intermediate tables are written to `scratch` if given. Pass it only if the result does not need to outlive it.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cartwarden.operators.firsts import MAX_PER_GROUP, top_n_per_key
from cartwarden.workspace import Scratch, materialize

ROWS_PER_SLICE_SETTING = "spark.cartwarden.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 20_000

# Limits every broadcast in this module to tens of megabytes.
MAX_CUTS = 500_000
# Global row numbering uses enough range partitions to limit each to roughly this many rows.
_MAX_ROWS_PER_RANGE = 5_000_000


class Lookback(NamedTuple):
    """A sum of `column` over the preceding rows within `span`, or over all preceding rows if `span` is None."""

    column: str
    span: int | None = None


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add `previous`, a struct of the `order` and `carry` columns of the group's preceding row.

    `order` must be unique within a group.
    """
    position_cols = [*order, *carry]
    # A boundary is the last row of its slice, so it directly precedes the first row of the next slice.
    previous_boundary = get("_cuts", col("_slice") - 1)
    sliced = (
        _SliceBoundaries(df, keys, position_cols, scratch)
        .sliced(df)
        .withColumn("previous", previous_boundary)
    )
    previous_in_slice = F.lag(struct(*position_cols)).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    return sliced.select(
        *df.columns, coalesce(previous_in_slice, "previous").alias("previous")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    group_total: str | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add the inclusive running total of `value` as `name`, and optionally the group's total as `group_total`.

    `order` must be unique within a group and `value` must not be null. Without keys, the whole table is one group.
    """
    sliced = (
        _SliceBoundaries(df, keys, order, scratch)
        .sliced(df)
        .withColumn("_value", value)
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_sums = {name: F.sum("_value").over(running_window)}
    group_sums = {name: col(name) + coalesce("_earlier._value", lit(0))}
    if group_total:
        unbounded_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_sums[group_total] = F.sum("_value").over(unbounded_window)
        group_sums[group_total] = coalesce("_overall._value", group_total)
    with_totals = _with_slice_totals(
        sliced.withColumns(slice_sums), sliced.filter("_is_cut"), keys, ["_value"]
    )
    return with_totals.withColumns(group_sums).select(*df.columns, *group_sums)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group, sorted by `order`.

    Without keys, the table is range-partitioned according to its size, sorted and materialized once. A row's number
    is then its position in its partition plus the row count of all preceding partitions.
    """
    if keys:
        return with_running_total(df, keys, order, lit(1), name, scratch=scratch)
    row_count = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(
        1,
        math.ceil(row_count / _MAX_ROWS_PER_RANGE),
        min(row_count // _get_rows_per_slice(df), shuffle_partitions),
    )
    sorted_df = df.repartitionByRange(num_ranges, *order).sortWithinPartitions(*order)
    indexed = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    indexed = _materialize_rows(indexed, "ranges", scratch)

    sizes = indexed.groupBy("_range").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(_group([], "_range")).orderBy("_range")
    ) - col("_size")
    offsets = _materialize_rows(
        sizes.select("_range", (rows_before + 1 - col("_first")).alias("_shift")),
        "shifts",
        scratch,
    )
    return indexed.join(offsets, "_range").select(
        *df.columns, (col("_place") + col("_shift")).alias(name)
    )


def with_lookbacks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    lookbacks: Mapping[str, Lookback],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add lookback sums over the group's rows with a strictly earlier `time_col`, which must be an integer column.

    A sliding frame is re-aggregated for every row, which is quadratic for a dense group. Each sum is therefore the
    difference of two prefix sums: the total before the row minus the total before the start of its span.
    The input is scanned twice: once to sample the boundaries and once to materialize the slices.
    """
    column_lags = {
        (column, lag) for column, span in lookbacks.values() for lag in (0, span or 0)
    }
    sum_specs = {
        f"_{column}_{lag}": (column, lag) for column, lag in sorted(column_lags)
    }
    boundaries = _SliceBoundaries(df, keys, [time_col, id_col], scratch)
    sliced = _materialize_rows(
        boundaries.sliced(df).select(*df.columns, "_slice", "_is_cut"),
        "slices",
        scratch,
    )

    # In an unsplit group, rows contribute their values directly. In a split group, a synthetic row contributes them
    # in the slice where they enter the prefix sum. Rows with the same time are aggregated into one synthetic row.
    original_rows = sliced.select(
        *df.columns,
        "_slice",
        "_is_cut",
        lit(True).alias("_is_own"),
        *(
            when(~col("_is_cut"), col(column)).alias(name)
            for name, (column, _) in sum_specs.items()
        ),
    )
    lags = array(
        *(lit(lag).cast("bigint") for lag in sorted({lag for _, lag in column_lags}))
    )
    exploded = (
        sliced.filter("_is_cut")
        .drop("_slice", "_is_cut")
        .withColumn("_lag", explode(lags))
    )
    exploded = boundaries.sliced(exploded, f"{{cut}}.{time_col} <= {time_col} + _lag")
    synthetic_rows = exploded.groupBy(*keys, "_slice", "_is_cut", time_col).agg(
        *(
            F.sum(when(col("_lag") == lag, col(column))).alias(name)
            for name, (column, lag) in sum_specs.items()
        )
    )
    combined = original_rows.unionByName(synthetic_rows, allowMissingColumns=True)

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    slice_sums = {
        name: F.sum(name).over(
            slice_window.rangeBetween(Window.unboundedPreceding, -lag - 1)
        )
        for name, (_, lag) in sum_specs.items()
    }
    values_df = synthetic_rows.withColumn("_group", _group(keys, "_slice"))
    values_df = values_df.unionByName(boundaries.all_slices(), allowMissingColumns=True)
    with_totals = _with_slice_totals(
        combined.withColumns(slice_sums).filter("_is_own"),
        values_df,
        keys,
        list(sum_specs),
    )

    def prefix_sum(column: str, lag: int | None) -> Column:
        if lag is None:
            return lit(0)
        return coalesce(f"_{column}_{lag}", lit(0)) + coalesce(
            f"_earlier._{column}_{lag}", lit(0)
        )

    sums = [
        (prefix_sum(column, 0) - prefix_sum(column, span)).alias(name)
        for name, (column, span) in lookbacks.items()
    ]
    return with_totals.select(*df.columns, *sums)


def compute_exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    count_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's nearest-rank percentiles, at rank ceil(quantile * n), and its size n in `count_col`.

    The histogram has one row per group and value, with the number of occurrences in `count_col`.
    """
    ranked = with_running_total(
        histogram, keys, [value], col(count_col), "_rank", group_total="_size"
    )

    def percentile(quantile: Fraction) -> Column:
        reaches_rank = (
            col("_rank") * quantile.denominator >= col("_size") * quantile.numerator
        )
        return F.min(when(reaches_rank, col(value)))

    percentile_cols = [
        percentile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col), *percentile_cols
    )


def _group(keys: Sequence[str], fallback_col: str) -> Column:
    """Build a single null-safe join key from the grouping columns.

    Without keys, return a computed zero, since a literal would turn the hash join into a nested loop join.
    """
    return struct(*keys) if keys else pmod(F.hash(fallback_col), lit(1))


def _get_rows_per_slice(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )


def _materialize_rows(df: DataFrame, label: str, scratch: Scratch | None) -> DataFrame:
    return scratch.keep(df) if scratch else materialize(df, label)


class _SliceBoundaries:
    """The sorted boundaries that split each group of a DataFrame into slices."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position_cols: Sequence[str],
        scratch: Scratch | None = None,
    ):
        self._place = {
            "_group": _group(keys, position_cols[0]),
            "_position": struct(*position_cols),
        }
        # Select boundaries per hash bucket, so that no single task processes all the candidates.
        row_hash = xxhash64(*keys, *position_cols)
        num_buckets = MAX_CUTS // MAX_PER_GROUP
        sampled = df.filter(
            pmod(row_hash, lit(_get_rows_per_slice(df))) == 0
        ).withColumns(self._place)
        candidates = sampled.select(
            pmod(F.hash(row_hash), lit(num_buckets)).alias("_lot"),
            row_hash.alias("_draw"),
            *self._place,
        )
        selected = top_n_per_key(
            candidates, ["_lot"], ["_draw", *self._place], MAX_PER_GROUP
        )
        boundaries = selected.groupBy("_group").agg(
            sort_array(collect_list("_position")).alias("_cuts")
        )
        self._cuts = _materialize_rows(boundaries, "cuts", scratch)
        self._search_depth = (
            self._cuts.agg(F.max(size("_cuts"))).first()[0] or 1
        ).bit_length()

    def sliced(
        self, df: DataFrame, precedes_row_sql: str = "{cut} < _position"
    ) -> DataFrame:
        """Add the group's boundaries (`_cuts`), whether it has any (`_is_cut`) and how many precede the row (`_slice`).

        The SQL predicate refers to a boundary as `{cut}`. The binary search is unrolled because generated code reads
        the array in place, whereas a higher-order function would copy it for every row. A final single-row generator
        stops the optimizer from inlining the steps into `_slice`, which would triple the expression at each step.
        """
        joined = df.withColumns(self._place).join(
            broadcast(self._cuts), "_group", "left"
        )
        search_exprs = ["_cuts IS NOT NULL AS _is_cut", "0 AS _behind_0"]
        for depth in range(self._search_depth):
            offset_col = f"_behind_{depth}"
            stride = 2 ** (self._search_depth - depth - 1)
            predicate = precedes_row_sql.format(
                cut=f"get(_cuts, {offset_col} + {stride - 1})"
            )
            search_exprs.append(
                f"IF({predicate}, {offset_col} + {stride}, {offset_col}) AS _behind_{depth + 1}"
            )
        slice_index = explode(array(f"_behind_{self._search_depth}")).alias("_slice")
        return joined.selectExpr("*", *search_exprs).select(
            *joined.columns, "_is_cut", slice_index
        )

    def all_slices(self) -> DataFrame:
        """Return (_group, _slice) for every slice of each split group."""
        return self._cuts.select(
            "_group", explode(sequence(lit(0), size("_cuts"))).alias("_slice")
        )


def _with_slice_totals(
    df: DataFrame, values_df: DataFrame, keys: Sequence[str], value_cols: list[str]
) -> DataFrame:
    """For split groups, add structs of `values_df` sums over the preceding (`_earlier`) and all (`_overall`) slices."""
    group_key = _group(keys, "_slice")
    per_slice = values_df.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")

    def sums_up_to(frame_end: int) -> Column:
        frame = group_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return struct(*(F.sum(name).over(frame).alias(name) for name in value_cols))

    totals = per_slice.select(
        "_group",
        "_slice",
        sums_up_to(-1).alias("_earlier"),
        sums_up_to(Window.unboundedFollowing).alias("_overall"),
    )
    return df.withColumn("_group", group_key).join(
        broadcast(totals), ["_group", "_slice"], "left"
    )
