"""Loads from the operational store into the warehouse.

A load overwrites whole daily partitions, so it is idempotent and days can be loaded in any order. Days with no
source rows are left unchanged, and rows with a null `created_date` have no partition and are never loaded.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
    to_date,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from cartwarden.functions.numbers import total, truncate_decimal
from cartwarden.functions.times import (
    ntz_to_utc_timestamp,
    parse_timestamp,
    in_date_range,
)
from cartwarden.plans.store_setup import run_masters_then_orders
from cartwarden.schemas import TABLES, TableSpec
from cartwarden.sources.shop import TableSource
from cartwarden.sources.store import Store
from cartwarden.sources.warehouse import LOAD_DAY, Warehouse
from cartwarden.workspace import materialize

# Columns that are cast to timestamp and bigint, respectively, regardless of their source type.
TIME_COLUMNS = ("created_date", "valid_until", "registered_date")
NUMBER_COLUMNS = ("amount", "price", "quantity", "discount_value")


class LoadResult(NamedTuple):
    """Result of loading one table. `undated_rows` is only populated by a backfill."""

    table_name: str
    loaded_rows: int
    undated_rows: int | None = None

    @property
    def message(self) -> str:
        return f"Success: {self.loaded_rows} rows" if self.loaded_rows else "No data"


def conform_schema(df: DataFrame) -> DataFrame:
    """Cast every column to a warehouse type: timestamp, bigint, double or string. No rows are rejected.

    Timestamps without a time zone are treated as UTC. Unparseable timestamps become null, and unparseable or
    null values in `NUMBER_COLUMNS` become 0.
    """
    return df.select(*(_conform_column(field).alias(field.name) for field in df.schema))


def _conform_column(field: StructField) -> Column:
    column = col(field.name)
    data_type = field.dataType
    if field.name in NUMBER_COLUMNS:
        number = (
            column
            if isinstance(data_type, NumericType)
            else truncate_decimal(column.cast("string"))
        )
        return coalesce(number.try_cast("bigint"), lit(0))
    if isinstance(data_type, TimestampType):
        return column
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return ntz_to_utc_timestamp(column.cast("timestamp_ntz"))
    if field.name in TIME_COLUMNS:
        return parse_timestamp(column.cast("string"))
    if isinstance(data_type, IntegralType):
        return column.cast("bigint")
    return column.cast(
        "double" if isinstance(data_type, (FloatType, DoubleType)) else "string"
    )


def _with_load_day(df: DataFrame) -> DataFrame:
    """Conform the schema and add the partition date, derived from wall-clock time to avoid time zone shifts."""
    conformed_columns = (
        _conform_column(field).alias(field.name) for field in df.schema
    )
    return df.select(*conformed_columns, to_date("created_date").alias(LOAD_DAY))


def extract_day(df: DataFrame, day: date) -> DataFrame:
    """Return the rows created on `day`, conformed to the warehouse schema."""
    return conform_schema(df.filter(in_date_range("created_date", day, day)))


def load_table(
    df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    first_day: date | None = None,
    last_day: date | None = None,
) -> int:
    """Load one table for a date range (all dates by default) and return the number of rows loaded."""
    load_df = _with_load_day(
        df.filter(in_date_range("created_date", first_day, last_day))
    )
    if first_day is None or first_day != last_day:
        # Rebalance so that tasks don't each write a file to every partition. This also splits skewed days.
        load_df = load_df.hint("rebalance", LOAD_DAY)
    return warehouse.replace_days(spec, load_df)


def _read_days(
    source: TableSource, spec: TableSpec, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Read a table, pruning by day if the source is a `Store`. Other sources rely on predicate pushdown."""
    return (
        source.read_days(spec, first_day, last_day)
        if isinstance(source, Store)
        else source.read(spec)
    )


def load_day(source: TableSource, warehouse: Warehouse, day: date) -> list[LoadResult]:
    """Run the daily load for all four tables."""

    def load(spec: TableSpec) -> LoadResult:
        return LoadResult(
            spec.name,
            load_table(_read_days(source, spec, day, day), warehouse, spec, day, day),
        )

    return _load_all(warehouse, load, day, day)


def backfill(
    source: TableSource,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> list[LoadResult]:
    """Load a range of days, by default all, in one pass per table, and count the undated rows left behind."""

    def load(spec: TableSpec) -> LoadResult:
        source_df = _read_days(source, spec, first_day, last_day)
        undated_count = source_df.filter(col("created_date").isNull()).count()
        return LoadResult(
            spec.name,
            load_table(source_df, warehouse, spec, first_day, last_day),
            undated_count,
        )

    return _load_all(warehouse, load, first_day, last_day)


def _load_all(
    warehouse: Warehouse,
    load_fn: Callable[[TableSpec], LoadResult],
    first_day: date | None,
    last_day: date | None,
) -> list[LoadResult]:
    """Load the master tables, then the orders. If a table fails, record a failure notice and abort the run."""

    def load_or_record_failure(spec: TableSpec) -> LoadResult:
        try:
            return load_fn(spec)
        except Exception as error:
            failure_df = warehouse.spark.range(1).select(
                lit(spec.name).alias("table_name"),
                lit(first_day).cast("date").alias("first_day"),
                lit(last_day).cast("date").alias("last_day"),
                current_timestamp().alias("failed_at"),
                lit(f"{type(error).__name__}: {error}").alias("error"),
            )
            warehouse.failure_notices.append(failure_df)
            raise

    return run_masters_then_orders(warehouse.spark, load_or_record_failure)


def reload_stale_days(
    source_df: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> DataFrame:
    """Reload every daily partition, regardless of age, that has more rows in the store than in the warehouse.

    The store is append-only, so row counts are enough to detect stale partitions, and a rerun is a no-op. Returns
    one row per day in the store, with its previous warehouse count (`rows_before`) and a `reloaded` flag.
    """
    dated_df = source_df.withColumn(LOAD_DAY, to_date("created_date")).filter(
        col(LOAD_DAY).isNotNull()
    )
    store_counts = dated_df.groupBy(LOAD_DAY).agg(count("*").alias("rows_in_store"))
    warehouse_counts = (
        warehouse.read(spec).groupBy(LOAD_DAY).agg(count("*").alias("rows_before"))
    )
    joined_counts = store_counts.join(warehouse_counts, LOAD_DAY, "left").fillna(
        0, "rows_before"
    )
    is_stale = col("rows_in_store") > col("rows_before")
    status_df = materialize(
        joined_counts.select(LOAD_DAY, "rows_before", is_stale.alias("reloaded")),
        "reload-days",
    )
    # Safe to collect: at most one row per day. Literal date ranges let the scan skip the rest of the history.
    ranges = compute_covering_ranges(
        [day for (day,) in status_df.filter("reloaded").select(LOAD_DAY).collect()]
    )
    if ranges:
        pruned_df = dated_df.filter(
            reduce(
                or_,
                (in_date_range("created_date", first, last) for first, last in ranges),
            )
        )
        load_table(
            pruned_df.join(status_df.filter("reloaded"), LOAD_DAY, "left_semi").drop(
                LOAD_DAY
            ),
            warehouse,
            spec,
        )
    return status_df


def compute_covering_ranges(
    days: list[date], max_ranges: int = 32
) -> list[tuple[date, date]]:
    """Return at most `max_ranges` inclusive (first, last) ranges that cover `days`, split at the largest gaps."""
    days = sorted(days)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, value column sum and latest `created_date` per warehouse table and day."""

    def summarize(spec: TableSpec) -> DataFrame:
        return (
            warehouse.read(spec)
            .groupBy(lit(spec.name).alias("table_name"), LOAD_DAY)
            .agg(
                count("*").alias("row_count"),
                total(spec.value_column or lit(0)).alias("value_total"),
                F.max("created_date").alias("last_created"),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize, TABLES))


def build_daily_report(
    warehouse: Warehouse, day: date, results: list[LoadResult]
) -> DataFrame:
    """Join each table's load result to its control totals for `day`, including tables with no rows."""
    result_structs = [
        struct(
            lit(result.table_name).alias("table_name"),
            lit(result.message).alias("result"),
        )
        for result in results
    ]
    results_df = warehouse.spark.range(1, numPartitions=1).select(
        inline(array(*result_structs)), lit(day).alias(LOAD_DAY)
    )
    totals_df = compute_control_totals(warehouse).filter(col(LOAD_DAY) == day)
    return (
        results_df.join(totals_df, ["table_name", LOAD_DAY], "left")
        .select(*totals_df.columns, "result")
        .fillna(0)
    )
