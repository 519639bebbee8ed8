"""Set up, restore and compact the operational store."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from cartwarden.schemas import MASTERS, ORDERS, TABLES, TableSpec
from cartwarden.session import run_concurrently
from cartwarden.sources.compacting import Compaction
from cartwarden.sources.shop import TableSource
from cartwarden.sources.store import Store, exceeds_max_length

Result = TypeVar("Result")


def run_masters_then_orders(
    spark: SparkSession, step: Callable[[TableSpec], Result]
) -> list[Result]:
    """Run a step concurrently for the three master tables, then for orders if all three succeed."""
    return [
        *run_concurrently(spark, [partial(step, spec) for spec in MASTERS]),
        step(ORDERS),
    ]


def set_up_store(store: Store, source: TableSource | None = None) -> None:
    """Create missing tables from the source, enforcing key and length constraints. Existing tables are unchanged."""
    run_masters_then_orders(
        store.spark, lambda spec: store.create(spec, source and source.read(spec))
    )


def restore_store(
    store: Store, snapshot: TableSource, specs: Sequence[TableSpec] = TABLES
) -> None:
    """Copy missing tables from another store's snapshot, which requires no validation or shuffle."""
    run_concurrently(
        store.spark,
        [
            partial(store.create, spec, snapshot.read(spec), trusted=True)
            for spec in specs
        ],
    )


def compact_store(store: Store) -> dict[str, Compaction]:
    """Compact each table's small files into daily partitions and index its keys. Safe during reads and writes."""
    results = run_concurrently(
        store.spark, [store.table(spec).compact for spec in TABLES]
    )
    return {spec.name: result for spec, result in zip(TABLES, results)}


def build_setup_report(store: Store, source: TableSource) -> DataFrame:
    """Report each table's key, stored columns, row count and number of source rows exceeding length limits."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        table_df = store.read(spec)
        columns = store.spark.read.parquet(
            *table_df.inputFiles(), mergeSchema=True
        ).columns
        rejected_count_df = source.read(spec).agg(count_if(exceeds_max_length(spec)))
        return table_df.agg(count("*").alias("row_count")).select(
            lit(spec.name).alias("table_name"),
            lit(columns[0]).alias("key_column"),
            lit(", ".join(columns)).alias("column_names"),
            "row_count",
            rejected_count_df.scalar().alias("refused_rows"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, TABLES))
