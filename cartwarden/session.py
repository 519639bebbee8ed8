"""SparkSession setup and helpers for caching and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def build_session(app_name: str = "cartwarden") -> SparkSession:
    """Build the SparkSession used by the CLI. Cluster sizing is left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        # Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently. Wait for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Persist and materialize a DataFrame, yield its row count, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()
