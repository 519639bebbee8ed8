"""Intermediate tables for jobs that shuffle a whole corpus more than once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cartwarden.workspace import Scratch

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staged(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables in the shared directory, cleaning up each step's shuffle files once it is written.

    Shuffle files would otherwise accumulate on disk across all steps until the next garbage collection. They are
    safe to delete because, if an executor is lost, the job resumes from the materialized tables.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
