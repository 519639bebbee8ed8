"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwarden import files


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="cartwarden-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/cartwarden/{label}-{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so downstream results can reuse it without recomputation.

    This truncates the lineage and gives the planner accurate size statistics, so it broadcasts the data only
    when it is small.
    """
    return _write_and_read_back(df, new_work_dir(df.sparkSession, label))


class Scratch:
    """Like `materialize`, but scoped to a `with` block. The scratch directory is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_dir(spark, "scratch")

    def keep(self, df: DataFrame) -> DataFrame:
        return _write_and_read_back(df, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Scratch":
        files.make_directory(self._spark, self._folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, scratch_path = files.resolve_path(self._spark, self._folder)
        file_system.delete(scratch_path, True)
