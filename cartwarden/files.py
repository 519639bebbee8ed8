"""File utilities and Parquet writers for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

# Codec for full-history tables. It compresses IDs and names much better than Spark's default.
HISTORY_CODEC = "zstd"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_visible_entries(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entries in sorted order, excluding the hidden ones that Spark's readers skip."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(
            spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
        ).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def overwrite_table(
    rows: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `root/name` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(f"{root}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}")


def overwrite_split_table(
    rows: DataFrame, root: str, name: str, flag_col: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Overwrite a table in one pass, partitioned by `condition` as `flag_col`. Return the true and false partitions."""
    written_df = overwrite_table(
        rows.withColumn(flag_col, condition), root, name, partition_by=[flag_col]
    )
    return written_df.filter(written_df[flag_col]).drop(flag_col), written_df.filter(
        ~written_df[flag_col]
    ).drop(flag_col)


@contextmanager
def committing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to `parent/name` on success, so readers never see partial output.

    Requires a file system with atomic renames. The staging directory is deleted on failure.
    """
    staging_dir = f"{parent}/_pending-{uuid.uuid4().hex}"
    file_system, staging_path = resolve_path(spark, staging_dir)
    _, target_path = resolve_path(spark, f"{parent}/{name}")
    try:
        yield staging_dir
        if file_system.exists(target_path) or not file_system.rename(
            staging_path, target_path
        ):
            raise OSError(
                f"could not commit {parent}/{name}; is another job writing this table?"
            )
    except BaseException:
        file_system.delete(staging_path, True)
        raise


def write_whole(
    rows: DataFrame,
    parent: str,
    name: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Atomically write a new Parquet directory at `parent/name`."""
    with committing(rows.sparkSession, parent, name) as staging_dir:
        rows.write.partitionBy(*partition_by).parquet(staging_dir, compression=codec)
