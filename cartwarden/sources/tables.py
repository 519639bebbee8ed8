"""Parquet tables updated through named commits. Each table supports one writer at a time.

A commit is a directory that is published atomically, and each commit name is written at most once. A job that
derives commit names from its input is therefore idempotent and can be retried after a crash without duplicates.
"""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartwarden import files
from cartwarden.operators.firsts import first_per_key
from cartwarden.operators.joins import unseen_rows


class MissingTableError(LookupError):
    """Raised when a required table has never been written."""


class DuplicateKeyError(ValueError):
    """Raised when rows have duplicate keys and no ordering column to deduplicate by."""


def require_unique(df: DataFrame, key: str, destination: str) -> None:
    """Raise DuplicateKeyError if `key` is not unique. Only the keys are shuffled."""
    if duplicate := df.groupBy(key).count().filter("count > 1").orderBy(key).first():
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} is offered to {destination} more than once"
        )


def _new_commit_name() -> str:
    """Generate a unique commit name that sorts chronologically."""
    return f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class AppendTable:
    """An append-only table."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(ddl)
        self.partition_by = partition_by

    def commits(self) -> list[str]:
        return [
            name.removeprefix("commit=")
            for name in files.list_visible_entries(self.spark, self.path)
        ]

    def has(self, commit: str) -> bool:
        return files.exists(self.spark, f"{self.path}/commit={commit}")

    def read(self, commit: str | None = None) -> DataFrame:
        """Read all committed rows, or only those of the given commit."""
        path = self.path if commit is None else f"{self.path}/commit={commit}"
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def read_without(self, commit: str) -> DataFrame:
        """Read all rows except those of the given commit, which must exist."""
        read_schema = StructType([*self.schema, StructField("commit", StringType())])
        return (
            self.spark.read.schema(read_schema)
            .parquet(self.path)
            .filter(col("commit") != commit)
            .drop("commit")
        )

    def append(self, df: DataFrame, commit: str | None = None) -> DataFrame:
        """Append rows unless the commit already exists. In either case, return the commit's rows."""
        commit = commit or _new_commit_name()
        if not self.has(commit):
            typed_df = df.select(*self.schema.names).to(self.schema)
            files.write_whole(
                typed_df, self.path, f"commit={commit}", self.partition_by
            )
        return self.read(commit)

    def insert_new(
        self, df: DataFrame, key: str, order: str | None, commit: str | None = None
    ) -> DataFrame:
        """Append the first row by `order` for each key that is not already in the table.

        If `order` is None, keys must be unique.
        """
        if commit and self.has(commit):
            return self.read(commit)
        if order:
            df = first_per_key(
                df.select(*dict.fromkeys([*self.schema.names, order])), [key], order
            )
        else:
            require_unique(df, key, self.path)
        with self.unseen(df, key) as new_df:
            return self.append(new_df, commit)

    def unseen(
        self, incoming_df: DataFrame, key: str
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding rows whose key is not in the table. Incoming keys must be unique."""
        return unseen_rows(incoming_df, self.read(), key)


class UpsertTable:
    """A keyed merge-on-read table in which later rows replace earlier ones. Without keys it has a single row.

    Each commit stores only the changed rows, and reads select the latest version of each key. A full snapshot is
    written every `snapshot_every` commits, which limits the number of commits that a read must scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(ddl)
        self.keys = keys
        self.snapshot_every = snapshot_every

    def commits(self) -> list[str]:
        return [commit_dir.partition("-")[2] for commit_dir in self._folders()]

    def has(self, commit: str) -> bool:
        return commit in self.commits()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `matching`. Key comparison is null-safe."""
        commit_dirs = self._folders()
        if not commit_dirs:
            return create_empty_df(self.spark, self.schema)
        versions_df = self._since_snapshot(commit_dirs)
        if matching is not None:
            lookup_keys_df = matching.select(
                struct(*self.keys).alias("_wanted")
            ).distinct()
            versions_df = versions_df.join(
                lookup_keys_df, struct(*self.keys) == col("_wanted"), "left_semi"
            )
        ends_with_snapshot = (len(commit_dirs) - 1) % self.snapshot_every == 0
        return (versions_df if ends_with_snapshot else self._latest(versions_df)).drop(
            "version"
        )

    def upsert(self, df: DataFrame, commit: str) -> None:
        """Upsert rows unless the commit already exists. `df` must have at most one row per key."""
        if self.has(commit):
            return
        commit_dirs = self._folders()
        version = len(commit_dirs)
        changes_df = (
            df.select(*self.schema.names)
            .to(self.schema)
            .withColumn("version", lit(version).cast("long"))
        )
        if commit_dirs and version % self.snapshot_every == 0:
            changes_df = self._latest(
                self._since_snapshot(commit_dirs).unionByName(changes_df)
            )
        files.write_whole(changes_df, self.path, f"{version:012d}-{commit}")

    def _folders(self) -> list[str]:
        return files.list_visible_entries(self.spark, self.path)

    def _since_snapshot(self, commit_dirs: list[str]) -> DataFrame:
        snapshot_idx = (
            (len(commit_dirs) - 1) // self.snapshot_every * self.snapshot_every
        )
        schema = StructType([*self.schema, StructField("version", LongType())])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in commit_dirs[snapshot_idx:])
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.keys, -col("version"))
