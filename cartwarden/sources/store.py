"""The operational store: four insert-only tables with first-write-wins semantics per key."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit
from pyspark.sql.types import StructType

from cartwarden import files
from cartwarden.functions.text import null_as_false
from cartwarden.schemas import TABLES, TableSpec, to_ddl
from cartwarden.sources.compacting import CompactingTable
from cartwarden.sources.tables import MissingTableError, require_unique

_FIRST_COMMIT = "created"


def exceeds_max_length(spec: TableSpec) -> Column:
    """Return a predicate that is true when any string value exceeds its column's maximum length."""
    length_violations = (
        length(field.name) > field.max_length
        for field in spec.fields
        if field.max_length
    )
    return null_as_false(reduce(or_, length_violations))


def _filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.filter(col(spec.key).isNotNull() & ~exceeds_max_length(spec))


class Store:
    """The operational tables under one root directory.

    A table is created with exactly its declared columns. Rows inserted later by a job also record their source
    in the spec's `lineage` columns, which `read` omits.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        """Open a store and check that all tables exist, so a mistyped path is not treated as an empty store."""
        store = cls(spark, root)
        for spec in TABLES:
            if not store.table(spec).exists():
                raise MissingTableError(f"the store at {root} has no table {spec.name}")
        return store

    def table(self, spec: TableSpec) -> CompactingTable:
        """Return the underlying table, including its lineage columns."""
        ddl = to_ddl(spec.fields + spec.lineage)
        return CompactingTable(
            self.spark,
            f"{self.root}/{spec.name}",
            ddl,
            spec.key,
            dated_by="created_date",
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read().select(*spec.columns)

    def read_days(
        self, spec: TableSpec, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """Like `read`, but prune compacted partitions outside the date range."""
        return self.table(spec).read_days(first_day, last_day).select(*spec.columns)

    def create(
        self, spec: TableSpec, df: DataFrame | None = None, trusted: bool = False
    ) -> None:
        """Create and populate a table in one commit. Do nothing if it already exists.

        Keys must be unique, and invalid rows are dropped as in `insert`. Set `trusted` to skip validation, for
        example when copying from another store.
        """
        table = self.table(spec)
        if table.exists():
            return
        if df is None:
            df = table.read()
        elif not trusted:
            df = _filter_valid_rows(df, spec)
            require_unique(df, spec.key, table.path)
        files.write_whole(
            df.to(StructType.fromDDL(spec.ddl)), table.path, f"commit={_FIRST_COMMIT}"
        )

    def insert(
        self,
        spec: TableSpec,
        df: DataFrame,
        order: str | None,
        commit: str | None = None,
    ) -> DataFrame:
        """Atomically insert the first row by `order` for each new key, and return the inserted rows.

        Rows with a null key or an over-length string are dropped before deduplication; values are never truncated.
        If `order` is None, keys must be unique.
        """
        return self.table(spec).insert_new(
            _with_lineage(_filter_valid_rows(df, spec), spec), spec.key, order, commit
        )


def _with_lineage(df: DataFrame, spec: TableSpec) -> DataFrame:
    missing_fields = [field for field in spec.lineage if field.name not in df.columns]
    return df.select(
        "*",
        *(lit(None).cast(field.sql_type).alias(field.name) for field in missing_fields),
    )
