"""The warehouse: a cleaned copy of each operational table, partitioned by row creation date."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from cartwarden import files
from cartwarden.schemas import Field, TableSpec, to_ddl
from cartwarden.sources.tables import AppendTable, MissingTableError

LOAD_DAY = "load_day"

_FAILURE_NOTICE_DDL = "table_name string, first_day date, last_day date, failed_at timestamp, error string"


class Warehouse:
    """The warehouse tables under one root directory, plus a `failure_notices` table that logs failed loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.failure_notices = AppendTable(
            spark, f"{root}/failure_notices", _FAILURE_NOTICE_DDL
        )

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its date and time fields as `timestamp`. Filter on `load_day` to prune partitions."""
        if not files.exists(self.spark, self.path(spec)):
            raise MissingTableError(
                f"the warehouse at {self.root} has no table {spec.name}"
            )
        fields = [
            (
                Field(field.name, "timestamp")
                if field.sql_type in ("date", "timestamp_ntz")
                else field
            )
            for field in spec.fields
        ]
        return self.spark.read.schema(
            to_ddl([*fields, Field(LOAD_DAY, "date")])
        ).parquet(self.path(spec))

    def replace_days(self, spec: TableSpec, df: DataFrame) -> int:
        """Overwrite only the `load_day` partitions present in `df`, and return the number of rows written."""
        observation = Observation()
        (
            df.observe(observation, count(lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_DAY)
            .parquet(self.path(spec), compression=files.HISTORY_CODEC)
        )
        self.refresh_names(spec)
        return observation.get["rows"]

    def note_namespace(self, namespace: str) -> None:
        files.make_directory(self.spark, f"{self.root}/_namespaces/{namespace}")

    def refresh_names(self, spec: TableSpec) -> None:
        """Recover the table's partitions in each recorded namespace where it exists in this session's catalog."""
        for namespace in files.list_visible_entries(
            self.spark, f"{self.root}/_namespaces"
        ):
            if self.spark.catalog.tableExists(f"{namespace}.{spec.name}"):
                self.spark.catalog.recoverPartitions(f"{namespace}.{spec.name}")
