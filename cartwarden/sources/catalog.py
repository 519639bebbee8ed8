"""Catalog registration for warehouse tables and models, so that SQL and dashboards can query them by name.

Registration is idempotent and does not copy or modify data. With a shared metastore it is needed only once;
without one, each new session must register the tables.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwarden import files
from cartwarden.functions.text import to_sql_literal
from cartwarden.schemas import STAGED_COLUMNS, TABLES, TableSpec
from cartwarden.sources.model_store import ModelStore
from cartwarden.sources.warehouse import LOAD_DAY, Warehouse


class Catalog:
    """Registers warehouse tables and models in separate namespaces, and reads them by name as a table source.

    Each new namespace gets an empty directory under `home`, which defaults to the session's SQL warehouse directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse_namespace: str = "warehouse",
        model_namespace: str = "analytics",
        home: str | None = None,
    ):
        self.spark = spark
        self.home = home
        self.warehouse_namespace = warehouse_namespace
        self.model_namespace = model_namespace

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(f"{self.warehouse_namespace}.{spec.name}")

    def model(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.model_namespace}.{name}")

    def name_warehouse(self, warehouse: Warehouse) -> None:
        """Register the four warehouse tables and record the namespace, so later loads add their partitions to it."""
        self._create_namespace(self.warehouse_namespace)
        for spec in TABLES:
            name = f"{self.warehouse_namespace}.{spec.name}"
            location = self._qualified(warehouse.path(spec))
            ddl = warehouse.read(spec).schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY ({LOAD_DAY}) "
                f"LOCATION {to_sql_literal(location)} TBLPROPERTIES ('source' = {to_sql_literal(location)})"
            )
            if (
                self.spark.sql(f"SHOW TBLPROPERTIES {name} ('source')").first().value
                != location
            ):
                raise ValueError(f"{name} already names a table other than {location}")
        warehouse.note_namespace(self.warehouse_namespace)
        for spec in TABLES:
            warehouse.refresh_names(spec)

    def name_models(self, model_store: ModelStore) -> None:
        """Register the staging views and the six model tables. Requires a registered warehouse and a completed build.

        Each model table is registered as a view over the latest completed build, so a rebuild switches all six
        atomically without updating the catalog.
        """
        self._create_namespace(self.model_namespace)
        for spec, columns in STAGED_COLUMNS.items():
            source = f"{self.warehouse_namespace}.{spec.name}"
            self._view(
                f"stg_{spec.name}", [*columns, "created_date AS created_at"], source
            )
        latest = f"(SELECT max(build) FROM {self._files(model_store.completed_path)})"
        for name, df in model_store.read().items():
            self._view(
                name,
                df.columns,
                f"{self._files(model_store.versions_path(name))} WHERE build = {latest}",
            )

    def _create_namespace(self, name: str) -> None:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is no plain name for a namespace")
        location = (
            f"LOCATION {to_sql_literal(self._qualified(f'{self.home}/{name}'))}"
            if self.home
            else ""
        )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} {location}")

    def _view(self, name: str, columns: list[str], source: str) -> None:
        query = f"SELECT {', '.join(columns)} FROM {source}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.model_namespace}.{name} AS {query}"
        )

    def _files(self, path: str) -> str:
        return "parquet.`{}`".format(self._qualified(path).replace("`", "``"))

    def _qualified(self, path: str) -> str:
        file_system, hadoop_path = files.resolve_path(self.spark, path)
        return file_system.makeQualified(hadoop_path).toString()
