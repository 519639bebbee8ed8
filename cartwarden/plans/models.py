"""Warehouse models: three staging views, a star schema, and the three marts built on it."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit
from pyspark.sql.types import TimestampType

from cartwarden import files
from cartwarden.functions.numbers import total
from cartwarden.functions.rules import is_fraud
from cartwarden.functions.times import ntz_to_utc_timestamp
from cartwarden.operators.joins import salted_left_join
from cartwarden.plans import marts
from cartwarden.schemas import ORDERS, PRODUCTS, STAGED_COLUMNS, USERS, TableSpec
from cartwarden.session import run_concurrently
from cartwarden.sources.model_store import MODEL_TABLES, ModelStore
from cartwarden.sources.shop import TableSource

FACT_DDL = (
    "order_id string, user_id string, product_id string, quantity bigint, amount bigint, status string, "
    "country string, created_at timestamp, category string, product_name string, unit_price bigint"
)

_LAYERS = {"stg": "staging", "dim": "core", "fact": "core", "mart": "marts"}


def to_staging(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast a store or warehouse table's staging columns, with `created_date` as the timestamp `created_at`."""
    column_types = {field.name: field.sql_type for field in spec.fields}
    created_at = col("created_date")
    if not isinstance(df.schema["created_date"].dataType, TimestampType):
        created_at = ntz_to_utc_timestamp(created_at)
    columns = (
        col(name).cast(column_types[name]).alias(name) for name in STAGED_COLUMNS[spec]
    )
    return df.select(*columns, created_at.alias("created_at"))


def with_product_details(
    orders: DataFrame,
    products: DataFrame,
    *extra_columns: Column,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add the product's category, name, list price and any `extra_columns`; all are null for unmatched products.

    Skewed join keys are detected from `orders`, or from `origin` if given. Pass it when `orders` is expensive to compute.
    """
    details = products.select(
        "product_id",
        "category",
        "product_name",
        col("price").alias("unit_price"),
        *extra_columns,
    )
    return salted_left_join(orders, details, "product_id", origin)


def with_user_details(
    orders: DataFrame, users: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Add the user's name and email; both are null for unmatched users.

    Skewed join keys are detected from `orders`, or from `origin` if given. Pass it when `orders` is expensive to compute.
    """
    details = users.select("user_id", col("name").alias("user_name"), "email")
    return salted_left_join(orders, details, "user_id", origin)


class ModelBuild:
    """Runs a single build of the models from a source, usually the warehouse, into the `ModelStore` at `root`.

    Each step writes its table and returns it; `built` maps names to the models built so far.
    """

    def __init__(self, spark: SparkSession, source: TableSource, root: str):
        self.spark = spark
        self.source = source
        self.models = ModelStore(spark, root)
        self.name = self.models.new_build()
        self.built: dict[str, DataFrame] = {}

    def view(self, spec: TableSpec) -> DataFrame:
        """Register a source table as the temporary staging view `stg_NAME`."""
        name = f"stg_{spec.name}"
        if name not in self.built:
            self.built[name] = to_staging(self.source.read(spec), spec)
            self.built[name].createOrReplaceTempView(name)
        return self.built[name]

    def dimension(self, spec: TableSpec) -> DataFrame:
        return self._table(f"dim_{spec.name}", self.view(spec))

    def fact(self) -> DataFrame:
        return self._table(
            "fact_orders", with_product_details(self.view(ORDERS), self.view(PRODUCTS))
        )

    def user_mart(self, orders: DataFrame, users: DataFrame) -> DataFrame:
        """Build the user mart and return it sorted by fraud attempts, descending."""
        mart = self._table("mart_fraud_analysis", marts.fraud_by_user(orders, users))
        return mart.orderBy(desc("total_fraud_attempts"), "user_name", "email")

    def product_mart(self, counts: DataFrame) -> DataFrame:
        """Build the product mart and return it sorted by fraud cases, descending."""
        mart = self._table("mart_fraud_by_product", marts.compute_fraud_rates(counts))
        return mart.orderBy(desc("total_fraud_cases"), *marts.PRODUCT_GROUP_KEYS)

    def savings_mart(self, orders: DataFrame) -> DataFrame:
        return self._table("mart_total_saved_grand", marts.summarize_savings(orders))

    def run(
        self, audit: Callable[[dict[str, DataFrame]], None] | None = None
    ) -> dict[str, DataFrame]:
        """Build and publish all nine models. If the build fails, readers still see the previous version.

        `audit` is called with the views and core tables once they are written, and can abort the build by raising.
        """
        for spec in STAGED_COLUMNS:
            self.view(spec)
        try:
            fact, users, _ = run_concurrently(
                self.spark,
                [
                    self.fact,
                    lambda: self.dimension(USERS),
                    lambda: self.dimension(PRODUCTS),
                ],
            )
            if audit:
                audit(self.built)
            run_concurrently(
                self.spark,
                [
                    lambda: self.user_mart(fact, users),
                    lambda: self.product_mart(
                        marts.count_cases(fact, marts.PRODUCT_GROUP_KEYS)
                    ),
                    lambda: self.savings_mart(fact),
                ],
            )
        except Exception:
            self._discard()
            raise
        self.models.complete(self.name)
        return self.built

    def _table(self, name: str, df: DataFrame) -> DataFrame:
        files.write_whole(
            df,
            self.models.versions_path(name),
            f"build={self.name}",
            codec=files.HISTORY_CODEC,
        )
        self.built[name] = self.spark.read.schema(df.schema).parquet(
            self.models.path(name, self.name)
        )
        return self.built[name]

    def _discard(self) -> None:
        """Delete the tables written by this incomplete build."""
        for name in self.built.keys() & set(MODEL_TABLES):
            file_system, table_path = files.resolve_path(
                self.spark, self.models.path(name, self.name)
            )
            file_system.delete(table_path, True)


def build_report(models: dict[str, DataFrame]) -> DataFrame:
    """Report row and fraud case counts per model. The fraud counts must reconcile from staging through to the marts."""

    def count_fraud_cases(model: DataFrame) -> Column:
        if "status" in model.columns:
            return count_if(is_fraud())
        count_columns = {"total_fraud_attempts", "total_fraud_cases"}.intersection(
            model.columns
        )
        return total(count_columns.pop()) if count_columns else lit(None).cast("bigint")

    def summarize_model(name: str, model: DataFrame) -> DataFrame:
        layer = _LAYERS[name.partition("_")[0]]
        return model.agg(
            lit(name).alias("model_name"),
            lit(layer).alias("layer"),
            lit("view" if layer == "staging" else "table").alias("materialized"),
            count("*").alias("row_count"),
            count_fraud_cases(model).alias("fraud_cases"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_model(name, model) for name, model in models.items()),
    )
