"""Incremental model updates between full rebuilds, without re-aggregating or rewriting historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwarden.plans import marts
from cartwarden.plans.models import FACT_DDL, to_staging, with_product_details
from cartwarden.schemas import ORDERS
from cartwarden.sources.tables import AppendTable, UpsertTable

_HISTORY_COMMIT = "history"


class ProductMart:
    """The fraud-by-product mart, updated incrementally as orders arrive.

    Counts are also stored for groups without fraud, since their first case may arrive later. A ledger of
    processed orders prevents double counting.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = AppendTable(
            spark,
            f"{root}/counted_orders",
            "order_id string, product_id string, status string",
        )
        self.counts = UpsertTable(
            spark,
            f"{root}/counts",
            "category string, product_name string, total_transactions bigint, total_fraud_cases bigint",
            marts.PRODUCT_GROUP_KEYS,
        )

    def build(self, orders: DataFrame, products: DataFrame) -> None:
        """Initialize the mart from the stored orders, which must have unique ids."""
        if set(self.ledger.commits()) - {_HISTORY_COMMIT}:
            raise ValueError(
                "the mart has been merged into already; merge further orders instead"
            )
        self.ledger.append(orders, _HISTORY_COMMIT)
        self._catch_up(products)

    def merge(self, orders: DataFrame, products: DataFrame) -> None:
        """Merge unprocessed orders into the counts, keeping the first arrival of each order id."""
        self.ledger.insert_new(orders, "order_id", "arrival_seq")
        self._catch_up(products)

    def read(self) -> DataFrame:
        return marts.compute_fraud_rates(self.counts.read())

    def _catch_up(self, products: DataFrame) -> None:
        """Apply each pending ledger commit exactly once, including any left by an interrupted merge."""
        for commit in sorted(set(self.ledger.commits()) - set(self.counts.commits())):
            delta = marts.count_cases_by_product_attributes(
                self.ledger.read(commit), products
            )
            updated = marts.sum_counts(
                self.counts.read(matching=delta).unionByName(delta),
                marts.PRODUCT_GROUP_KEYS,
            )
            self.counts.upsert(updated, commit)


class RepairableFact:
    """The order fact table, partitioned so that late-arriving products can be backfilled.

    Orders whose product was unknown at build time go to a separate partition. A repair rewrites only that
    partition, regardless of how many days the orders span.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/repairable_fact_orders"

    def build(self, orders: DataFrame, products: DataFrame) -> None:
        fact = _look_up(to_staging(orders, ORDERS), products).withColumn(
            "late_product", ~col("product_known")
        )
        self._write(fact, "static")

    def repair(self, new_products: DataFrame) -> None:
        """Backfill unmatched orders from `new_products`. Rows that already have a product are left unchanged."""
        late_orders = self.read().filter("late_product")
        unmatched = late_orders.filter(~col("product_known")).drop(
            "category", "product_name", "unit_price", "product_known"
        )
        enriched = _look_up(unmatched, new_products)
        if not enriched.filter("product_known").isEmpty():
            self._write(
                late_orders.filter("product_known").unionByName(enriched), "dynamic"
            )

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(
            f"{FACT_DDL}, product_known boolean, late_product boolean"
        )
        return reader.parquet(self.path)

    def repaired(self) -> DataFrame:
        return self.read().filter(col("late_product") & col("product_known"))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("late_product").parquet(self.path)


def _look_up(orders: DataFrame, products: DataFrame) -> DataFrame:
    enriched = with_product_details(orders, products, lit(True).alias("product_known"))
    return enriched.fillna(False, "product_known")
