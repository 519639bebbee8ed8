"""Warehouse loads, models and marts."""

import logging
import uuid
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from cartwarden.functions.rules import is_fraud
from cartwarden.plans import flows, loading, marts
from cartwarden.plans.incremental import ProductMart, RepairableFact
from cartwarden.plans.ingest import get_new_rows
from cartwarden.plans.messages import get_new_orders, score
from cartwarden.plans.model_checks import run_model_tests
from cartwarden.plans.models import (
    ModelBuild,
    build_report,
    with_product_details,
    with_user_details,
)
from cartwarden.plans.quality import run_checks
from cartwarden.reports.dictionary import build_data_dictionary
from cartwarden.schemas import ORDERS, PRODUCTS, TABLES, USERS
from cartwarden.sources.catalog import Catalog
from cartwarden.sources.model_store import ModelStore
from cartwarden.sources.shop import ShopData
from cartwarden.sources.warehouse import LOAD_DAY, Warehouse
from cartwarden.workspace import materialize, new_work_dir

log = logging.getLogger(__name__)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


def _create_model_builder(spark: SparkSession, data_dir: str) -> ModelBuild:
    return ModelBuild(spark, ShopData(spark, data_dir), new_work_dir(spark, "models"))


def daily_extract(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 16)
) -> DataFrame:
    """Extract one day's orders, cleaned and cast to the warehouse schema."""
    return loading.extract_day(ShopData(spark, data_dir).orders(), day)


def daily_load(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 16)
) -> DataFrame:
    """Load one day into an empty warehouse twice to exercise idempotency, and summarize each table."""
    shop = ShopData(spark, data_dir)
    warehouse = _create_warehouse(spark)
    loading.load_day(shop, warehouse, day)
    return loading.build_daily_report(
        warehouse, day, loading.load_day(shop, warehouse, day)
    )


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history into an empty warehouse, and return control totals per table and day."""
    warehouse = _create_warehouse(spark)
    for result in loading.backfill(ShopData(spark, data_dir), warehouse):
        log.info("%s", result)
    return loading.compute_control_totals(warehouse).drop("last_created")


def late_order_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored orders, reload the daily partitions with late-arriving orders, and report on every day."""
    shop = ShopData(spark, data_dir)
    warehouse = _create_warehouse(spark)
    stored_orders_df = shop.orders()
    loading.load_table(stored_orders_df, warehouse, ORDERS)
    new_orders_df = materialize(
        get_new_orders(shop.messages(), stored_orders_df).select(*ORDERS.columns),
        "new-orders",
    )
    reload_status_df = loading.reload_stale_days(
        stored_orders_df.unionByName(new_orders_df), warehouse, ORDERS
    )
    measures = {
        "rows_after": count("*"),
        "amount_total": F.sum("amount"),
        "fraud_cases": count_if(is_fraud()),
    }
    totals_df = (
        warehouse.read(ORDERS)
        .groupBy(LOAD_DAY)
        .agg(*(column.alias(name) for name, column in measures.items()))
    )
    return totals_df.join(reload_status_df, LOAD_DAY).select(
        LOAD_DAY, "rows_before", *measures, "reloaded"
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders staging view, with widened numeric types, the timestamp labelled UTC and no voucher."""
    return _create_model_builder(spark, data_dir).view(ORDERS)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension table."""
    return _create_model_builder(spark, data_dir).dimension(USERS)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension table."""
    return _create_model_builder(spark, data_dir).dimension(PRODUCTS)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders fact table, enriched with product category, name and list price."""
    return _create_model_builder(spark, data_dir).fact()


def orders_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema for dashboards by joining each order to its product and user."""
    builder = _create_model_builder(spark, data_dir)
    orders_df = builder.view(ORDERS)
    return with_user_details(
        with_product_details(orders_df, builder.view(PRODUCTS)),
        builder.view(USERS),
        origin=orders_df,
    )


def fraud_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud attempts, amounts and countries by user name and email."""
    builder = _create_model_builder(spark, data_dir)
    return builder.user_mart(builder.view(ORDERS), builder.view(USERS))


def fraud_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, fraud cases and fraud rate per category and product name."""
    builder = _create_model_builder(spark, data_dir)
    return builder.product_mart(
        marts.count_cases_by_product_attributes(
            builder.view(ORDERS), builder.view(PRODUCTS)
        )
    )


def savings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the savings KPIs: prevented fraud losses, revenue and savings rate."""
    builder = _create_model_builder(spark, data_dir)
    return builder.savings_mart(builder.view(ORDERS))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine models and report the row and fraud case counts of each."""
    return build_report(_create_model_builder(spark, data_dir).run())


def _build_warehouse_with_stale_models(
    shop: ShopData, day: date
) -> tuple[Warehouse, ModelStore]:
    """Return a fully loaded warehouse and stale models built only from the data before `day`."""
    warehouse = _create_warehouse(shop.spark)
    model_store = ModelStore(shop.spark, new_work_dir(shop.spark, "models"))
    loading.backfill(shop, warehouse, last_day=day - timedelta(days=1))
    ModelBuild(shop.spark, warehouse, model_store.root).run()
    loading.backfill(shop, warehouse, first_day=day)
    return warehouse, model_store


def _union_stages(stages: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("stage"), "*") for name, df in stages.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def swap_models(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 16)
) -> DataFrame:
    """Simulate a failed rebuild and report what readers see before, during and after it, and after a retry."""
    warehouse, model_store = _build_warehouse_with_stale_models(
        ShopData(spark, data_dir), day
    )
    snapshots = {"before": model_store.read()}

    def inject_failure(core_tables: dict[str, DataFrame]) -> None:
        snapshots["during"] = model_store.read()
        raise InterruptedError(
            f"the drill stops the build after {', '.join(sorted(core_tables))}"
        )

    try:
        ModelBuild(spark, warehouse, model_store.root).run(audit=inject_failure)
    except InterruptedError as error:
        log.warning("the rebuild failed: %s", error)
    snapshots["failed"] = model_store.read()
    ModelBuild(spark, warehouse, model_store.root).run()
    snapshots["rebuilt"] = model_store.read()
    return _union_stages(
        {stage: build_report(tables) for stage, tables in snapshots.items()}
    ).drop("layer", "materialized")


def model_tests(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 28)
) -> DataFrame:
    """Report the failures of each model test, first on stale models and then after a rebuild."""
    shop = ShopData(spark, data_dir)
    warehouse, model_store = _build_warehouse_with_stale_models(shop, day)
    stale_results_df = run_model_tests(
        shop, warehouse, model_store.read(), f"{model_store.root}/stale"
    )
    ModelBuild(spark, warehouse, model_store.root).run()
    return _union_stages(
        {
            "stale": stale_results_df,
            "fresh": run_model_tests(
                shop, warehouse, model_store.read(), f"{model_store.root}/fresh"
            ),
        }
    )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 16)
) -> DataFrame:
    """Register the warehouse tables mid-backfill, build and register the models, and profile both via the catalog."""
    shop = ShopData(spark, data_dir)
    warehouse = _create_warehouse(spark)
    suffix = uuid.uuid4().hex[:12]
    catalog = Catalog(
        spark,
        f"warehouse_{suffix}",
        f"analytics_{suffix}",
        home=new_work_dir(spark, "namespaces"),
    )
    loading.backfill(shop, warehouse, last_day=day - timedelta(days=1))
    catalog.name_warehouse(warehouse)
    loading.backfill(shop, warehouse, first_day=day)
    builder = ModelBuild(spark, catalog, new_work_dir(spark, "models"))
    builder.run()
    catalog.name_models(builder.models)
    tables = {spec.name: catalog.read(spec).drop(LOAD_DAY) for spec in TABLES}
    tables |= {
        name: catalog.model(name)
        for name in ("dim_users", "dim_products", "fact_orders")
    }
    return build_data_dictionary(tables)


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that fail each of the model build's data quality checks."""
    return run_checks(ShopData(spark, data_dir), new_work_dir(spark, "failed-checks"))


def late_product_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, backfill late-arriving products from the feed, and return the repaired rows."""
    shop = ShopData(spark, data_dir)
    fact_table = RepairableFact(spark, new_work_dir(spark, "fact"))
    fact_table.build(shop.orders(), shop.products())
    fact_table.repair(
        materialize(
            get_new_rows(shop.feed(PRODUCTS), shop.products(), PRODUCTS), "new-products"
        )
    )
    return fact_table.repaired().select(
        "order_id", "product_id", "category", "product_name", "unit_price"
    )


def incremental_fraud_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart from the stored orders, then update it incrementally from the messages."""
    shop = ShopData(spark, data_dir)
    mart = ProductMart(spark, new_work_dir(spark, "product-mart"))
    mart.build(shop.orders(), shop.products())
    mart.merge(score(shop.messages()), shop.products())
    return mart.read()


def nightly_refresh(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 28)
) -> DataFrame:
    """Run the nightly pipeline for `day` after backfilling all earlier days, and return the rebuilt user mart."""
    shop = ShopData(spark, data_dir)
    warehouse = _create_warehouse(spark)
    loading.backfill(shop, warehouse, last_day=day - timedelta(days=1))
    return flows.run_nightly_pipeline(
        shop, warehouse, new_work_dir(spark, "models"), day
    )["mart_fraud_analysis"]


def orders_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from feeds and messages to the marts, and return the product mart."""
    return flows.run_end_to_end(ShopData(spark, data_dir), new_work_dir(spark, "shop"))[
        "mart_fraud_by_product"
    ]
