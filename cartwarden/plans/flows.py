"""Pipelines that chain several jobs. Every step is idempotent, so rerunning an interrupted pipeline completes it."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.plans.ingest import ingest_feed
from cartwarden.plans.loading import backfill, load_day
from cartwarden.plans.model_checks import run_model_tests
from cartwarden.plans.models import ModelBuild
from cartwarden.plans.store_setup import restore_store
from cartwarden.schemas import MASTERS
from cartwarden.session import run_concurrently
from cartwarden.sources.shop import ShopData, TableSource
from cartwarden.sources.store import Store
from cartwarden.sources.warehouse import Warehouse
from cartwarden.streaming.consumer import OrderConsumer

log = logging.getLogger(__name__)


def run_nightly_pipeline(
    source: TableSource, warehouse: Warehouse, models_root: str, day: date
) -> dict[str, DataFrame]:
    """Load one day, then rebuild and test the models. If a load or the build fails, the models are left unchanged.

    Test failures are logged but do not trigger a rollback. All test results are written alongside the models.
    """
    for result in load_day(source, warehouse, day):
        log.info("%s of %s: %s", result.table_name, day, result.message)
    models = ModelBuild(warehouse.spark, warehouse, models_root).run()
    for test in (
        run_model_tests(source, warehouse, models, models_root)
        .filter("NOT passed")
        .collect()
    ):
        log.warning("test %s has %d failures", test.test_name, test.failures)
    return models


def run_end_to_end(
    shop: ShopData, root: str, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Build the marts from a directory of shop data, loading it through a store and a warehouse under `root`."""
    spark = shop.spark
    store = Store(spark, f"{root}/store")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    restore_store(store, shop)

    # The consumer does not read the master tables, so it can run concurrently with feed ingestion.
    consumer_job = partial(
        OrderConsumer(store, f"{root}/consumer", policy).drain, shop.message_stream()
    )
    ingest_jobs = [
        partial(ingest_feed, store, spec, shop.feed(spec)) for spec in MASTERS
    ]
    *ingest_results, _ = run_concurrently(spark, [*ingest_jobs, consumer_job])
    for result in (*ingest_results, *backfill(store, warehouse)):
        log.info("%s", result)
    return ModelBuild(spark, warehouse, f"{root}/models").run()
