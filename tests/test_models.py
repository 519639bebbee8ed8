"""Test atomic model builds, catalog registration and reconciliation against source tables."""

import uuid
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, udf

from cartwarden.plans import flows, loading
from cartwarden.plans.model_checks import run_model_tests
from cartwarden.plans.models import ModelBuild
from cartwarden.schemas import ORDERS, USERS
from cartwarden.sources.catalog import Catalog
from cartwarden.sources.model_store import MODEL_TABLES, ModelStore
from cartwarden.sources.warehouse import Warehouse
from tests.support import NOON, list_data_files, order, tuples
from tests.test_warehouse import NEXT_NOON, StubTableSource

TABLES = {
    "users": [{"user_id": "U1", "created_date": NOON}],
    "orders": [
        order("first", status="frauds"),
        order("second", status="frauds", created_date=NEXT_NOON),
    ],
}


@pytest.fixture
def first_night(spark, tmp_path) -> tuple[Warehouse, ModelStore]:
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    models = ModelStore(spark, f"{tmp_path}/models")
    flows.run_nightly_pipeline(
        StubTableSource(spark, **TABLES), warehouse, models.root, NOON.date()
    )
    return warehouse, models


def test_catalog_exposes_incremental_loads_and_only_complete_builds(
    spark, first_night, tmp_path
):
    warehouse, models = first_night
    catalog = Catalog(spark, f"w{uuid.uuid4().hex}", f"m{uuid.uuid4().hex}")
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        catalog.name_warehouse(warehouse)
        catalog.name_models(models)
    assert list_data_files(tmp_path) == files_before

    def get_visible_counts() -> list[int]:
        reader_catalog = Catalog(
            spark.newSession(), catalog.warehouse_namespace, catalog.model_namespace
        )
        totals = (
            reader_catalog.model("mart_total_saved_grand"),
            models.read()["mart_total_saved_grand"],
        )
        return [
            catalog.model("fact_orders").count(),
            *(df.first().total_fraud_cases for df in totals),
        ]

    loading.load_day(
        StubTableSource(spark, **TABLES),
        Warehouse(spark, warehouse.root),
        NEXT_NOON.date(),
    )
    assert catalog.model("stg_orders").count() == 2
    files_before = list_data_files(tmp_path)
    with pytest.raises(PySparkException):
        ModelBuild(
            spark, StubTableSource(spark, broken=USERS, **TABLES), models.root
        ).run()
    assert list_data_files(tmp_path) == files_before
    assert [catalog.model(name).count() for name in MODEL_TABLES] == [1, 0, 1, 1, 1, 1]

    audit_counts = []
    builder = ModelBuild(spark, catalog, models.root)
    builder.run(
        audit=lambda core: audit_counts.extend(
            [core["fact_orders"].count(), *get_visible_counts()]
        )
    )
    assert (audit_counts, get_visible_counts()) == ([2, 1, 1, 1], [2, 2, 2])

    other_warehouse = Warehouse(spark, f"{tmp_path}/other")
    loading.backfill(StubTableSource(spark), other_warehouse)
    with pytest.raises(ValueError, match="already names"):
        catalog.name_warehouse(other_warehouse)


def test_model_checks_run_nightly_and_report_stale_or_duplicate_rows(
    spark, first_night, tmp_path
):
    warehouse, models = first_night
    results = spark.read.parquet(f"{models.root}/model_results")
    assert results.count() == 11
    assert tuples(results.filter("NOT passed")) == [
        ("fact_product_known", 1, False),
        ("orders_loaded", 1, False),
    ]

    loading.backfill(StubTableSource(spark, **TABLES), warehouse)
    model_tables = models.read()
    model_tables["dim_users"] = model_tables["dim_users"].union(
        model_tables["dim_users"]
    )
    run_model_tests(
        StubTableSource(spark, **TABLES), warehouse, model_tables, f"{tmp_path}/later"
    )
    assert tuples(
        spark.read.parquet(f"{tmp_path}/later/model_failures").drop("failures")
    ) == [
        ("dim_users", "U1", 1, 2),
        ("fact_orders", "second", 1, 0),
        ("fact_product_known", "P1", 0, 1),
        ("product_mart", '{"category":null,"product_name":null}', 2, 1),
        ("summary_mart", "{}", 2, 1),
        ("user_mart", '{"user_name":null,"email":null}', 2, 1),
    ]


def test_load_and_model_checks_scan_warehouse_keys_once(spark, first_night, tmp_path):
    warehouse, models = first_night
    keys_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_key_reads(key):
        keys_read.add(1)
        return key

    class WarehouseSpy:
        def read(self, spec):
            return warehouse.read(spec).withColumns(
                {spec.key: count_key_reads(spec.key)} if spec is ORDERS else {}
            )

    run_model_tests(
        StubTableSource(spark, **TABLES),
        WarehouseSpy(),
        models.read(),
        f"{tmp_path}/watched",
    )
    assert keys_read.value == warehouse.read(ORDERS).count()


def test_each_layer_is_reconciled_only_against_its_direct_upstream(spark, tmp_path):
    key_counts = {
        "".join(map(str, counts)): counts for counts in product(range(3), repeat=3)
    } | {None: (1, 2, 3)}
    users = [{"user_id": None}]
    source, warehouse, model_source = (
        StubTableSource(
            spark,
            users=users,
            orders=[
                order(key, user_id=None)
                for key in key_counts
                for _ in range(key_counts[key][layer])
            ],
        )
        for layer in range(3)
    )
    run_model_tests(
        source,
        warehouse,
        ModelBuild(spark, model_source, f"{tmp_path}/models").run(),
        str(tmp_path),
    )
    failures = spark.read.parquet(f"{tmp_path}/model_failures")
    for layer, name in enumerate(("orders_loaded", "fact_orders")):
        expected = [
            (name, key, 1, counts[layer + 1], 1)
            for key, counts in key_counts.items()
            if counts[layer] and counts[layer + 1] != 1
        ]
        assert tuples(failures.filter(col("test_name") == name)) == sorted(
            expected, key=lambda row: row[1] or ""
        )
    assert tuples(failures.filter("test_name = 'fact_user_known'")) == [
        ("fact_user_known", None, 0, 30, 30)
    ]


def test_warehouse_and_models_use_zstd_compression(first_night, tmp_path):
    for folder in ("warehouse/orders", "models/versions/fact_orders"):
        footers = [
            pq.read_metadata(file) for file in list_data_files(tmp_path / folder)
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
