"""Verify that warehouse loads, model builds and incremental updates modify only the intended data."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from cartwarden.plans import flows, loading
from cartwarden.plans.incremental import ProductMart, RepairableFact
from cartwarden.plans.models import ModelBuild
from cartwarden.plans.quality import run_checks
from cartwarden.plans.rescoring import rescore, find_verdict_changes
from cartwarden.queries import warehouse as warehouse_queries
from cartwarden.schemas import ORDERS, PRODUCTS, TABLES, USERS, VOUCHERS
from cartwarden.sources.shop import ShopData
from cartwarden.sources.tables import MissingTableError, UpsertTable
from cartwarden.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    assert_matches_sql,
    list_data_files,
    make_df,
    order,
    tuples,
)

DAY = NOON.date()
NEXT_NOON = NOON + timedelta(days=1)


class StubTableSource:
    """In-memory source of rows keyed by table name. The `broken` table raises when its rows are evaluated."""

    def __init__(self, spark, broken=None, **tables):
        self.spark = spark
        self.broken = broken
        self.tables = tables

    def read(self, spec):
        df = make_df(self.spark, self.tables.get(spec.name, []), spec.ddl)
        return (
            df.withColumn(spec.key, raise_error("disk on fire").cast("string"))
            if spec is self.broken
            else df
        )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_conform_schema_casts_all_columns_to_warehouse_types(spark):
    raw_df = spark.sql(
        """SELECT -12.7D AS amount, 'n/a' AS price, int(NULL) AS quantity, 'junk' AS registered_date, 1Y AS tiny,
                  DATE '2025-03-01' AS valid_until, 0.5F AS ratio, true AS flag"""
    )
    conformed_df = loading.conform_schema(raw_df)
    types = [sql_type for _, sql_type in conformed_df.dtypes]
    assert types == [
        "bigint",
        "bigint",
        "bigint",
        "timestamp",
        "bigint",
        "timestamp",
        "double",
        "string",
    ]
    assert tuples(
        conformed_df.withColumn("valid_until", col("valid_until").cast("string"))
    ) == [(-12, 0, 0, None, 1, "2025-03-01 00:00:00", 0.5, "true")]


def test_extract_day_includes_midnight_and_excludes_next_midnight(spark):
    start = datetime(2025, 3, 1)
    microsecond = timedelta(microseconds=1)
    end = start + timedelta(days=1)
    timestamps = {
        "before": start - microsecond,
        "first": start,
        "last": end - microsecond,
        "next": end,
    }
    orders_df = make_df(
        spark,
        [
            order(key, created_date=ts)
            for key, ts in (timestamps | {"undated": None}).items()
        ],
        ORDERS.ddl,
    )
    assert tuples(loading.extract_day(orders_df, DAY), "order_id") == [
        ("first",),
        ("last",),
    ]


def test_daily_load_overwrites_only_its_partition_and_skips_empty_input(
    spark, warehouse, tmp_path
):
    orders = [
        order("old"),
        order("other", created_date=NEXT_NOON),
        order("undated", created_date=None),
    ]
    backfill_source = StubTableSource(spark, orders=orders)
    assert loading.backfill(backfill_source, warehouse)[-1] == loading.LoadResult(
        "orders", 2, 1
    )

    assert (
        loading.load_day(StubTableSource(spark, orders=[order("new")]), warehouse, DAY)[
            -1
        ].message
        == "Success: 1 rows"
    )
    assert tuples(warehouse.read(ORDERS), "order_id", "load_day") == [
        ("new", DAY),
        ("other", NEXT_NOON.date()),
    ]

    files_before = list_data_files(tmp_path)
    assert {
        result.message
        for result in loading.load_day(StubTableSource(spark), warehouse, DAY)
    } == {"No data"}
    assert list_data_files(tmp_path) == files_before


def test_backfill_loads_only_requested_date_range(spark, warehouse):
    source = StubTableSource(
        spark,
        orders=[
            order(str(day), created_date=NOON.replace(day=day)) for day in range(1, 6)
        ],
    )
    loading.backfill(source, warehouse, date(2025, 3, 2), date(2025, 3, 4))
    assert tuples(warehouse.read(ORDERS), "order_id") == [("2",), ("3",), ("4",)]


def test_nightly_pipeline_records_load_failure_and_completes_on_rerun(
    spark, warehouse, tmp_path
):
    tables = {
        "vouchers": [{"voucher_code": "V1", "created_date": NOON}],
        "orders": [order("1", status="frauds")],
    }
    with pytest.raises(PySparkException):
        flows.run_nightly_pipeline(
            StubTableSource(spark, broken=VOUCHERS, **tables),
            warehouse,
            f"{tmp_path}/models",
            DAY,
        )
    [notice] = warehouse.failure_notices.read().collect()
    assert (notice.table_name, notice.first_day) == (
        "vouchers",
        DAY,
    ) and "disk on fire" in notice.error
    assert (
        not (tmp_path / "warehouse/orders").exists()
        and not (tmp_path / "models").exists()
    )

    models = flows.run_nightly_pipeline(
        StubTableSource(spark, **tables), warehouse, f"{tmp_path}/models", DAY
    )
    assert tuples(models["mart_total_saved_grand"]) == [(100_000, 0, 100_000, 1, 100.0)]


def test_late_arriving_orders_rewrite_only_affected_partitions(
    spark, warehouse, tmp_path
):
    initial_orders = [order("a"), order("b", created_date=NEXT_NOON)]
    loading.load_table(make_df(spark, initial_orders, ORDERS.ddl), warehouse, ORDERS)
    unaffected_files = list_data_files(
        tmp_path / "warehouse/orders/load_day=2025-03-02"
    )

    updated_df = make_df(
        spark,
        [*initial_orders, order("c"), order("d", created_date=datetime(1999, 1, 1))],
        ORDERS.ddl,
    )
    reload_report_df = loading.reload_stale_days(updated_df, warehouse, ORDERS)
    assert tuples(reload_report_df) == [
        (date(1999, 1, 1), 0, True),
        (DAY, 1, True),
        (NEXT_NOON.date(), 1, False),
    ]
    assert tuples(warehouse.read(ORDERS), "order_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]
    files_after_reload = list_data_files(tmp_path)
    assert unaffected_files and unaffected_files <= files_after_reload

    assert (
        loading.reload_stale_days(updated_df, warehouse, ORDERS)
        .filter("reloaded")
        .isEmpty()
    )
    assert list_data_files(tmp_path) == files_after_reload


def test_covering_ranges_merge_sparse_days_within_max_ranges():
    def compute_day_ranges(days: list[int], max_ranges: int) -> list[tuple[int, int]]:
        ranges = loading.compute_covering_ranges(
            [DAY.replace(day=day) for day in days], max_ranges
        )
        return [(first.day, last.day) for first, last in ranges]

    assert compute_day_ranges([], 3) == []
    assert compute_day_ranges([20, 1, 2, 5, 21], 3) == [(1, 2), (5, 5), (20, 21)]
    assert compute_day_ranges([20, 1, 2, 5, 21], 2) == [(1, 5), (20, 21)]


def test_missing_source_table_fails_build_before_writing(spark, warehouse, tmp_path):
    for spec in (USERS, PRODUCTS):
        loading.load_table(make_df(spark, [], spec.ddl), warehouse, spec)
    with pytest.raises(MissingTableError, match="orders"):
        ModelBuild(spark, warehouse, f"{tmp_path}/models").run()
    assert not (tmp_path / "models").exists()


def test_rebuild_overwrites_marts_and_groups_duplicate_names_and_unmatched_keys(
    spark, tmp_path
):
    # The user data is synthetic.
    user_names = {"U1": "ani", "U2": "ani", "U3": "budi"}
    product_names = {"P1": "kite", "P2": "kite", "P3": "top"}
    users = [
        {"user_id": key, "name": name, "email": f"{name}@x.test"}
        for key, name in user_names.items()
    ]
    products = [
        {"product_id": key, "category": "toys", "product_name": name}
        for key, name in product_names.items()
    ]
    order_specs = [
        "U1 P1 US frauds",
        "U2 P2 SG frauds",
        "U1 P1 US frauds",
        "U3 P1 ID genuine",
        "U3 P3 ID genuine",
    ]
    order_specs += ["U8 P9 - frauds", "U9 P9 - frauds", "U3 P9 ID genuine"]
    orders = [
        order(
            str(n),
            user_id=user_id,
            product_id=product_id,
            amount=100 * n,
            status=status,
        )
        | {"country": country.strip("-") or None}
        for n, (user_id, product_id, country, status) in enumerate(
            map(str.split, order_specs), 1
        )
    ]
    ModelBuild(
        spark,
        StubTableSource(spark, orders=[order("gone", status="frauds")]),
        str(tmp_path),
    ).run()
    models = ModelBuild(
        spark,
        StubTableSource(spark, users=users, products=products, orders=orders),
        str(tmp_path),
    ).run()

    assert spark.table("stg_orders").count() == models["fact_orders"].count() == 8
    fraud_by_user = tuples(models["mart_fraud_analysis"])
    assert fraud_by_user == [
        (None, None, 2, 1300, None),
        ("ani", "ani@x.test", 3, 600, "SG, US"),
    ]
    assert tuples(models["mart_fraud_by_product"]) == [
        (None, None, 3, 2, 66.67),
        ("toys", "kite", 4, 3, 75.0),
    ]
    assert tuples(models["mart_total_saved_grand"]) == [(1900, 1700, 3600, 5, 52.78)]


@pytest.mark.parametrize(
    "query, measure",
    [
        (warehouse_queries.fraud_by_user, "total_fraud_attempts"),
        (warehouse_queries.fraud_by_product, "total_fraud_cases"),
    ],
)
def test_marts_are_sorted_by_fraud_count_descending(spark, sample_shop, query, measure):
    counts = [row[measure] for row in query(spark, sample_shop).collect()]
    assert counts == sorted(counts, reverse=True)


def test_mart_merge_counts_each_order_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    products_df = make_df(
        spark, [{"product_id": "P1", "category": "toys"}], PRODUCTS.ddl
    )
    mart = ProductMart(spark, str(tmp_path))
    initial_orders = [
        order("1", status="genuine"),
        order("2", product_id=None, status="frauds"),
    ]
    mart.build(make_df(spark, initial_orders, ORDERS.ddl), products_df)
    assert tuples(mart.read()) == [(None, None, 1, 1, 100.0)]

    verdicts = [("1", "frauds"), ("3", "frauds"), ("3", "genuine")]
    incoming_orders = [
        order(key, status=status, arrival_seq=n)
        for n, (key, status) in enumerate(verdicts)
    ]
    incoming_df = make_df(spark, incoming_orders, f"{ORDERS.ddl}, arrival_seq bigint")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(UpsertTable, "upsert")
        mart.merge(incoming_df, products_df)
    for _ in range(2):
        mart.merge(incoming_df, products_df)
        assert tuples(mart.read()) == [
            (None, None, 1, 1, 100.0),
            ("toys", None, 2, 1, 50.0),
        ]


def test_fact_repair_rewrites_only_orders_with_late_arriving_products(spark, tmp_path):
    def make_products_df(price: int, *product_ids: str):
        return make_df(
            spark,
            [{"product_id": key, "price": price} for key in product_ids],
            PRODUCTS.ddl,
        )

    fact = RepairableFact(spark, str(tmp_path))
    orders = [order(f"for {key}", product_id=key) for key in (None, "P1", "P2", "P3")]
    fact.build(make_df(spark, orders, ORDERS.ddl), make_products_df(1, "P1"))
    unaffected_files = list_data_files(
        tmp_path / "repairable_fact_orders/late_product=false"
    )
    fact.repair(make_products_df(2, "P1", "P2"))
    fact.repair(make_products_df(3, "P2", "P3"))
    assert tuples(fact.read(), "product_id", "unit_price") == [
        (None, None),
        ("P1", 1),
        ("P2", 2),
        ("P3", 3),
    ]

    files_before = list_data_files(tmp_path)
    fact.repair(make_products_df(3, "P2", "P3"))
    assert unaffected_files and unaffected_files <= files_before == list_data_files(
        tmp_path
    )


def test_rescoring_changes_only_status_and_is_idempotent(spark, awkward_shop, tmp_path):
    orders_df = ShopData(spark, awkward_shop).orders()
    rescored_df, changes_df = rescore(orders_df, str(tmp_path))
    assert tuples(rescored_df.drop("status")) == tuples(orders_df.drop("status"))
    assert not changes_df.isEmpty() and find_verdict_changes(rescored_df).isEmpty()


def test_quality_checks_write_check_name_and_row_key_for_failures(spark, tmp_path):
    orders = [
        order("fine", status="genuine"),
        order("bad", status="genuine", user_id="U2", amount=0),
    ]
    run_checks(
        StubTableSource(
            spark,
            users=[{"user_id": "U1"}],
            products=[{"product_id": "P1"}],
            orders=orders,
        ),
        str(tmp_path),
    )
    failures_df = spark.read.parquet(f"{tmp_path}/failed_checks")
    assert tuples(failures_df) == [("amount_positive", "bad"), ("user_known", "bad")]


def test_end_to_end_pipeline_can_be_rerun_after_failure(
    spark, awkward_shop, tmp_path, monkeypatch
):
    shop = ShopData(spark, awkward_shop)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ModelBuild, "run")
        flows.run_end_to_end(shop, str(tmp_path))

    def read_output_tables() -> list:
        table_dirs = [
            f"{layer}/{spec.name}"
            for layer in ("store", "warehouse")
            for spec in TABLES
        ]
        table_dirs += [
            "store/rejected_users",
            "consumer/rejects",
            "consumer/log",
            "consumer/alerts",
        ]
        return [
            tuples(spark.read.parquet(f"{tmp_path}/{table_dir}"))
            for table_dir in table_dirs
        ]

    tables_before = read_output_tables()
    mart_df = flows.run_end_to_end(shop, str(tmp_path))["mart_fraud_by_product"]
    assert all(tables_before) and read_output_tables() == tables_before
    assert_matches_sql(mart_df, "orders_end_to_end", awkward_shop)
