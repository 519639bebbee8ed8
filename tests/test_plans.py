"""Test physical plans for scalability: pushdown, shuffles and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cartwarden.operators import joins, ordered
from cartwarden.plans.loading import extract_day
from cartwarden.plans.master_keys import with_violation_flags
from cartwarden.plans.messages import score
from cartwarden.plans.models import with_product_details, with_user_details
from cartwarden.plans.quality import find_failed_checks
from cartwarden.queries import analysis, get_query_registry
from cartwarden.reports.behaviour import compute_order_velocity
from cartwarden.sources.shop import ShopData
from cartwarden.streaming.lookups import ReviewMatcher
from cartwarden.workspace import Scratch
from tests.support import settings, tuples

REPORTS = [
    name
    for name, query in get_query_registry().items()
    if query.__module__ == analysis.__name__
]

# Thresholds scaled down so that a small table is treated like a huge one.
SKEW_PRONE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    ordered.ROWS_PER_SLICE_SETTING: 200,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed_orders(spark) -> DataFrame:
    """Return orders in which a third of the rows share the same product and timestamp."""
    product_expr = "IF(id % 3 = 0, 0, id % 5000) AS product_id"
    timestamp_expr = "IF(id % 3 = 0, 7, id) AS at"
    return spark.range(0, 90_000, numPartitions=30).selectExpr(
        "id AS order_id", product_expr, timestamp_expr
    )


def compute_max_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_shop, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas",
        plan_of(get_query_registry()[name](spark, awkward_shop)),
    )


def test_date_filter_is_pushed_down_to_scan(spark, sample_shop, plan_of):
    plan = plan_of(
        extract_day(ShopData(spark, sample_shop).orders(), date(2025, 2, 16))
    )
    assert (
        "GreaterThanOrEqual(created_date,2025-02-16T00:00), LessThan(created_date,2025-02-17T00:00)"
        in plan
    )


def test_mart_scan_prunes_unused_columns(spark, sample_shop, plan_of):
    assert "struct<product_id:string,status:string>" in plan_of(
        analysis.fraud_by_category(spark, sample_shop)
    )


def test_filtered_scoring_avoids_shuffle_and_reparsing(spark, sample_shop, plan_of):
    plan = plan_of(
        score(ShopData(spark, sample_shop).messages()).where("status = 'frauds'")
    )
    # One regex extracts fields from the standard layout; the other preprocesses the rest for a single from_json call.
    assert "Exchange" not in plan and (
        plan.count("regexp_replace("),
        plan.count("from_json("),
    ) == (2, 1)


def test_scoring_codegen_stays_below_jit_method_size_limit(spark, sample_shop, plan_of):
    code = plan_of(score(ShopData(spark, sample_shop).messages()), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("limit, rows_left", [(10, 5), (9, 1000)])
def test_prefilter_avoids_shuffle_and_respects_broadcast_key_limit(
    spark, plan_of, limit, rows_left
):
    keys_df, lookup_df = (
        ids.selectExpr("string(id) AS key")
        for ids in (spark.range(995, 1005), spark.range(1000))
    )
    with settings(spark, SKEW_PRONE_CONF | {joins.MAX_BROADCAST_KEYS_SETTING: limit}):
        filtered_df = joins.prefilter_by_keys(
            lookup_df, "key", keys_df, keys_df.count()
        )
        assert (
            "Exchange hashpartitioning" not in plan_of(filtered_df)
            and filtered_df.count() == rows_left
        )


def test_lookup_joins_split_hot_product_across_partitions(spark, skewed_orders):
    products = spark.range(5000).selectExpr(
        "id AS product_id", "'' AS category", "'' AS product_name", "id AS price"
    )
    with settings(spark, SKEW_PRONE_CONF):
        assert (
            compute_max_task_share(with_product_details(skewed_orders, products)) < 0.1
        )
        product_counts = skewed_orders.groupBy("product_id").count()
        assert (
            compute_max_task_share(
                joins.join_aggregate(skewed_orders, product_counts, "product_id")
            )
            < 0.1
        )


@pytest.mark.parametrize(
    "hot_id", ["0", "-1", "NULL"], ids=["known", "unknown", "missing"]
)
def test_lookup_joins_split_hot_key_below_aqe_skew_threshold(
    spark, skewed_orders, hot_id
):
    key_expr = f"IF(product_id = 0, {hot_id}, product_id)"
    orders = skewed_orders.selectExpr(
        "order_id", f"{key_expr} AS product_id", f"{key_expr} AS user_id"
    )
    products = spark.range(5000).selectExpr(
        "id AS product_id", "'' AS category", "'' AS product_name", "id AS price"
    )
    users = spark.range(5000).selectExpr("id AS user_id", "'' AS name", "'' AS email")
    with settings(
        spark,
        SKEW_PRONE_CONF
        | {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m"},
    ):
        fact_df = with_product_details(orders, products)
        assert compute_max_task_share(with_user_details(fact_df, users)) < 0.1
        assert compute_max_task_share(fact_df) < 0.1


@pytest.mark.parametrize("hot_in_origin", ["true", "key = 7", "false"])
def test_salted_join_matches_left_join_regardless_of_hot_keys(spark, hot_in_origin):
    df = spark.range(3000).selectExpr(
        "id % 1000 AS number", "nullif(IF(id % 2 = 0, 0, id % 500), 1) AS key"
    )
    lookup_df = spark.range(600).selectExpr(
        "id AS detail", "nullif(id % 400, 3) AS key"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = joins.salted_left_join(
            df, lookup_df, "key", origin=df.where(hot_in_origin)
        )
        assert tuples(result) == tuples(
            df.join(lookup_df, "key", "left"), "number", "key", "detail"
        )


def test_window_operators_split_hot_key_across_partitions(spark, skewed_orders):
    keys = ["product_id"]
    order_by = ["at", "order_id"]
    with settings(spark, SKEW_PRONE_CONF):
        assert (
            compute_max_task_share(
                ordered.with_row_number(skewed_orders, keys, order_by, "number")
            )
            < 0.1
        )
        assert (
            compute_max_task_share(
                ordered.with_row_number(skewed_orders, [], order_by, "number")
            )
            < 0.1
        )
        assert (
            compute_max_task_share(
                ordered.with_previous(skewed_orders, keys, order_by, [])
            )
            < 0.1
        )
        lookbacks = {"recent": ordered.Lookback("order_id", 100)}
        assert (
            compute_max_task_share(
                ordered.with_lookbacks(skewed_orders, keys, *order_by, lookbacks)
            )
            < 0.1
        )


def test_velocity_scans_orders_twice_and_splits_hot_user(spark, skewed_orders):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    created_expr = (
        "timestampadd(SECOND, at, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS created_date"
    )
    orders = skewed_orders.selectExpr(
        "order_id",
        "product_id AS user_id",
        "1 AS amount",
        "'frauds' AS status",
        created_expr,
    )
    with settings(spark, SKEW_PRONE_CONF):
        assert (
            compute_max_task_share(
                compute_order_velocity(
                    orders.mapInArrow(count_rows_read, orders.schema)
                )
            )
            < 0.1
        )
    assert rows_read.value == 2 * orders.count()


def test_null_voucher_codes_are_filtered_before_shuffle(spark, sample_shop, plan_of):
    shop = ShopData(spark, sample_shop)
    with settings(spark, SKEW_PRONE_CONF):
        plan = plan_of(with_violation_flags(shop.checkouts(), shop))
    pushed_filters = re.findall(
        r"Exchange hashpartitioning\(voucher_code.*?PushedFilters: \[(.*?)\]",
        plan,
        re.DOTALL,
    )
    assert len(pushed_filters) == 2 and all(
        "IsNotNull(voucher_code)" in filters for filters in pushed_filters
    )


def test_quality_checks_do_not_shuffle_orders(spark, sample_shop, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), Scratch(
        spark
    ) as scratch:
        assert "Exchange hashpartitioning" not in plan_of(
            find_failed_checks(ShopData(spark, sample_shop), scratch)
        )


def test_review_join_partitions_by_order_id_and_time_bucket(
    spark, sample_shop, plan_of, tmp_path
):
    shop = ShopData(spark, sample_shop)
    with settings(spark, SKEW_PRONE_CONF):
        plan = plan_of(
            ReviewMatcher(spark, str(tmp_path))._pairs(
                score(shop.messages()), shop.reviews()
            )
        )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, period#", plan)) == 2
    )
