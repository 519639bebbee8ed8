"""Data tests for the nightly build. They reconcile the store, warehouse, star schema and marts without modifying them."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from cartwarden.files import overwrite_table
from cartwarden.functions.numbers import total
from cartwarden.functions.rules import is_fraud
from cartwarden.operators.joins import add_optimizer_barrier
from cartwarden.plans.marts import PRODUCT_GROUP_KEYS
from cartwarden.schemas import ORDERS, PRODUCTS, USERS
from cartwarden.sources.shop import TableSource

# Maps each table to its (load test, model test) names. A model test is named after its model.
_KEY_TESTS = {
    USERS: ("users_loaded", "dim_users"),
    PRODUCTS: ("products_loaded", "dim_products"),
    ORDERS: ("orders_loaded", "fact_orders"),
}
_TEST_NAMES = (
    *(name for names in _KEY_TESTS.values() for name in names),
    "fact_user_known",
    "fact_product_known",
    "user_mart",
    "product_mart",
    "summary_mart",
)


def run_model_tests(
    store: TableSource,
    warehouse: TableSource,
    models: Mapping[str, DataFrame],
    root: str,
) -> DataFrame:
    """Run all tests, write `model_failures` and `model_results` under `root`, and return the results.

    The result columns are (test_name, failures, passed). Each failure row identifies the key or group in `subject`,
    with the `expected` and `found` number of rows or fraud cases.
    """
    failures = overwrite_table(
        reduce(DataFrame.unionByName, _iter_test_failures(store, warehouse, models)),
        root,
        "model_failures",
    )
    counts = failures.agg(
        *(
            total("failures", where=col("test_name") == name).alias(name)
            for name in _TEST_NAMES
        )
    )
    results = counts.unpivot([], list(_TEST_NAMES), "test_name", "failures").withColumn(
        "passed", col("failures") == 0
    )
    return overwrite_table(results, root, "model_results")


def read_latest_results(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest results written by `run_model_tests` under `root`."""
    return spark.read.parquet(f"{root}/model_results")


def _iter_test_failures(
    store: TableSource, warehouse: TableSource, models: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    for spec, (load_test, model_name) in _KEY_TESTS.items():
        yield _find_key_count_mismatches(
            store.read(spec),
            {load_test: warehouse.read(spec), model_name: models[model_name]},
            spec.key,
        )
    failures_by_test = {
        "fact_user_known": _find_orphan_keys(
            models["fact_orders"], models["dim_users"], USERS.key
        ),
        "fact_product_known": _find_orphan_keys(
            models["fact_orders"], models["dim_products"], PRODUCTS.key
        ),
    }

    # Reconcile the marts against counts computed independently of the mart code.
    fraud_orders = warehouse.read(ORDERS).filter(is_fraud())
    users = warehouse.read(USERS).withColumnRenamed("name", "user_name")
    user_counts = fraud_orders.groupBy(USERS.key).count().join(users, USERS.key, "left")
    product_counts = (
        fraud_orders.groupBy(PRODUCTS.key)
        .count()
        .join(warehouse.read(PRODUCTS), PRODUCTS.key, "left")
    )
    user_mart = models["mart_fraud_analysis"].withColumnRenamed(
        "total_fraud_attempts", "total_fraud_cases"
    )
    failures_by_test["user_mart"] = _find_mart_count_mismatches(
        user_counts, user_mart, ["user_name", "email"]
    )
    failures_by_test["product_mart"] = _find_mart_count_mismatches(
        product_counts, models["mart_fraud_by_product"], PRODUCT_GROUP_KEYS
    )
    failures_by_test["summary_mart"] = _find_mart_count_mismatches(
        fraud_orders.groupBy().count(), models["mart_total_saved_grand"], []
    )
    yield from (
        failures.select(lit(name).alias("test_name"), "*")
        for name, failures in failures_by_test.items()
    )


def _find_key_count_mismatches(
    source_df: DataFrame, downstream_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Find keys of each table that do not appear exactly once in the next table downstream.

    `downstream_dfs` is keyed by test name, in lineage order. All tests share a single shuffle, so each table's
    keys are shuffled only once.
    """
    tables = [source_df, *downstream_dfs.values()]
    tagged_keys = (
        table.select(col(key).alias("subject"), lit(i).alias("side"))
        for i, table in enumerate(tables)
    )
    # Keys are nearly unique within a table, so map-side aggregation would consume memory without reducing rows.
    grouped_keys = (
        reduce(DataFrame.unionByName, tagged_keys)
        .repartition("subject")
        .groupBy("subject")
    )
    counts = grouped_keys.agg(
        array(*(count_if(col("side") == i) for i in range(len(tables)))).alias("rows")
    )

    def build_failure(index: int, test_name: str) -> Column:
        source_count = col("rows")[index]
        target_count = col("rows")[index + 1]
        return when(
            (source_count > 0) & (target_count != 1),
            struct(lit(test_name).alias("test_name"), target_count.alias("found")),
        )

    mismatches = counts.filter(
        col("rows") != array_repeat(lit(1).cast("bigint"), len(tables))
    )
    failures = mismatches.select(
        "subject",
        inline(
            array_compact(array(*starmap(build_failure, enumerate(downstream_dfs))))
        ),
    )
    return failures.selectExpr(
        "test_name", "subject", "1 AS expected", "found", "1 AS failures"
    )


def _find_mart_count_mismatches(
    expected_counts: DataFrame, mart: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    subject = to_json(struct(*group_keys), {"ignoreNullFields": "false"})
    comparison_df = _compare_totals(
        expected_counts, col("count"), mart, col("total_fraud_cases"), subject
    )
    return comparison_df.filter(col("expected") != col("found"))


def _compare_totals(
    source_df: DataFrame,
    expected: Column,
    target_df: DataFrame,
    actual: Column,
    subject: Column,
) -> DataFrame:
    """Sum source and target per subject with a union and one aggregation instead of a join. A missing side sums to 0."""
    combined_df = source_df.select(subject.alias("subject"), expected.alias("expected"))
    combined_df = combined_df.unionByName(
        target_df.select(subject.alias("subject"), actual.alias("found")),
        allowMissingColumns=True,
    )
    totals = combined_df.groupBy("subject").agg(
        total("expected").alias("expected"), total("found").alias("found")
    )
    return totals.withColumn("failures", lit(1))


def _find_orphan_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Find null or unmatched foreign keys, counting one failure per fact row. Map-side aggregation limits hot-key skew."""
    comparison_df = _compare_totals(
        dimension.filter(col(key).isNotNull()), lit(1), fact, lit(1), col(key)
    )
    return comparison_df.filter(col("expected") == 0).withColumn(
        "failures", col("found")
    )
