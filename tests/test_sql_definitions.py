"""Verify that each query with a SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cartwarden.operators.joins import MAX_BROADCAST_KEYS_SETTING
from cartwarden.operators.ordered import ROWS_PER_SLICE_SETTING
from cartwarden.plans.producer import NoMasterDataError
from cartwarden.queries import get_query_registry, load_sql_definition
from cartwarden.sources.shop import BATCH_BYTES_SETTING
from tests.support import assert_matches_sql, settings

QUERIES = get_query_registry()
QUERIES_WITH_SQL = [name for name in QUERIES if load_sql_definition(name)]
PUBLISHER_QUERIES = ["publish_orders", "stream_publish"]

# Simulate a large cluster in another region: no broadcast joins, many slices and micro-batches,
# and a time zone whose DST gap overlaps order timestamps in the edge-case dataset.
ADVERSE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/New_York",
    BATCH_BYTES_SETTING: 1,
    MAX_BROADCAST_KEYS_SETTING: 0,
    ROWS_PER_SLICE_SETTING: 20,
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_shop, awkward_shop, empty_shop
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently in separate sessions, since a single one leaves most cores idle."""
    shop_dirs = {"sample": sample_shop, "awkward": awkward_shop, "empty": empty_shop}

    def compare_with_sql(shop: str, name: str) -> None:
        session = spark.newSession()
        with settings(session, ADVERSE_SPARK_CONF if shop == "awkward" else {}):
            assert_matches_sql(
                QUERIES[name](session, shop_dirs[shop]), name, shop_dirs[shop]
            )

    # Run one stream up front: PySpark initializes streaming on first use, and that step is not thread-safe.
    QUERIES["decision_log"](spark, empty_shop)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["shop"], case["name"]): pool.submit(compare_with_sql, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PUBLISHER_QUERIES)
def test_publishing_raises_on_empty_master_tables(spark, empty_shop, name):
    with pytest.raises(NoMasterDataError):
        QUERIES[name](spark, empty_shop)
