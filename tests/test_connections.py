"""Test the integration points that can be exercised without a cluster, broker or database."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cartwarden.queries import analysis
from cartwarden.session import run_concurrently
from cartwarden.sources.jdbc import build_day_predicates
from cartwarden.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from cartwarden.workspace import Scratch, materialize, get_shared_dir, new_work_dir
from tests.support import list_data_files, settings, tuples


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_work_dir(spark, "step") != new_work_dir(spark, "step")


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3), "lasting")
    files_before = list_data_files(checkpoint_dir)
    with Scratch(spark) as scratch:
        assert (
            scratch.keep(materialized_df).count() == 3
            and list_data_files(checkpoint_dir) > files_before
        )
    assert list_data_files(checkpoint_dir) == files_before


def test_iterative_query_cleans_up_intermediate_results(spark, awkward_shop):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("cartwarden/*"))
    analysis.voucher_risk_spread(spark, awkward_shop)
    assert len(set(checkpoint_dir.glob("cartwarden/*")) - dirs_before) == 1


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        Path(get_shared_dir(local_session)).is_dir()
        and get_shared_dir(local_session) == dirs[1]
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_open_topic_resolves_kafka_and_filesystem_uris(spark):
    kafka_topic = open_topic(spark, "kafka://a:9092,b:9092/orders")
    assert (kafka_topic.name, kafka_topic.options) == (
        "orders",
        {"kafka.bootstrap.servers": "a:9092,b:9092"},
    )
    assert isinstance(open_topic(spark, "hdfs://shop/orders"), FolderTopic)


def test_to_kafka_records_separates_first_message_per_order_from_duplicates(spark):
    rows = [(3, "a", "third"), (1, "a", "é"), (2, "a", "second"), (4, "b", "only")]
    first_df, duplicates_df = to_kafka_records(
        spark.createDataFrame(rows, "arrival_seq bigint, order_id string, value string")
    )
    assert tuples(first_df) == [(b"a", "é".encode()), (b"b", b"only")]
    assert tuples(duplicates_df) == [(b"a", b"second"), (b"a", b"third")]


def test_from_kafka_records_assigns_unique_increasing_sequence_numbers(spark):
    records = spark.sql(
        """SELECT partition, offset, TIMESTAMP '2025-03-01 12:00:00Z' AS timestamp, encode(text, 'UTF-8') AS value
           FROM VALUES (1, 0L, 'b'), (0, 1L, 'é'), (0, 0L, 'a') AS sent(partition, offset, text)"""
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Jakarta"}):
        messages = tuples(from_kafka_records(records))
    assert [row[1:] for row in messages] == [
        (datetime(2025, 3, 1, 12), text) for text in "abé"
    ]


def test_total_order_requires_single_partition(spark):
    records = spark.range(2).selectExpr(
        "int(id) AS partition", "0L AS offset", "now() AS timestamp", "X'' AS value"
    )
    assert (
        len(
            from_kafka_records(
                records.filter("partition = 0"), total_order=True
            ).collect()
        )
        == 1
    )
    with pytest.raises(PySparkException, match="one partition"):
        from_kafka_records(records, total_order=True).collect()


def test_jdbc_predicates_partition_day_without_gaps_or_overlaps():
    assert build_day_predicates(date(2025, 2, 28), 2) == [
        "created_date >= TIMESTAMP '2025-02-28 00:00:00' AND created_date < TIMESTAMP '2025-02-28 12:00:00'",
        "created_date >= TIMESTAMP '2025-02-28 12:00:00' AND created_date < TIMESTAMP '2025-03-01 00:00:00'",
    ]
