"""Verify that streaming results do not depend on micro-batch boundaries or crash timing."""

import shutil
import threading
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cartwarden import files
from cartwarden.learning.scorecard import Scorecard
from cartwarden.plans.ingest import ingest_feed
from cartwarden.plans.producer import get_published_checkouts
from cartwarden.plans.replay import replay_rejects
from cartwarden.plans.store_setup import restore_store
from cartwarden.schemas import (
    CHECKOUT_DDL,
    MASTERS,
    MESSAGE_DDL,
    ORDERS,
    PRODUCTS,
    USERS,
)
from cartwarden.sources.shop import (
    BATCH_BYTES_SETTING,
    BATCH_MESSAGES_SETTING,
    ShopData,
    stream_parquet,
)
from cartwarden.sources.store import Store
from cartwarden.sources.tables import AppendTable
from cartwarden.sources.topics import FolderTopic
from cartwarden.streaming.consumer import AlertOutbox, DecisionLog, OrderConsumer
from cartwarden.streaming.first_arrivals import (
    FactAppender,
    OrderDeduplicator,
    RepeatOffenders,
    SavingsTicker,
)
from cartwarden.streaming.job import StreamJob
from cartwarden.streaming.lookups import MasterKeyMonitor, ReviewMatcher
from cartwarden.streaming.monitors import BurstMonitor, HourlyMonitor, SessionTracker
from cartwarden.streaming.publisher import CheckoutPublisher
from cartwarden.streaming.scoring import ModelScorer
from cartwarden.streaming.throttle import AlertThrottle
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    NOON,
    SHOP_TABLES,
    assert_matches_sql,
    list_data_files,
    make_df,
    message,
    order,
    settings,
    to_arrow,
    tuples,
)


class StreamTestCase(NamedTuple):
    make: Callable[[ShopData, str], StreamJob]
    inputs: tuple[str, ...] = ("order_messages",)
    result: Callable[[StreamJob, ShopData], DataFrame] = lambda job, _: job.result()


def make_job_factory(job_class: type) -> Callable[[ShopData, str], StreamJob]:
    return lambda shop, root: job_class(shop.spark, root)


def consumer_with_history(shop: ShopData, root: str) -> OrderConsumer:
    store = Store(shop.spark, f"{root}/store")
    restore_store(store, shop, [ORDERS])
    return OrderConsumer(store, root)


def build_master_store(shop: ShopData, root: str) -> Store:
    store = Store(shop.spark, f"{root}/store")
    restore_store(store, shop, MASTERS)
    for spec in MASTERS:
        ingest_feed(store, spec, shop.feed(spec))
    return store


CASES = {
    "consume_orders": StreamTestCase(consumer_with_history),
    "stream_resume": StreamTestCase(
        lambda shop, root: OrderConsumer(Store(shop.spark, f"{root}/store"), root),
        result=lambda job, shop: job.entries_per_message(shop.messages()),
    ),
    "fraud_alerts": StreamTestCase(make_job_factory(AlertOutbox)),
    "decision_log": StreamTestCase(make_job_factory(DecisionLog)),
    "stream_dedup": StreamTestCase(make_job_factory(OrderDeduplicator)),
    "stream_fact_orders": StreamTestCase(
        lambda shop, root: FactAppender(shop.spark, root, shop)
    ),
    "stream_savings_summary": StreamTestCase(make_job_factory(SavingsTicker)),
    "stream_repeat_offenders": StreamTestCase(make_job_factory(RepeatOffenders)),
    "stream_alert_throttle": StreamTestCase(make_job_factory(AlertThrottle)),
    "stream_hourly_fraud": StreamTestCase(make_job_factory(HourlyMonitor)),
    "stream_order_bursts": StreamTestCase(
        make_job_factory(BurstMonitor), ("checkouts",)
    ),
    "stream_user_sessions": StreamTestCase(
        make_job_factory(SessionTracker), ("checkouts",)
    ),
    "stream_reference_check": StreamTestCase(
        lambda shop, root: MasterKeyMonitor(build_master_store(shop, root), root)
    ),
    "stream_publish": StreamTestCase(
        lambda shop, root: CheckoutPublisher(
            build_master_store(shop, root),
            FolderTopic(shop.spark, f"{root}/topic"),
            root,
        ),
        ("checkouts",),
        lambda job, _: get_published_checkouts(job.topic.messages.read(), job.result()),
    ),
    "stream_review_match": StreamTestCase(
        make_job_factory(ReviewMatcher), ("order_messages", "order_reviews")
    ),
}


def split_into_batches(table_name: str) -> list[list[dict]]:
    """Split an edge-case table into three uneven batches. Only messages are sorted; other tables stay shuffled."""
    rows = generate_edge_case_tables()[table_name]
    rows = (
        sorted(rows, key=lambda row: row["arrival_seq"])
        if table_name == "order_messages"
        else rows
    )
    return [rows[:137], rows[137:601], rows[601:]]


@pytest.fixture
def run_badly(
    spark, tmp_path, monkeypatch
) -> Callable[[StreamJob, Sequence[str]], None]:
    """Return a runner that feeds a job the edge-case tables in batches and injects a crash after each commit."""
    write_permit = threading.Semaphore(0)
    original_write_whole = files.write_whole

    def write_then_crash(*args):
        if write_permit.acquire(blocking=False):
            original_write_whole(*args)
        raise RuntimeError("crash made up for the test")

    def drain_and_detect_crash(job: StreamJob, input_tables: Sequence[str]) -> bool:
        write_permit.acquire(blocking=False)
        write_permit.release()
        try:
            job.drain(
                *(
                    stream_parquet(spark, str(tmp_path / table), SHOP_TABLES[table])
                    for table in input_tables
                )
            )
        except StreamingQueryException as error:
            assert "crash made up for the test" in str(error)
            return True
        return False

    def run_with_crashes(job: StreamJob, input_tables: Sequence[str]) -> None:
        monkeypatch.setattr(files, "write_whole", write_then_crash)
        for batch_index in range(3):
            for table in input_tables:
                (tmp_path / table).mkdir(exist_ok=True)
                arrow_table = to_arrow(
                    split_into_batches(table)[batch_index], SHOP_TABLES[table]
                )
                pq.write_table(arrow_table, tmp_path / table / f"{batch_index}.parquet")
            assert drain_and_detect_crash(job, input_tables)
            assert not all(drain_and_detect_crash(job, input_tables) for _ in range(10))

    return run_with_crashes


def test_model_scores_are_unaffected_by_batching_and_crashes(
    spark, awkward_shop, tmp_path, run_badly
):
    shop = ShopData(spark, awkward_shop)
    Scorecard({"true": -1.0, "is_foreign": 0.5, "account_age_hours < 200": 2.0}).save(
        spark, str(tmp_path)
    )
    baseline_job, crashing_job = (
        ModelScorer(spark, f"{tmp_path}/{name}", str(tmp_path), shop)
        for name in ("steady", "shaken")
    )
    expected = tuples(baseline_job.drain(shop.message_stream()))
    run_badly(crashing_job, ["order_messages"])
    assert (
        tuples(crashing_job.result()) == expected
        and len({row[-1] for row in expected}) == 4
    )


def test_unordered_backlog_is_batched_by_file(spark, awkward_shop, tmp_path):
    job = DecisionLog(spark, str(tmp_path))
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        job.drain(ShopData(spark, awkward_shop).message_stream(in_order=False))
    assert len(job.log.commits()) == 3


@pytest.mark.parametrize("name", ["consume_orders", "stream_dedup"])
def test_shuffled_backlog_is_processed_in_order_and_resumes_from_failed_batch(
    spark, awkward_shop, tmp_path, name
):
    source_dir = shutil.copytree(
        f"{awkward_shop}/order_messages.parquet", tmp_path / "source"
    )
    job = CASES[name].make(ShopData(spark, awkward_shop), f"{tmp_path}/job")
    original_transform, batches = job.transform, []

    def record_batch_and_fail_once(messages_df: DataFrame) -> DataFrame:
        batches.append(
            [arrival_seq for (arrival_seq,) in tuples(messages_df, "arrival_seq")]
        )
        if len(batches) == 2:
            raise RuntimeError("crash made up for the test")
        return original_transform(messages_df)

    job.transform = record_batch_and_fail_once
    arrival_seqs = sorted(
        row["arrival_seq"] for row in generate_edge_case_tables()["order_messages"]
    )
    with settings(spark, {BATCH_MESSAGES_SETTING: len(arrival_seqs) // 2}):
        with pytest.raises(StreamingQueryException):
            job.drain(stream_parquet(spark, str(source_dir), MESSAGE_DDL))
        # Corrupt the source files so that any attempt to re-read them fails.
        for file in list_data_files(source_dir):
            file.write_bytes(b"not Parquet")
        result_df = job.drain(stream_parquet(spark, str(source_dir), MESSAGE_DDL))
    assert (
        batches[1] == batches[2] and sum([batches[0], *batches[2:]], []) == arrival_seqs
    )
    assert max(map(len, batches)) <= len(arrival_seqs) // 2
    assert_matches_sql(result_df, name, awkward_shop)


def test_skewed_sequence_ranges_are_subdivided_and_staged_backlog_is_removed(
    spark, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    job = OrderDeduplicator(spark, f"{tmp_path}/job")
    arrival_seqs = [-(2**62), 4, 3, 2, 2**62]
    topic.publish(
        make_df(
            spark,
            [message(n, str(abs(n) < 9), NOON) for n in arrival_seqs],
            MESSAGE_DDL,
        )
    )
    job.batch_size = 2
    assert tuples(job.drain(topic.stream()), "arrival_seq") == [(-(2**62),), (2,)]
    assert len(job.orders.commits()) == 4 and not list_data_files(
        tmp_path / "job/_backlogs"
    )


def test_replay_resumes_after_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    # The messages are deliberately malformed.
    rows = [
        message(1, "quoted", quantity=" +7 ", country="SG"),
        message(2, "quoted", amount="Rp 1500"),
        message(
            3, "local", amount="Rp. -1.500.000", created_date="02/03/2025 01:02:03"
        ),
        message(4, "resent", amount="Rp1.500"),
        message(5, "resent"),
        *(
            message(6, "a", amount="Rp.1.50"),
            message(7, "b", created_date="31/02/2025"),
            message(8, "c", quantity=7.0),
        ),
    ]
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    consumer = OrderConsumer(Store(spark, str(tmp_path)), str(tmp_path))
    topic.publish(make_df(spark, rows, MESSAGE_DDL))
    consumer.drain(topic.stream())
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(consumer, "alerts")
        replay_rejects(consumer)

    assert tuples(
        replay_rejects(consumer),
        "arrival_seq",
        "outcome",
        "quantity",
        "amount",
        "created_date",
    ) == [
        (1, "recovered", 7, 100_000, NOON),
        (2, "duplicate", 1, 1500, NOON),
        (3, "recovered", 1, -1_500_000, datetime(2025, 3, 2, 1, 2, 3)),
        (4, "duplicate", 1, 1500, NOON),
        *((n, "unmendable", None, None, None) for n in (6, 7, 8)),
    ]
    assert tuples(consumer.result(), "arrival_seq") == [(1,), (3,), (5,)]
    assert tuples(consumer.alerts.read(), "arrival_seq") == [(1,)]
    files_before = list_data_files(tmp_path)
    assert (
        replay_rejects(consumer).count() == 7
        and list_data_files(tmp_path) == files_before
    )


def test_restart_reads_only_new_messages_and_writes_nothing_when_caught_up(
    spark, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    output_dir = Path(tmp_path, "output")

    def restart_and_count_messages() -> float:
        query = OrderConsumer(
            Store(spark, f"{output_dir}/store"), str(output_dir)
        ).start(topic.stream())
        query.awaitTermination()
        # Each new micro-batch is read twice: once to measure its size and once to process it.
        return sum(progress.numInputRows for progress in query.recentProgress) / 2

    assert restart_and_count_messages() == 0
    topic.publish(make_df(spark, [message(1, "a"), message(2, "b")], MESSAGE_DDL))
    assert restart_and_count_messages() == 2
    topic.publish(make_df(spark, [message(3, "a")], MESSAGE_DDL))
    assert restart_and_count_messages() == 1
    files_before = list_data_files(output_dir)
    assert (
        restart_and_count_messages() == 0
        and list_data_files(output_dir) == files_before
    )


def test_new_checkpoint_does_not_skip_or_duplicate_orders(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    consumer = OrderConsumer(Store(spark, f"{tmp_path}/store"), f"{tmp_path}/consumer")
    for arrival_seq, order_id in enumerate("ab"):
        topic.publish(make_df(spark, [message(arrival_seq, order_id)], MESSAGE_DDL))
        consumer.drain(topic.stream(), progress=f"{tmp_path}/progress-{order_id}")
    assert tuples(consumer.store.read(ORDERS), "order_id") == [("a",), ("b",)]


def test_running_stream_picks_up_new_master_rows(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    store = Store(spark, f"{tmp_path}/store")
    job = MasterKeyMonitor(store, f"{tmp_path}/watch")
    query = job.start(topic.stream(), every="100 milliseconds")
    try:
        topic.publish(make_df(spark, [message(1, "before")], MESSAGE_DDL))
        query.processAllAvailable()
        signup = {
            "feed_seq": 1,
            "batch_id": 1,
            "loaded_at": NOON + timedelta(seconds=3),
            "user_id": "U1",
        }
        ingest_feed(store, USERS, make_df(spark, [signup], USERS.feed_ddl))
        topic.publish(
            make_df(
                spark,
                [message(2, "just before"), message(3, "at the load")],
                MESSAGE_DDL,
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(job.violations.read(), "arrival_seq", "unknown_user") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_running_producer_picks_up_new_master_rows_and_feeds_consumer(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    store.create(USERS, make_df(spark, [{"user_id": "U0"}], USERS.ddl))
    store.create(PRODUCTS, make_df(spark, [{"product_id": "P1"}], PRODUCTS.ddl))
    checkouts = AppendTable(spark, f"{tmp_path}/in", CHECKOUT_DDL)
    job = CheckoutPublisher(store, topic, str(tmp_path))

    def append_checkouts(*offset_seconds: int) -> None:
        rows = [
            order(
                str(n),
                checkout_seq=n,
                base_price=5,
                created_date=NOON + timedelta(seconds=n),
            )
            for n in offset_seconds
        ]
        checkouts.append(make_df(spark, rows, CHECKOUT_DDL))

    append_checkouts(1)
    query = job.start(
        stream_parquet(spark, checkouts.path, CHECKOUT_DDL), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        signup = {
            "feed_seq": 1,
            "batch_id": 1,
            "loaded_at": NOON + timedelta(seconds=3),
            "user_id": "U1",
        }
        ingest_feed(store, USERS, make_df(spark, [signup], USERS.feed_ddl))
        append_checkouts(2, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    reasons = dict(tuples(job.result(), "checkout_seq", "withheld_reason"))
    assert reasons == {1: "unknown_user", 2: "unknown_user", 3: None}
    stored_df = OrderConsumer(store, f"{tmp_path}/consumer").drain(topic.stream())
    assert tuples(stored_df, "order_id", "amount") == [("3", 5)]
