"""Streaming jobs. Each processes all available input in the data directory and returns its output table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import is_fraud
from cartwarden.learning.classifier import train_live_model
from cartwarden.plans.ingest import ingest_feed
from cartwarden.plans.producer import get_published_checkouts
from cartwarden.plans.store_setup import restore_store
from cartwarden.schemas import MASTERS, ORDERS
from cartwarden.session import run_concurrently
from cartwarden.sources.shop import ShopData, get_messages_per_batch
from cartwarden.sources.store import Store
from cartwarden.sources.topics import FolderTopic
from cartwarden.streaming.consumer import AlertOutbox, DecisionLog, OrderConsumer
from cartwarden.streaming.first_arrivals import (
    FactAppender,
    OrderDeduplicator,
    RepeatOffenders,
    SavingsTicker,
)
from cartwarden.streaming.lookups import MasterKeyMonitor, ReviewMatcher
from cartwarden.streaming.monitors import BurstMonitor, HourlyMonitor, SessionTracker
from cartwarden.streaming.publisher import CheckoutPublisher
from cartwarden.streaming.scoring import ModelScorer
from cartwarden.streaming.throttle import AlertThrottle
from cartwarden.workspace import new_work_dir

log = logging.getLogger(__name__)


def _build_master_store(shop: ShopData) -> Store:
    """Restore the master tables into a new store and ingest their feeds."""
    store = Store(shop.spark, new_work_dir(shop.spark, "store"))
    restore_store(store, shop, MASTERS)
    run_concurrently(
        shop.spark,
        [partial(ingest_feed, store, spec, shop.feed(spec)) for spec in MASTERS],
    )
    return store


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish streaming checkouts whose foreign keys were valid at checkout time, and return the messages."""
    shop = ShopData(spark, data_dir)
    topic = FolderTopic(spark, new_work_dir(spark, "topic"))
    job = CheckoutPublisher(
        _build_master_store(shop), topic, new_work_dir(spark, "publisher")
    )
    journal_df = job.drain(shop.checkout_stream(in_order=True))
    return get_published_checkouts(topic.messages.read(), journal_df)


def consume_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available messages and return the resulting orders table."""
    shop = ShopData(spark, data_dir)
    store = Store(spark, new_work_dir(spark, "store"))
    restore_store(store, shop, [ORDERS])
    return OrderConsumer(store, new_work_dir(spark, "consumer")).drain(
        shop.message_stream()
    )


def compact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the orders table during and after the consumer's micro-batch writes, and return daily totals."""
    shop = ShopData(spark, data_dir)
    store = Store(spark, new_work_dir(spark, "store"))
    restore_store(store, shop, [ORDERS])
    orders_table = store.table(ORDERS)
    consumer = OrderConsumer(store, new_work_dir(spark, "consumer"))
    consumer.batch_size = min(
        get_messages_per_batch(spark), shop.messages().count() // 2 + 1
    )
    _, concurrent_compaction = run_concurrently(
        spark, [partial(consumer.drain, shop.message_stream()), orders_table.compact]
    )
    final_compaction = orders_table.compact()
    log.info(
        "beside the consumer: %s; after it: %s", concurrent_compaction, final_compaction
    )
    return (
        orders_table.read()
        .groupBy(to_date("created_date").alias("order_day"))
        .agg(
            count("*").alias("order_count"),
            count("arrival_seq").alias("streamed_orders"),
            count_if(is_fraud()).alias("fraud_cases"),
            total("amount").alias("amount_total"),
        )
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume half the messages, restart for the rest and again with no new input; count entries per message."""
    messages_df = ShopData(spark, data_dir).messages()
    root = new_work_dir(spark, "restart")
    topic = FolderTopic(spark, f"{root}/topic")
    consumer = OrderConsumer(Store(spark, f"{root}/store"), root)
    min_seq, max_seq = messages_df.agg(
        F.min("arrival_seq"), F.max("arrival_seq")
    ).first()
    is_first_half = col("arrival_seq") <= ((min_seq or 0) + (max_seq or 0)) // 2
    for predicate in (is_first_half, ~is_first_half):
        topic.publish(messages_df.filter(predicate))
        consumer.drain(topic.stream())
    consumer.drain(topic.stream())
    return consumer.entries_per_message(messages_df)


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert document to the outbox for each fraud message."""
    job = AlertOutbox(spark, new_work_dir(spark, "alerts"))
    return job.drain(ShopData(spark, data_dir).message_stream(in_order=False))


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit log entry for each decision."""
    job = DecisionLog(spark, new_work_dir(spark, "decisions"))
    return job.drain(ShopData(spark, data_dir).message_stream(in_order=False))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first arrival of each order."""
    job = OrderDeduplicator(spark, new_work_dir(spark, "first-arrivals"))
    return job.drain(ShopData(spark, data_dir).message_stream())


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders fact table directly from the stream."""
    shop = ShopData(spark, data_dir)
    job = FactAppender(spark, new_work_dir(spark, "live-fact"), masters=shop)
    return job.drain(shop.message_stream())


def stream_savings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the savings KPIs from the stream."""
    job = SavingsTicker(spark, new_work_dir(spark, "live-savings"))
    return job.drain(ShopData(spark, data_dir).message_stream())


def stream_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watchlist of users who reach three fraud orders."""
    job = RepeatOffenders(spark, new_work_dir(spark, "offenders"))
    return job.drain(ShopData(spark, data_dir).message_stream())


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit at most one alert per user per hour, each with the number of alerts suppressed before it."""
    job = AlertThrottle(spark, new_work_dir(spark, "throttle"))
    return job.drain(ShopData(spark, data_dir).message_stream())


def stream_hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message deliveries and alerts per order hour and country."""
    job = HourlyMonitor(spark, new_work_dir(spark, "hourly"))
    return job.drain(ShopData(spark, data_dir).message_stream(in_order=False))


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ten-minute windows in which a user submitted four or more checkouts."""
    job = BurstMonitor(spark, new_work_dir(spark, "bursts"))
    return job.drain(ShopData(spark, data_dir).checkout_stream())


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's checkouts."""
    job = SessionTracker(spark, new_work_dir(spark, "sessions"))
    return job.drain(ShopData(spark, data_dir).checkout_stream())


def stream_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose user, product or voucher reference was invalid at arrival time."""
    shop = ShopData(spark, data_dir)
    job = MasterKeyMonitor(_build_master_store(shop), new_work_dir(spark, "key-watch"))
    return job.drain(shop.message_stream(in_order=False))


def stream_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message delivery to the reviews of its order within the following week."""
    shop = ShopData(spark, data_dir)
    job = ReviewMatcher(spark, new_work_dir(spark, "review-match"))
    return job.drain(shop.message_stream(in_order=False), shop.review_stream())


def stream_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical orders, and return each valid message's rule verdict and model score."""
    shop = ShopData(spark, data_dir)
    root = new_work_dir(spark, "live-scores")
    train_live_model(shop.orders(), shop.users(), shop.products(), shop.reviews()).save(
        spark, root
    )
    job = ModelScorer(spark, root, model_root=root, masters=shop)
    return job.drain(shop.message_stream(in_order=False))
