"""Operational queries: store setup, feed ingestion, order publishing and message processing."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from cartwarden.files import overwrite_split_table, overwrite_table
from cartwarden.plans import ingest, master_keys, messages, producer, replay
from cartwarden.plans.loading import conform_schema
from cartwarden.plans.product_history import ProductHistory
from cartwarden.plans.rescoring import rescore
from cartwarden.plans.store_setup import restore_store, set_up_store, build_setup_report
from cartwarden.schemas import (
    MASTERS,
    ORDER_COLUMNS,
    ORDERS,
    PRODUCTS,
    USERS,
    VOUCHERS,
    TableSpec,
)
from cartwarden.session import run_concurrently
from cartwarden.sources.shop import ShopData
from cartwarden.sources.store import Store
from cartwarden.sources.topics import FolderTopic
from cartwarden.streaming.consumer import OrderConsumer
from cartwarden.workspace import new_work_dir

log = logging.getLogger(__name__)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a store from the snapshot twice to exercise idempotency, and summarize its four tables."""
    shop = ShopData(spark, data_dir)
    store = Store(spark, new_work_dir(spark, "store"))
    set_up_store(store, shop)
    set_up_store(store, shop)
    return build_setup_report(store, shop)


def _ingest(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    shop = ShopData(spark, data_dir)
    store = Store(spark, new_work_dir(spark, "store"))
    restore_store(store, shop, [spec])
    log.info("%s", ingest.ingest_feed(store, spec, shop.feed(spec)))
    return store.table(spec).read().select(*spec.columns, "batch_id")


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user feed and return the resulting users table."""
    return _ingest(spark, data_dir, USERS)


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product feed and return the resulting products table."""
    return _ingest(spark, data_dir, PRODUCTS)


def ingest_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the voucher feed and return the resulting vouchers table. New codes get their load timestamp."""
    return _ingest(spark, data_dir, VOUCHERS)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, duplicate, invalid, inserted and ignored rows per feed batch."""
    shop = ShopData(spark, data_dir)
    return ingest.build_batch_report({spec: shop.feed(spec) for spec in MASTERS}, shop)


def ignored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid feed rows that are ignored even though they differ from the existing row with the same key."""
    shop = ShopData(spark, data_dir)
    ignored_dfs = (
        ingest.find_ignored_updates(shop.feed(spec), shop.read(spec), spec)
        for spec in MASTERS
    )
    return reduce(DataFrame.unionByName, ignored_dfs)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product's name, category and price, with its validity period."""
    shop = ShopData(spark, data_dir)
    history = ProductHistory(spark, new_work_dir(spark, "history"))
    history.start(shop.products())
    history.merge(shop.feed(PRODUCTS))
    return history.read()


def conform_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds cast to warehouse types, rejecting no rows; return each row's key, time and numeric value."""
    shop = ShopData(spark, data_dir)
    root = new_work_dir(spark, "conformed")

    def conform_feed(spec: TableSpec) -> DataFrame:
        return overwrite_table(conform_schema(shop.feed(spec)), root, spec.name).select(
            lit(spec.name).alias("feed"),
            "feed_seq",
            col(spec.key).alias("record_key"),
            col("valid_until" if spec is VOUCHERS else "created_date").alias(
                "time_value"
            ),
            (
                col(spec.value_column)
                if spec.value_column
                else lit(None).cast("bigint")
            ).alias("number_value"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(conform_feed, spec) for spec in MASTERS]),
    )


def reference_keys(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 1)
) -> DataFrame:
    """Return the user ids, product ids and voucher codes that a new order may reference on `day`."""
    return master_keys.get_valid_master_keys(ShopData(spark, data_dir), day)


def active_vouchers(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 1)
) -> DataFrame:
    """Return the vouchers that are still valid on `day`, with their terms."""
    return master_keys.filter_active_vouchers(ShopData(spark, data_dir).vouchers(), day)


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split checkouts by the validity of their user, product and voucher references, and return the violations."""
    shop = ShopData(spark, data_dir)
    root = new_work_dir(spark, "key-check")
    flagged_df = master_keys.with_violation_flags(shop.checkouts(), shop)
    violations_df, _ = overwrite_split_table(
        flagged_df, root, "checkouts", "violation", master_keys.has_any_violation()
    )
    return violations_df.select(
        "checkout_seq", "order_id", *master_keys.VIOLATION_FLAGS
    )


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's price before and after the voucher discount, with the producer's prescreen flag."""
    priced_df = producer.with_prices(ShopData(spark, data_dir).checkouts())
    return priced_df.select("checkout_seq", "order_id", "gross", "amount", "prescreen")


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid checkouts, and return the messages with the price and prescreen flag from the journal."""
    shop = ShopData(spark, data_dir)
    topic = FolderTopic(spark, new_work_dir(spark, "topic"))
    journal_df = producer.publish_checkouts(
        shop.checkouts(), shop, topic, new_work_dir(spark, "producer")
    )
    return producer.get_published_checkouts(topic.messages.read(), journal_df)


def withheld_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkouts that the producer withholds, with their amount and first rejection reason."""
    shop = ShopData(spark, data_dir)
    withheld_df = producer.get_withheld_checkouts(
        producer.screen_checkouts(shop.checkouts(), shop)
    )
    return withheld_df.select("checkout_seq", "order_id", "amount", "withheld_reason")


def encode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history to a topic in chronological order, for a consumer to replay."""
    topic = FolderTopic(spark, new_work_dir(spark, "replay"))
    topic.publish(producer.to_replay_messages(ShopData(spark, data_dir).orders()))
    return topic.messages.read().select(
        "order_id", col("arrival_seq").alias("replay_seq"), "value"
    )


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed rows and add the order hour."""
    decoded_df = messages.decode(ShopData(spark, data_dir).messages())
    return decoded_df.select(
        "arrival_seq", *ORDER_COLUMNS, hour("created_date").alias("order_hour")
    )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into valid and quarantined sets, and return the latter with their rejection reasons."""
    parsed_df = messages.parse_and_validate_messages(
        ShopData(spark, data_dir).messages()
    )
    output_df = parsed_df.select("arrival_seq", "received_at", "value", "reason")
    root = new_work_dir(spark, "quarantine")
    rejects_df, _ = overwrite_split_table(
        output_df, root, "messages", "quarantined", col("reason").isNotNull()
    )
    return rejects_df.drop("received_at")


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the messages, then repair and store the quarantined ones; return each reject's outcome."""
    shop = ShopData(spark, data_dir)
    store = Store(spark, new_work_dir(spark, "store"))
    restore_store(store, shop, [ORDERS])
    consumer = OrderConsumer(store, new_work_dir(spark, "consumer"))
    consumer.drain(shop.message_stream())
    outcomes_df = replay.replay_rejects(consumer)
    return outcomes_df.select(
        "arrival_seq",
        "outcome",
        "order_id",
        "quantity",
        "amount",
        "created_date",
        "status",
    )


def score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message and return its verdict with all reasons."""
    return messages.score(ShopData(spark, data_dir).messages()).select(
        "arrival_seq", "order_id", "status", "reasons"
    )


def orders_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored orders that the messages would insert into the store, computed in batch mode."""
    shop = ShopData(spark, data_dir)
    return messages.get_new_orders(shop.messages(), shop.orders()).select(
        *ORDERS.columns, "arrival_seq", "reasons"
    )


def rescore_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history rescored with the current rules, and return the verdicts that changed."""
    _, changes_df = rescore(
        ShopData(spark, data_dir).orders(), new_work_dir(spark, "rescoring")
    )
    return changes_df
