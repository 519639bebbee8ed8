"""Audits of the order topic: message reconciliation, order ID collisions and late-arriving data."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from cartwarden.functions.numbers import total
from cartwarden.functions.text import differing_fields
from cartwarden.functions.times import to_epoch_seconds
from cartwarden.operators.joins import join_aggregate
from cartwarden.operators.ordered import compute_exact_percentiles
from cartwarden.plans.messages import decode, parse_and_validate_messages
from cartwarden.schemas import ORDER_COLUMNS
from cartwarden.workspace import materialize

# Offset from the start of a day to its daily load, which runs at 03:55 the next day.
DAILY_LOAD_DELAY = timedelta(days=1, hours=3, minutes=55)


def _received_day() -> Column:
    return to_date("received_at").alias("received_day")


def reconcile_messages(messages: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Count invalid, already stored, duplicate and inserted messages per arrival day."""
    # Pre-aggregate to one row per order and day, regardless of redeliveries. Invalid messages share a null ID.
    daily_deliveries = (
        parse_and_validate_messages(messages)
        .groupBy(
            when(col("reason").isNull(), col("order_id")).alias("order_id"),
            _received_day(),
        )
        .agg(
            count("*").alias("deliveries"),
            F.min("arrival_seq").alias("first_seq"),
            min_by("amount", "arrival_seq").alias("first_amount"),
        )
        .withColumn(
            "is_first_day",
            col("first_seq") == F.min("first_seq").over(Window.partitionBy("order_id")),
        )
        .join(
            stored_orders.select("order_id", lit(True).alias("is_stored")),
            "order_id",
            "left",
        )
    )
    is_new = col("order_id").isNotNull() & col("is_stored").isNull()
    is_insert = is_new & col("is_first_day")
    return daily_deliveries.groupBy("received_day").agg(
        F.sum("deliveries").alias("messages"),
        total("deliveries", where=col("order_id").isNull()).alias("invalid"),
        total("deliveries", where=col("is_stored")).alias("already_stored"),
        (total("deliveries", where=is_new) - count_if(is_insert)).alias("repeated"),
        count_if(is_insert).alias("inserted"),
        total("first_amount", where=is_insert).alias("inserted_amount"),
    )


def find_id_collisions(messages: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Find messages dropped as duplicates whose payload differs from the retained record with the same order ID.

    The retained record (`holder`) is the stored order if one exists, otherwise the first message to arrive.
    Timestamps are compared at second precision.
    """
    payload_cols = ORDER_COLUMNS[1:]
    payload = struct(
        *payload_cols[:-1], to_epoch_seconds(col("created_date")).alias("created_date")
    ).alias("content")
    deliveries = materialize(
        decode(messages).select("arrival_seq", "order_id", payload), "deliveries"
    )

    first_arrivals = deliveries.groupBy("order_id").agg(
        F.min("arrival_seq").alias("arrival_seq"), count("*").alias("sends")
    )
    duplicate_ids = first_arrivals.join(
        stored_orders.select("order_id", payload.alias("stored")), "order_id", "left"
    ).filter(col("stored").isNotNull() | (col("sends") > 1))
    retained_records = duplicate_ids.join(
        deliveries.drop("order_id"), "arrival_seq"
    ).select(
        "order_id",
        when(col("stored").isNull(), col("arrival_seq")).alias("holder_seq"),
        coalesce("stored", "content").alias("holder"),
    )
    return (
        join_aggregate(deliveries, retained_records, "order_id")
        .select(
            "arrival_seq",
            "order_id",
            "holder_seq",
            col("content.amount").alias("lost_amount"),
            differing_fields(col("content"), col("holder"), payload_cols).alias(
                "differing_fields"
            ),
        )
        .filter(col("differing_fields") != "")
    )


def compute_arrival_lateness(
    messages: DataFrame, load_delay: timedelta = DAILY_LOAD_DELAY
) -> DataFrame:
    """Compute exact delay percentiles in seconds and count messages that missed their load, per arrival day."""
    delay = to_epoch_seconds(col("received_at")) - to_epoch_seconds(col("created_date"))
    missed_load = (
        col("received_at") >= to_date("created_date").cast("timestamp_ntz") + load_delay
    )
    by_delay = decode(messages).groupBy(_received_day(), delay.alias("delay"))
    delays = materialize(
        by_delay.agg(
            count("*").alias("messages"), count_if(missed_load).alias("missed")
        ),
        "delays",
    )

    quantiles = {
        "median_delay": Fraction(1, 2),
        "p99_delay": Fraction(99, 100),
        "max_delay": Fraction(1),
    }
    daily_counts = delays.groupBy("received_day").agg(
        total("messages", where=col("delay") < 0).alias("future_dated"),
        F.sum("missed").alias("missed_load"),
    )
    daily_percentiles = compute_exact_percentiles(
        delays, ["received_day"], "delay", "messages", quantiles
    )
    return daily_percentiles.join(daily_counts, "received_day").select(
        "received_day", "messages", "future_dated", "missed_load", *quantiles
    )
