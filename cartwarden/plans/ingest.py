"""Hourly ingestion of users, products and vouchers.

A feed delivers batches of string-typed rows. Each batch is atomic: one invalid row rejects the whole batch, and
rejected batches are excluded from deduplication. The earliest remaining row per key is inserted, unless the key exists.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    length,
    lit,
    min_by,
    struct,
    when,
)

from cartwarden.functions.numbers import parse_integer
from cartwarden.functions.text import differing_fields
from cartwarden.functions.times import parse_timestamp_ntz
from cartwarden.operators.firsts import first_per_key
from cartwarden.operators.joins import join_aggregate
from cartwarden.schemas import Field, TableSpec
from cartwarden.session import run_concurrently
from cartwarden.sources.shop import TableSource
from cartwarden.sources.store import Store
from cartwarden.sources.tables import AppendTable
from cartwarden.workspace import Scratch, materialize


class IngestCounts(NamedTuple):
    """Row counts for one ingestion run. Rows neither rejected nor inserted were ignored as duplicate keys."""

    table_name: str
    offered_rows: int
    rejected_rows: int
    inserted_rows: int


def _cast_feed_field(field: Field) -> Column:
    raw_value = col(field.name)
    if field.sql_type == "bigint":
        # Prices and discounts are 32-bit integers in the shop's source database.
        return parse_integer(raw_value, "int").cast("bigint")
    if field.sql_type in ("date", "timestamp_ntz"):
        return parse_timestamp_ntz(raw_value).cast(field.sql_type)
    return raw_value


def get_row_error(spec: TableSpec) -> Column:
    """Return a feed row's first validation error, or null if the row is valid."""
    error = when(col(spec.key).isNull(), f"{spec.key} is null")
    for field in spec.offered_fields:
        if field.max_length:
            is_too_long = length(field.name) > field.max_length
            error = error.when(
                is_too_long, f"{field.name} is over {field.max_length} characters"
            )
        else:
            is_unparseable = (
                col(field.name).isNotNull() & _cast_feed_field(field).isNull()
            )
            error = error.when(is_unparseable, f"{field.name} is unreadable")
    return error


def validate_batches(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `reason`, which identifies the batch's first invalid row and its error. It is null for valid batches."""
    error_message = format_string("row %d: %s", "feed_seq", "problem")
    rejected_batches = (
        feed.withColumn("problem", get_row_error(spec))
        .filter(col("problem").isNotNull())
        .groupBy("batch_id")
        .agg(min_by(error_message, "feed_seq").alias("reason"))
    )
    return join_aggregate(feed, rejected_batches, "batch_id", "left")


def get_valid_rows(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows of valid batches, cast to the table schema, with `feed_seq`, `batch_id` and `loaded_at`."""
    columns = {field.name: _cast_feed_field(field) for field in spec.offered_fields}
    if spec.stamped_at_load:
        columns["created_date"] = col("loaded_at")
    valid_rows = validated.filter(col("reason").isNull())
    return valid_rows.withColumns(columns).select(
        *spec.columns, "feed_seq", "batch_id", "loaded_at"
    )


def get_new_rows(feed: DataFrame, existing: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that ingesting the feed would insert into the existing table."""
    deduplicated = first_per_key(
        get_valid_rows(validate_batches(feed, spec), spec), [spec.key], "feed_seq"
    )
    return deduplicated.join(existing.select(spec.key), spec.key, "left_anti")


def find_ignored_updates(
    feed: DataFrame, existing: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return valid rows that differ from the row retained for their key, such as ignored price or email changes."""
    compared_cols = [field.name for field in spec.offered_fields[1:]]
    content = struct(*compared_cols).alias("content")
    valid_rows = get_valid_rows(validate_batches(feed, spec), spec).select(
        spec.key, content, "feed_seq", "batch_id"
    )
    incoming = materialize(
        valid_rows.dropDuplicates(["feed_seq"]), f"{spec.name}-offers"
    )
    # Existing rows take precedence: their sequence number is null, which sorts first inside a struct.
    candidates = incoming.unionByName(
        existing.select(spec.key, content), allowMissingColumns=True
    )
    retained = candidates.groupBy(spec.key).agg(
        min_by("content", struct("feed_seq")).alias("holder")
    )
    return (
        join_aggregate(incoming, retained, spec.key)
        .select(
            lit(spec.name).alias("feed"),
            "feed_seq",
            "batch_id",
            col(spec.key).alias("record_key"),
            differing_fields(col("content"), col("holder"), compared_cols).alias(
                "differing_fields"
            ),
        )
        .filter(col("differing_fields") != "")
    )


def get_quarantine_table(store: Store, spec: TableSpec) -> AppendTable:
    """Return the table holding the deduplicated raw rows of rejected batches, with the rejection reason."""
    return AppendTable(
        store.spark,
        f"{store.root}/rejected_{spec.name}",
        f"{spec.feed_ddl}, reason string",
    )


def ingest_feed(store: Store, spec: TableSpec, feed: DataFrame) -> IngestCounts:
    """Quarantine the rejected batches and insert the rest in one commit. Both writes are idempotent."""
    with Scratch(store.spark) as scratch:
        validated = scratch.keep(validate_batches(feed, spec))
        rejected = validated.filter(col("reason").isNotNull())
        _, inserted_count, (input_count, rejected_count) = run_concurrently(
            store.spark,
            [
                lambda: get_quarantine_table(store, spec).insert_new(
                    rejected, "feed_seq", "loaded_at"
                ),
                lambda: store.insert(
                    spec, get_valid_rows(validated, spec), "feed_seq"
                ).count(),
                lambda: validated.agg(count("*"), count("reason")).first(),
            ],
        )
    return IngestCounts(spec.name, input_count, rejected_count, inserted_count)


def build_batch_report(
    feeds: Mapping[TableSpec, DataFrame], existing_tables: TableSource
) -> DataFrame:
    """Report each feed batch's outcome and its counts of received, duplicate, invalid, inserted and ignored rows."""
    feed_dfs, existing_keys = [], []
    for spec, feed in feeds.items():
        key_cols = [lit(spec.name).alias("feed"), col(spec.key).alias("key")]
        feed_dfs.append(
            feed.select(
                *key_cols,
                "batch_id",
                "feed_seq",
                get_row_error(spec).isNotNull().alias("is_bad"),
            )
        )
        existing_keys.append(existing_tables.read(spec).select(*key_cols))
    incoming = reduce(DataFrame.unionByName, feed_dfs)
    deduplicated = materialize(
        incoming.groupBy(*incoming.columns).agg(count("*").alias("copies")), "feed-rows"
    )

    batch_keys = ["feed", "batch_id"]
    committed = join_aggregate(
        deduplicated,
        deduplicated.filter("is_bad").select(*batch_keys).distinct(),
        batch_keys,
        "left_anti",
    )
    inserted_counts = (
        committed.groupBy("feed", "key")
        .agg(min_by("batch_id", "feed_seq").alias("batch_id"))
        .join(
            reduce(DataFrame.unionByName, existing_keys), ["feed", "key"], "left_anti"
        )
        .groupBy(*batch_keys)
        .agg(count("*").alias("inserted_rows"))
    )
    input_counts = deduplicated.groupBy(*batch_keys).agg(
        count("*").alias("offered_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_if("is_bad").alias("bad_rows"),
    )
    is_rejected = col("bad_rows") > 0
    inserted_rows = coalesce("inserted_rows", lit(0))
    return input_counts.join(inserted_counts, batch_keys, "left").select(
        *batch_keys,
        when(is_rejected, "rejected").otherwise("committed").alias("outcome"),
        "offered_rows",
        "repeated_rows",
        "bad_rows",
        inserted_rows.alias("inserted_rows"),
        when(is_rejected, 0)
        .otherwise(col("offered_rows") - inserted_rows)
        .alias("ignored_rows"),
    )
