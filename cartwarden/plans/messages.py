"""Parsing, validation and scoring of order messages, in batch or streaming mode.

A *valid* message is a single strict JSON object with all eight order keys. Extra keys are ignored, and the last
value of a duplicate key is used. The ids and country are strings of at most 50 characters (unquoted integers are
accepted as strings) and are nullable, except for the order id. The quantity is an unquoted integer and the amount
an integer or a rupiah string; both must fit in 64 bits. `created_date` is a timestamp string, parsed without time
zone conversion.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    regexp_replace,
    translate,
    when,
)

from cartwarden.functions.numbers import parse_integer, parse_rupiah
from cartwarden.functions.order_json import (
    TEXT_FIELDS,
    parse_any_layout,
    parse_standard_layout,
)
from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.functions.times import parse_timestamp_ntz
from cartwarden.operators.firsts import first_per_key
from cartwarden.operators.joins import add_optimizer_barrier
from cartwarden.schemas import ORDER_COLUMNS


def parse_and_validate_messages(messages: DataFrame, mend: bool = False) -> DataFrame:
    """Add the typed order fields, the raw `amount_text`, and a rejection `reason` that is null for valid messages.

    The reason is the first match among bad_json, missing_key, bad_text, bad_quantity, bad_amount and
    bad_time. If `mend` is true, known formatting errors are normalized before validation.
    """
    messages = messages.drop(*ORDER_COLUMNS, "amount_text", "reason")
    raw_df = _with_raw_fields(messages)
    typed_df = (_normalize_raw_fields(raw_df) if mend else raw_df).withColumns(
        {
            "quantity": col("quantity").try_cast("bigint"),
            "amount_text": col("amount"),
            "amount": parse_rupiah(col("amount")),
            "created_date": parse_timestamp_ntz(col("created_date")),
        }
    )
    exceeds_max_length = reduce(
        or_, (length(field.name) > field.max_length for field in TEXT_FIELDS)
    )
    reason = (
        when(col("_fault") != "bad_quantity", col("_fault"))
        .when(col("order_id").isNull() | exceeds_max_length, "bad_text")
        .when(col("_fault").isNotNull() | col("quantity").isNull(), "bad_quantity")
        .when(col("amount").isNull(), "bad_amount")
        .when(col("created_date").isNull(), "bad_time")
    )
    return add_optimizer_barrier(
        typed_df.select(
            *messages.columns, *ORDER_COLUMNS, "amount_text", reason.alias("reason")
        )
    )


def _with_raw_fields(messages: DataFrame) -> DataFrame:
    """Add the eight order fields as strings, and a `_fault` column holding any structural error."""
    standard_result = col("_usual")
    fallback_result = col("_other")
    raw_columns = (
        when(standard_result[position] != "", standard_result[position])
        .otherwise(fallback_result["texts"][name])
        .alias(name)
        for position, name in enumerate(ORDER_COLUMNS)
    )
    return (
        messages.withColumn("_usual", parse_standard_layout(col("value")))
        .withColumn(
            "_other", when(standard_result.isNull(), parse_any_layout(col("value")))
        )
        .select(
            *messages.columns, *raw_columns, fallback_result["fault"].alias("_fault")
        )
    )


def _normalize_raw_fields(raw_df: DataFrame) -> DataFrame:
    """Normalize quoted quantities, locale-formatted amounts such as 'Rp 1.500', and DD/MM/YYYY dates."""
    quantity = parse_integer(col("quantity"))
    amount = col("amount")
    is_locale_formatted = amount.rlike(
        r"\ARp\.? *+-?(?:[0-9]++|[0-9]{1,3}(?:\.[0-9]{3})++)\z"
    )
    return raw_df.withColumns(
        {
            "quantity": quantity,
            "_fault": nullif("_fault", lit("bad_quantity")),
            "amount": when(
                is_locale_formatted, translate(amount, "Rp. ", "")
            ).otherwise(amount),
            "created_date": regexp_replace(
                "created_date", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1"
            ),
        }
    )


def get_valid_orders(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull()).drop("value", "reason")


def get_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNotNull()).select(
        "arrival_seq", "value", "reason"
    )


def decode(messages: DataFrame) -> DataFrame:
    """Return one typed row per valid message, including duplicate deliveries."""
    return get_valid_orders(parse_and_validate_messages(messages))


def with_verdict(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Set `status` and `reasons` by applying the fraud policy to each order's own fields."""
    return orders.withColumns({"status": policy.status(), "reasons": policy.reasons()})


def score(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per valid message, with its fraud verdict."""
    return with_verdict(decode(messages), policy)


def deduplicate_by_first_arrival(orders: DataFrame) -> DataFrame:
    """Keep the first record to arrive for each order id, regardless of event time."""
    return first_per_key(orders, ["order_id"], "arrival_seq")


def get_new_orders(
    messages: DataFrame, stored_orders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the deduplicated, scored orders from `messages` that are not already in `stored_orders`."""
    deduplicated_df = deduplicate_by_first_arrival(
        decode(messages).select("arrival_seq", *ORDER_COLUMNS)
    )
    return with_verdict(
        deduplicated_df.join(stored_orders.select("order_id"), "order_id", "left_anti"),
        policy,
    )
