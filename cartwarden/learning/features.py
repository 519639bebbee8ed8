"""Feature engineering for orders. To prevent leakage, features never use the order's status, reviews or later orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, lit, try_divide, when

from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.functions.text import null_as_false, is_non_empty
from cartwarden.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    to_epoch_micros,
)
from cartwarden.operators.ordered import Lookback, with_lookbacks
from cartwarden.workspace import Scratch

FLAG_FEATURES = (
    "is_foreign",
    "has_voucher",
    "tagged_email",
    "unknown_user",
    "unknown_product",
)
NUMERIC_ORDER_FEATURES = (
    "order_hour",
    "quantity",
    "amount",
    "price_percent",
    "account_age_hours",
)
HISTORY_FEATURES = (
    "orders_5min",
    "orders_1h",
    "orders_24h",
    "foreign_orders_1h",
    "earlier_orders",
)


def with_order_features(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join users and products to add `category`, `FLAG_FEATURES` and the nullable `NUMERIC_ORDER_FEATURES`."""
    user_lookup = users.select(
        "user_id",
        to_epoch_micros(col("created_date")).alias("_signed_up"),
        null_as_false(col("email").contains("+")).alias("_tagged"),
    )
    product_lookup = products.select(
        "product_id",
        "category",
        col("price").alias("_price"),
        lit(True).alias("_listed"),
    )
    joined_df = orders.join(user_lookup, "user_id", "left").join(
        product_lookup, "product_id", "left"
    )
    account_age_micros = to_epoch_micros(col("created_date")) - col("_signed_up")
    list_amount = col("_price").cast("double") * col("quantity")
    return joined_df.select(
        *orders.columns,
        "category",
        policy.is_foreign().alias("is_foreign"),
        is_non_empty("voucher_code").alias("has_voucher"),
        hour("created_date").alias("order_hour"),
        # Amount paid as a percentage of the list price.
        try_divide(col("amount") * 100.0, list_amount).alias("price_percent"),
        # An order dated before sign-up indicates a bad timestamp rather than a new account, so leave the age null.
        when(account_age_micros >= 0, account_age_micros / MICROS_PER_HOUR).alias(
            "account_age_hours"
        ),
        null_as_false(col("_tagged")).alias("tagged_email"),
        col("_tagged").isNull().alias("unknown_user"),
        col("_listed").isNull().alias("unknown_product"),
    )


def with_history_features(
    orders: DataFrame, scratch: Scratch, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `HISTORY_FEATURES`: counts of the user's earlier orders, or 0 if `user_id` is null. Undated orders are dropped."""
    has_user = col("user_id").isNotNull()
    events = orders.filter(col("created_date").isNotNull()).withColumns(
        {
            "at": to_epoch_micros(col("created_date")),
            "orders": has_user.cast("int"),
            "abroad": (has_user & policy.is_foreign()).cast("int"),
        }
    )
    lookbacks = {
        "orders_5min": Lookback("orders", 5 * MICROS_PER_MINUTE),
        "orders_1h": Lookback("orders", MICROS_PER_HOUR),
        "orders_24h": Lookback("orders", MICROS_PER_DAY),
        "foreign_orders_1h": Lookback("abroad", MICROS_PER_HOUR),
        "earlier_orders": Lookback("orders"),
    }
    history_df = with_lookbacks(
        events, ["user_id"], "at", "order_id", lookbacks, scratch
    )
    return history_df.select(*orders.columns, *HISTORY_FEATURES)
