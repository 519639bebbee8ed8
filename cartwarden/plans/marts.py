"""Fraud marts. Rows are grouped by name, not id, so ids with the same name merge and unmatched ids form a null group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    size,
    sort_array,
    when,
)

from cartwarden.functions.numbers import percentage
from cartwarden.functions.rules import is_fraud, is_genuine

PRODUCT_GROUP_KEYS = ("category", "product_name")


def fraud_by_user(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate the count, total value and countries of fraud attempts by user name and email."""
    # Pre-aggregate to avoid join skew: a high-volume user contributes only one row per country.
    user_country_totals = (
        orders.filter(is_fraud())
        .groupBy("user_id", "country")
        .agg(count("*").alias("attempts"), F.sum("amount").alias("amount"))
    )
    countries = sort_array(collect_set("country"))
    return (
        user_country_totals.join(
            users.select("user_id", "name", "email"), "user_id", "left"
        )
        .groupBy(col("name").alias("user_name"), "email")
        .agg(
            F.sum("attempts").alias("total_fraud_attempts"),
            F.sum("amount").alias("total_fraud_value"),
            when(size(countries) > 0, array_join(countries, ", ")).alias(
                "fraud_locations"
            ),
        )
    )


def count_cases(orders: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count orders and fraud cases per group. The counts are additive and can be rolled up with `sum_counts`."""
    return orders.groupBy(*group_keys).agg(
        count("*").alias("total_transactions"),
        count_if(is_fraud()).alias("total_fraud_cases"),
    )


def sum_counts(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("total_transactions", "total_fraud_cases")
    )
    return counts.groupBy(*group_keys).agg(*sum_exprs)


def count_cases_by_product_attributes(
    orders: DataFrame,
    products: DataFrame,
    group_keys: Sequence[str] = PRODUCT_GROUP_KEYS,
) -> DataFrame:
    """Count orders and fraud cases by product attributes, pre-aggregating to one row per product before the join."""
    product_counts = count_cases(orders, ["product_id"])
    return sum_counts(
        product_counts.join(
            products.select("product_id", *group_keys), "product_id", "left"
        ),
        group_keys,
    )


def compute_fraud_rates(counts: DataFrame) -> DataFrame:
    """Keep the groups with at least one fraud case and add their fraud rate as a percentage of orders."""
    groups_with_fraud = counts.filter(col("total_fraud_cases") > 0)
    return groups_with_fraud.withColumn(
        "fraud_rate_percentage", percentage("total_fraud_cases", "total_transactions")
    )


def aggregate_savings(orders: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Aggregate the blocked fraud amount, revenue, total order value across all statuses, and fraud count."""
    return orders.groupBy(*group_keys).agg(
        F.sum(when(is_fraud(), col("amount")).otherwise(0)).alias("total_saved_amount"),
        F.sum(when(is_genuine(), col("amount")).otherwise(0)).alias("total_revenue"),
        F.sum("amount").alias("total_transaction_value"),
        count_if(is_fraud()).alias("total_fraud_cases"),
    )


def with_saved_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "saved_rate_percentage",
        percentage("total_saved_amount", "total_transaction_value"),
    )


def summarize_savings(orders: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Compute the savings KPIs, overall or per group. With no orders, the overall sums are null and the count is 0."""
    return with_saved_rate(aggregate_savings(orders, *group_keys))
