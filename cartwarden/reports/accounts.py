"""Fraud reports by account, signup cohort and normalized email address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import is_fraud
from cartwarden.functions.text import mailbox, has_single_at_sign
from cartwarden.functions.times import week_start
from cartwarden.operators.ordered import with_running_total
from cartwarden.reports.common import with_order_day
from cartwarden.workspace import materialize

_ACCOUNT_MEASURES = ("order_count", "fraud_cases", "fraud_amount")


def _account_measures() -> list[Column]:
    return [
        count("*").alias("order_count"),
        count_if(is_fraud()).alias("fraud_cases"),
        total("amount", where=is_fraud()).alias("fraud_amount"),
    ]


def aggregate_account_totals(orders: DataFrame) -> DataFrame:
    """Return the order count, fraud count and fraud amount for each user ID."""
    return orders.groupBy("user_id").agg(*_account_measures())


def build_risk_profiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Build one risk profile per account, including accounts with no orders.

    Each profile covers order activity, fraud history, countries and the longest fraud streak.
    """
    fraud_time = when(is_fraud(), col("created_date"))
    most_orders_first = struct(col("country").isNull(), -col("order_count"), "country")
    activity = (
        orders.groupBy("user_id", "country")
        .agg(
            *_account_measures(),
            F.min(fraud_time).alias("first"),
            F.max(fraud_time).alias("last"),
        )
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in _ACCOUNT_MEASURES),
            F.min("first").alias("first_fraud_at"),
            F.max("last").alias("last_fraud_at"),
            count("country").alias("country_count"),
            min_by("country", most_orders_first).alias("usual_country"),
        )
    )
    profiles = (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .join(_compute_longest_fraud_streaks(orders), "user_id", "left")
    )
    return profiles.fillna(0)


def _compute_longest_fraud_streaks(orders: DataFrame) -> DataFrame:
    """Return the length of each user's longest streak of consecutive fraud orders.

    Uses gaps and islands: a user's fraud orders belong to the same streak if and only if the same number of
    non-fraud orders precedes them.
    """
    valid_orders = orders.dropna(subset=["user_id", "created_date"])
    order_flags = valid_orders.select(
        "user_id", "created_date", "order_id", is_fraud().alias("is_fraud")
    )
    order_flags = materialize(order_flags, "marked-orders")
    non_fraud_flag = (~col("is_fraud")).cast("int")
    return (
        with_running_total(
            order_flags,
            ["user_id"],
            ["created_date", "order_id"],
            non_fraud_flag,
            "run",
        )
        .filter("is_fraud")
        .groupBy("user_id", "run")
        .count()
        .groupBy("user_id")
        .agg(F.max("count").alias("longest_fraud_run"))
    )


def build_signup_cohorts(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate fraud by signup week and account age in weeks (-1 for orders dated before signup)."""
    signups = users.select(
        "user_id", to_date("created_date").alias("signup_day")
    ).dropna()
    age_weeks = greatest(floor(datediff("order_day", "signup_day") / 7), lit(-1))
    cohort_keys = ("signup_week", "age_weeks")
    sum_exprs = [F.sum(name).alias(name) for name in ("order_count", "fraud_cases")]
    per_user = (
        with_order_day(orders)
        .groupBy("user_id", "order_day")
        .agg(*_account_measures())
        .join(signups, "user_id")
        .withColumns(
            {
                "signup_week": week_start("signup_day"),
                "age_weeks": age_weeks.cast("int"),
            }
        )
        .groupBy(*cohort_keys, "user_id")
        .agg(*sum_exprs)
    )
    return per_user.groupBy(*cohort_keys).agg(
        F.sum("order_count").alias("order_count"),
        count("*").alias("active_users"),
        F.sum("fraud_cases").alias("fraud_cases"),
        count_if(col("fraud_cases") > 0).alias("fraud_users"),
        (F.sum("fraud_cases") / F.sum("order_count")).alias("fraud_share"),
    )


def with_normalized_email(users: DataFrame) -> DataFrame:
    """Filter to users whose email has a single `@` and add the normalized address as `mailbox`."""
    return users.filter(has_single_at_sign(col("email"))).withColumn(
        "mailbox", mailbox(col("email"))
    )


def find_shared_mailboxes(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Find mailboxes shared by two or more accounts, with the oldest account and combined fraud totals."""
    oldest_first = struct(col("created_date").isNull(), "created_date", "user_id")
    return (
        with_normalized_email(users)
        .join(aggregate_account_totals(orders), "user_id", "left")
        .groupBy("mailbox")
        .agg(
            count("*").alias("account_count"),
            min_by("user_id", oldest_first).alias("first_user_id"),
            *(total(name).alias(name) for name in _ACCOUNT_MEASURES),
        )
        .filter(col("account_count") >= 2)
    )
