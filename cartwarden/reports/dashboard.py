"""Fraud dashboard datasets: case list, drill-down cube, heatmap, trends and leaderboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    hour,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import is_fraud
from cartwarden.functions.times import week_start
from cartwarden.operators.firsts import top_n_per_key
from cartwarden.plans.models import to_staging, with_product_details, with_user_details
from cartwarden.reports.common import with_order_day
from cartwarden.schemas import ORDERS

_MEASURES = ("order_count", "fraud_cases", "saved_amount")


def _measures() -> list[Column]:
    return [
        count("*").alias("order_count"),
        count_if(is_fraud()).alias("fraud_cases"),
        total("amount", where=is_fraud()).alias("saved_amount"),
    ]


def get_fraud_cases(
    orders: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return all fraud orders, enriched with user and product details where available."""
    fraud_orders = to_staging(orders.filter(is_fraud()), ORDERS)
    cases = with_product_details(
        with_user_details(fraud_orders, users), products, origin=fraud_orders
    )
    user_cols = ("user_id", "user_name", "email")
    product_cols = ("product_id", "product_name", "category")
    return cases.select(
        "order_id",
        *user_cols,
        *product_cols,
        "quantity",
        "amount",
        "country",
        "created_at",
    )


def build_fraud_cube(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of orders, fraud cases, fraud users and saved amount by month, category and country.

    `rolled_up` is a grouping bitmask that distinguishes subtotals from nulls in the data. A bit is set for each
    rolled-up dimension: 4 for month, 2 for category and 1 for country.
    """
    dimensions = {"order_month": 4, "category": 2, "country": 1}
    base_aggregates = (
        orders.join(products.select("product_id", "category"), "product_id", "left")
        .withColumn("order_month", trunc(to_date("created_date"), "month"))
        .groupBy(*dimensions, when(is_fraud(), col("user_id")).alias("fraud_user"))
        .agg(*_measures())
    )
    # cube() with a distinct count would shuffle eight copies of each row. Repartitioning by user first
    # co-locates each user's few rows, so the copies are aggregated within the partition.
    masked_cols = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimensions.items()
    }
    sum_exprs = [F.sum(name).alias(name) for name in _MEASURES]
    return (
        base_aggregates.repartition("fraud_user")
        .withColumn("rolled_up", explode(lit(list(range(8)))))
        .withColumns(masked_cols)
        .groupBy("rolled_up", *dimensions, "fraud_user")
        .agg(*sum_exprs)
        .groupBy("rolled_up", *dimensions)
        .agg(*sum_exprs, count("fraud_user").alias("fraud_users"))
        .select(
            "rolled_up",
            *dimensions,
            "order_count",
            "fraud_cases",
            "fraud_users",
            "saved_amount",
        )
    )


def build_hourly_heatmap(orders: DataFrame) -> DataFrame:
    """Aggregate fraud for all 168 hours of the week, zero-filling hours with no orders. Weekday 1 is Monday."""
    hour_of_week = weekday(to_date("created_date")) * 24 + hour("created_date")
    hourly_totals = (
        with_order_day(orders).groupBy(hour_of_week.alias("id")).agg(*_measures())
    )
    all_hours = (
        orders.sparkSession.range(7 * 24, numPartitions=1)
        .join(hourly_totals, "id", "left")
        .fillna(0)
    )
    return all_hours.select(
        expr("id div 24 + 1").cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("order_hour"),
        *_MEASURES,
        try_divide("fraud_cases", "order_count").alias("fraud_share"),
    )


def compute_rolling_trend(orders: DataFrame) -> DataFrame:
    """Compute rolling seven-day fraud metrics and the cumulative saved amount per country and calendar day."""
    dated_orders = with_order_day(orders)
    daily_totals = dated_orders.groupBy("country", "order_day").agg(*_measures())
    date_range = dated_orders.agg(
        struct(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
    ).scalar()

    # Fill date gaps by expanding each row up to the day before the country's next row. The first and last rows
    # also extend to the bounds of the overall date range.
    country_window = Window.partitionBy("country").orderBy("order_day")
    start = when(
        row_number().over(country_window) == 1, col("calendar.first")
    ).otherwise(col("order_day"))
    end = coalesce(date_sub(lead("order_day").over(country_window), 1), "calendar.last")
    is_order_day = col("day") == col("order_day")
    gap_filled = (
        daily_totals.withColumn("calendar", date_range)
        .withColumn("days", sequence(start, end))
        .withColumn("day", explode("days"))
        .select(
            "country",
            col("day").alias("order_day"),
            *(
                when(is_order_day, col(name)).otherwise(0).alias(name)
                for name in _MEASURES
            ),
        )
    )
    window_7d = country_window.rowsBetween(-6, Window.currentRow)
    return gap_filled.select(
        "country",
        "order_day",
        "order_count",
        "fraud_cases",
        F.sum("fraud_cases").over(window_7d).alias("fraud_cases_7d"),
        try_divide(
            F.sum("fraud_cases").over(window_7d), F.sum("order_count").over(window_7d)
        ).alias("fraud_share_7d"),
        F.sum("saved_amount").over(country_window).alias("saved_to_date"),
    )


def detect_fraud_spikes(
    orders: DataFrame, baseline_days: int = 14, min_cases: int = 5, factor: int = 3
) -> DataFrame:
    """Find days when a product's fraud count exceeds `factor` times its mean over the previous `baseline_days`.

    Days without fraud count as 0 in the mean. Days without a full baseline window are skipped.
    """
    dated_orders = with_order_day(orders)
    first_eligible_day = dated_orders.agg(
        date_add(F.min("order_day"), baseline_days)
    ).scalar()
    window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("order_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        dated_orders.filter(is_fraud() & col("product_id").isNotNull())
        .groupBy("product_id", "order_day")
        .agg(count("*").alias("fraud_cases"))
        .withColumns(
            {
                "baseline": F.sum("fraud_cases").over(window),
                "baseline_max": F.max("fraud_cases").over(window),
            }
        )
        .fillna(0, ["baseline", "baseline_max"])
        .filter(
            (col("order_day") >= first_eligible_day) & (col("fraud_cases") >= min_cases)
        )
        .filter(col("fraud_cases") * baseline_days > col("baseline") * factor)
        .withColumn("baseline_mean", col("baseline") / baseline_days)
        .select(
            "product_id", "order_day", "fraud_cases", "baseline_mean", "baseline_max"
        )
    )


def rank_weekly_fraud_products(
    orders: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` known products by fraud count per week and category.

    Ties are broken by highest saved amount, then by product ID.
    """
    weekly_totals = (
        with_order_day(orders.filter(is_fraud()))
        .groupBy(week_start("order_day").alias("week_start"), "product_id")
        .agg(count("*").alias("fraud_cases"), total("amount").alias("saved_amount"))
        .join(products.select("product_id", "product_name", "category"), "product_id")
    )
    sort_order = [desc("fraud_cases"), desc("saved_amount"), "product_id"]
    return top_n_per_key(
        weekly_totals, ["week_start", "category"], sort_order, top_n
    ).select(
        "week_start",
        "category",
        "place",
        "product_id",
        "product_name",
        "fraud_cases",
        "saved_amount",
    )
