"""Forecast daily fraud cases per category.

Most categories have too few cases to estimate their own weekly seasonality or trend, so both are fitted on
shop-wide totals. A category's forecast is its baseline share of that total. Medians are used throughout so
that a one-day attack on a single product isn't forecast to recur a week later.

The full history is used, with exponentially decaying weights and a two-week half-life. The series is sparse:
days without cases are inferred from the gaps, so one very old date doesn't expand into a long date range.
"""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    least,
    lit,
    posexplode,
    sqrt,
    to_date,
    when,
)

from cartwarden.functions.rules import is_fraud
from cartwarden.functions.times import in_date_range
from cartwarden.workspace import materialize

# Daily counts more than this many standard deviations above a category's baseline are treated as attacks.
_ATTACK_DEVIATIONS = 3
_HALF_LIFE_DAYS = 14


def forecast_cases(
    orders: DataFrame, products: DataFrame, first_day: date, days: int = 7
) -> DataFrame:
    """Forecast cases for `days` days starting at `first_day`, for every category with a case before that day."""
    # Days are offsets from the first forecast day, so historical days are negative.
    product_counts = (
        orders.filter(
            is_fraud()
            & in_date_range("created_date", None, first_day - timedelta(days=1))
        )
        .groupBy(
            "product_id", datediff(to_date("created_date"), lit(first_day)).alias("day")
        )
        .count()
    )
    with_category = product_counts.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    daily_cases = materialize(
        with_category.groupBy("category", "day").agg(F.sum("count").alias("cases")),
        "daily-cases",
    )

    # Collect one total per day with cases. If there are none, the dummy day matches no category and the result is empty.
    past_days, totals = np.array(
        sorted(daily_cases.groupBy("day").agg(F.sum("cases")).collect()) or [(-1, 1)]
    ).T
    weights = np.exp2((past_days - past_days[-1]) / _HALF_LIFE_DAYS)
    fitted, forecast = forecast_shop_totals(past_days, totals, weights, days)

    history = orders.sparkSession.createDataFrame(
        pa.table({"day": past_days, "shop_cases": fitted, "weight": weights})
    )
    shares = _compute_baseline_shares(
        daily_cases.join(history, "day"), float(weights.sum()), float(weights @ fitted)
    )
    return shares.select(
        "*", posexplode(lit(forecast)).alias("days_ahead", "shop_cases")
    ).select(
        "category",
        date_add(lit(first_day), "days_ahead").alias("forecast_day"),
        (col("share") * col("shop_cases")).alias("expected_cases"),
    )


def forecast_shop_totals(
    past_days: np.ndarray, totals: np.ndarray, weights: np.ndarray, days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fitted totals for `past_days` (the days with cases) and forecast totals for the next `days` days.

    The model is (level + slope * day) * weekday factor, with trend and factors fitted alternately. The slope is the
    median slope between days a whole number of weeks apart. Falls back to the mean if the history is too short or sparse.
    """
    case_probability = _estimate_case_probability(past_days, weights, step=1)
    if len(past_days) < 14 or case_probability < 0.5:
        mean = np.average(totals, weights=weights)
        return np.full(len(past_days), mean), np.full(days, case_probability * mean)

    weekday_indices = [np.flatnonzero(past_days % 7 == weekday) for weekday in range(7)]
    lags = [2**power for power in range(len(past_days).bit_length())]
    earlier, later = np.hstack(
        [[idx[:-lag], idx[lag:]] for idx in weekday_indices for lag in lags]
    )
    days_apart = past_days[later] - past_days[earlier]
    factors = np.ones(7)
    min_trend = _weighted_median(totals, weights) / 100
    for _ in range(3):
        levels = totals / factors[past_days % 7]
        slope = _weighted_median(
            (levels[later] - levels[earlier]) / days_apart,
            weights[earlier] * days_apart,
        )
        level = _weighted_median(levels - slope * past_days, weights)
        trend = np.maximum(level + slope * past_days, min_trend)
        # Each weekday is observed only once a week, so its factor needs a slower weight decay.
        factors = np.array(
            [
                _weighted_median((totals / trend)[idx], weights[idx] ** 0.25)
                for idx in weekday_indices
            ]
        )

    future_days = np.arange(days)
    weekday_probs = np.array(
        [
            _estimate_case_probability(past_days[idx], weights[idx], step=7)
            for idx in weekday_indices
        ]
    )
    return (
        trend * factors[past_days % 7],
        np.maximum(level + slope * future_days, min_trend)
        * (factors * weekday_probs)[future_days % 7],
    )


def _estimate_case_probability(
    days: np.ndarray, weights: np.ndarray, step: int
) -> float:
    """Estimate the probability that a day has a case, as the inverse of the weighted mean gap in units of `step` days."""
    gaps = np.ceil(np.diff(days, append=0) / step)
    return weights.sum() / (weights @ gaps) if weights.any() else 0.0


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return (
        np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
        if weights.any()
        else 1.0
    )


def _compute_baseline_shares(
    daily_cases: DataFrame, total_weight: float, weighted_shop_cases: float
) -> DataFrame:
    """Compute each category's recency-weighted `share` of shop-wide cases, with attack spikes capped."""
    share = col("cases") / col("shop_cases")
    share_desc_window = Window.partitionBy("category").orderBy(share.desc())
    # If a category's cumulative weight never reaches half the total, most days have no cases and its median is 0.
    median_candidate = when(col("reached") >= total_weight / 2, share).otherwise(0)
    median = F.max(median_candidate).over(Window.partitionBy("category"))
    outlier_cap = col("usual") + _ATTACK_DEVIATIONS * sqrt(col("usual") + 1)
    return (
        daily_cases.withColumn("reached", F.sum("weight").over(share_desc_window))
        .withColumn("usual", median * col("shop_cases"))
        .groupBy("category")
        .agg(
            (
                F.sum(col("weight") * least("cases", outlier_cap)) / weighted_shop_cases
            ).alias("share")
        )
    )
