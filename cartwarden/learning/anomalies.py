"""Unsupervised anomaly scoring of orders relative to their user and product.

Each feature is compared with a leave-one-out baseline for the order's user or product, smoothed with a global
prior so that a short history doesn't make every order an outlier. A feature's surprisal, in nats, is the negative
log of how likely such an extreme value is. The anomaly score is the sum of the surprisals.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    rint,
    signum,
    struct,
    var_pop,
    when,
)

from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.learning.features import with_order_features
from cartwarden.operators.joins import join_aggregate
from cartwarden.operators.ordered import with_row_number
from cartwarden.workspace import Scratch

_PASSTHROUGH_COLUMNS = ("order_id", "user_id", "product_id", "rule_flagged")
# Weight of the global prior, as a pseudo-count of orders per user or product.
_PRIOR_WEIGHT = 10
# Numeric features are modelled with a Student's t-distribution; its heavy tails keep a single outlier
# from dominating the other features.
_DEGREES_OF_FREEDOM = 4
_MIN_VARIANCE = 1e-4


class AnomalyFeature(NamedTuple):
    name: str
    compared_within: str
    value: Column
    is_flag: bool = False

    @property
    def as_norm(self) -> Column:
        """The materialized value to use in baselines. Non-positive numeric values would skew them, so they become null."""
        return (
            col(self.name) if self.is_flag else when(col(self.name) > 0, col(self.name))
        )


def _build_features(policy: Policy) -> list[AnomalyFeature]:
    def to_indicator(condition: Column) -> Column:
        return condition.cast("double")

    def signed_log(name: str) -> Column:
        """Apply a signed log transform, scaled so that 0 is about as far below 1 as 1,000 is above it."""
        return signum(name) * log1p(F.abs(1000.0 * col(name)))

    is_night = col("order_hour") < policy.night_end
    return [
        AnomalyFeature("amount_for_user", "user_id", signed_log("amount")),
        AnomalyFeature(
            "country_for_user", "user_id", to_indicator(col("is_foreign")), is_flag=True
        ),
        AnomalyFeature(
            "hour_for_user", "user_id", to_indicator(is_night), is_flag=True
        ),
        AnomalyFeature("price_for_product", "product_id", signed_log("price_percent")),
        AnomalyFeature("quantity_for_product", "product_id", signed_log("quantity")),
        AnomalyFeature(
            "new_account_for_product",
            "product_id",
            to_indicator(col("account_age_hours") < 7 * 24),
            is_flag=True,
        ),
    ]


def compute_anomaly_scores(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each order's `anomaly_score`, rank (1 is the most anomalous) and top contributing feature.

    `rule_flagged` indicates whether a fraud rule already flags the order. Null values contribute nothing to the
    score, whereas a non-positive amount or quantity is highly anomalous.
    """
    features = _build_features(policy)
    enriched_df = with_order_features(orders, users, products, policy).withColumn(
        "rule_flagged", policy.any_rule()
    )
    with Scratch(orders.sparkSession) as scratch:
        features_df = scratch.keep(
            enriched_df.select(
                *_PASSTHROUGH_COLUMNS,
                *(feature.value.alias(feature.name) for feature in features),
            )
        )
        scored_df = scratch.keep(_score_features(features_df, features)).withColumn(
            "oddest_first", -col("anomaly_score")
        )
        ranked_df = with_row_number(
            scored_df, [], ["oddest_first", "order_id"], "anomaly_rank"
        )
    return ranked_df.select(
        *_PASSTHROUGH_COLUMNS, "anomaly_score", "anomaly_rank", "main_signal"
    )


def _score_features(
    features_df: DataFrame, features: list[AnomalyFeature]
) -> DataFrame:
    feature_names = [feature.name for feature in features]
    global_aggs = (
        array(avg(feature.as_norm), var_pop(feature.as_norm)).alias(feature.name)
        for feature in features
    )
    global_stats = features_df.agg(*global_aggs).first()
    joined_df = features_df
    for key in ("user_id", "product_id"):
        moments = (
            _aggregate_moments(feature)
            for feature in features
            if feature.compared_within == key
        )
        joined_df = join_aggregate(
            joined_df, features_df.groupBy(key).agg(*moments), key, "left"
        )

    surprisals_df = joined_df.select(
        *_PASSTHROUGH_COLUMNS,
        *(
            _compute_surprisal(feature, *global_stats[feature.name]).alias(feature.name)
            for feature in features
        ),
    )
    top_feature = greatest(
        *(
            struct(col(name).alias("nats"), lit(name).alias("name"))
            for name in feature_names
        )
    )
    # Round to four decimals so that floating-point error, which depends on summation order, doesn't affect the ranks.
    score = rint(sum(map(col, feature_names)) * 10_000) / 10_000
    return surprisals_df.select(
        *_PASSTHROUGH_COLUMNS,
        score.alias("anomaly_score"),
        top_feature["name"].alias("main_signal"),
    )


def _aggregate_moments(feature: AnomalyFeature) -> Column:
    value = feature.as_norm
    moments = struct(
        count(value).alias("count"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    )
    return moments.alias(f"{feature.name}_moments")


def _compute_surprisal(
    feature: AnomalyFeature, global_mean: float | None, global_variance: float | None
) -> Column:
    if global_mean is None:
        return lit(0.0)
    value = col(feature.name)
    moments = col(f"{feature.name}_moments")

    def leave_one_out_sum(moment: str, power: int, prior: float) -> Column:
        row_contribution = coalesce(F.pow(feature.as_norm, power), lit(0))
        return (
            coalesce(moments[moment] - row_contribution, lit(0)) + _PRIOR_WEIGHT * prior
        )

    weight = leave_one_out_sum("count", 0, 1)
    mean = leave_one_out_sum("sum", 1, global_mean) / weight
    if feature.is_flag:
        surprisal = -log(1 - F.abs(value - mean))
    else:
        variance = (
            leave_one_out_sum("squares", 2, global_variance + global_mean**2) / weight
            - mean * mean
        )
        squared_z_score = F.pow(value - mean, 2) / greatest(
            variance, lit(_MIN_VARIANCE)
        )
        surprisal = (
            (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_z_score / _DEGREES_OF_FREEDOM)
        )
    return coalesce(surprisal, lit(0.0))
