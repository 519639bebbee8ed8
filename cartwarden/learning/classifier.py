"""Training, scoring and evaluation for the fraud classifier."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, explode, lit, try_divide

from cartwarden.files import overwrite_table
from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.functions.times import start_of_day
from cartwarden.learning.features import (
    HISTORY_FEATURES,
    NUMERIC_ORDER_FEATURES,
    with_history_features,
    with_order_features,
)
from cartwarden.learning.scorecard import Scorecard, select_signals
from cartwarden.operators.ordered import with_running_total
from cartwarden.reports.reviews import join_labels, get_latest_labels
from cartwarden.session import run_concurrently
from cartwarden.workspace import Scratch, materialize


def train_live_model(
    orders: DataFrame, users: DataFrame, products: DataFrame, reviews: DataFrame
) -> Scorecard:
    """Train a scorecard for streaming. It uses no history features, so scores don't depend on earlier messages."""
    with Scratch(orders.sparkSession) as scratch:
        train_df = scratch.keep(
            with_order_features(join_labels(orders, reviews), users, products)
        )
        return Scorecard.fit(train_df, select_signals(train_df, NUMERIC_ORDER_FEATURES))


class ScoringRun(NamedTuple):
    weights: DataFrame
    scores: DataFrame
    # Evaluation metrics for the model and the rules, computed on the scored orders that have a label.
    quality: DataFrame


def score_later_orders(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    cutoff_date: date,
    root: str,
    policy: Policy = DEFAULT_POLICY,
) -> ScoringRun:
    """Train on labelled orders before `cutoff_date`, score all orders on or after it, and save the results under `root`."""
    spark = orders.sparkSession
    in_scoring_period = col("created_date") >= start_of_day(cutoff_date)
    has_label = col("confirmed").isNotNull()
    with Scratch(spark) as scratch:
        history_df = with_history_features(orders.drop("status"), scratch, policy)
        history_df = history_df.join(get_latest_labels(reviews), "order_id", "left")
        features_df = scratch.keep(
            with_order_features(
                history_df.filter(in_scoring_period | has_label),
                users,
                products,
                policy,
            )
        )
        train_df = features_df.filter(~in_scoring_period)
        signals = select_signals(
            train_df, NUMERIC_ORDER_FEATURES + HISTORY_FEATURES, policy
        )
        weights = Scorecard.fit(train_df, signals).save(spark, root)

        scored_df = features_df.filter(in_scoring_period).withColumn(
            "fraud_score", Scorecard.load(spark, root).score()
        )
        score_by_scorer = create_map(
            lit("model"), "fraud_score", lit("rules"), policy.any_rule().cast("double")
        )
        eval_df = scored_df.filter(has_label).select(
            "confirmed", explode(score_by_scorer).alias("scorer", "score")
        )
        scores, metrics = run_concurrently(
            spark,
            [
                lambda: overwrite_table(
                    scored_df.select("order_id", "fraud_score"), root, "scores"
                ),
                lambda: overwrite_table(compute_roc_auc(eval_df), root, "quality"),
            ],
        )
    return ScoringRun(weights, scores, metrics)


def compute_roc_auc(eval_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of `score` against the `confirmed` label for each `scorer`. Ties count as half."""
    counts = count_if("confirmed").alias("frauds"), count_if(~col("confirmed")).alias(
        "legit"
    )
    score_counts_df = materialize(
        eval_df.groupBy("scorer", "score").agg(*counts), "score-levels"
    )
    cumulative_df = with_running_total(
        score_counts_df, ["scorer"], ["score"], col("legit"), "legit_so_far"
    )
    mann_whitney_u = F.sum(col("frauds") * (col("legit_so_far") - col("legit") / 2))
    return cumulative_df.groupBy("scorer").agg(
        F.sum("frauds").alias("fraud_orders"),
        F.sum("legit").alias("legit_orders"),
        try_divide(
            mann_whitney_u, F.sum("frauds").cast("double") * F.sum("legit")
        ).alias("roc_area"),
    )
