"""Machine learning queries: scoring, segmentation, forecasting and rule mining."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartwarden.files import overwrite_table
from cartwarden.learning.anomalies import compute_anomaly_scores
from cartwarden.learning.classifier import ScoringRun, score_later_orders
from cartwarden.learning.forecast import forecast_cases
from cartwarden.learning.rule_mining import suggest_rules
from cartwarden.learning.segments import segment_buyers, summarize_segments
from cartwarden.sources.shop import ShopData
from cartwarden.workspace import new_work_dir

FIRST_SCORED_DAY = date(2025, 2, 12)


def _run_scoring(spark: SparkSession, data_dir: str, day: date) -> ScoringRun:
    shop = ShopData(spark, data_dir)
    root = new_work_dir(spark, "classifier")
    return score_later_orders(
        shop.orders(), shop.users(), shop.products(), shop.reviews(), day, root
    )


def fraud_classifier(
    spark: SparkSession, data_dir: str, day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train a fraud classifier on reviewed orders before `day`, and score all orders from `day` onward."""
    return _run_scoring(spark, data_dir, day).scores


def classifier_quality(
    spark: SparkSession, data_dir: str, day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Compare the ranking quality of the classifier and the rules on reviewed orders from `day` onward."""
    return _run_scoring(spark, data_dir, day).quality


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's behavioural features and segment. Also write the segment sizes and means."""
    segmented_df = segment_buyers(ShopData(spark, data_dir).orders())
    overwrite_table(
        summarize_segments(segmented_df),
        new_work_dir(spark, "segmentation"),
        "segments",
    )
    return segmented_df


def fraud_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 22)
) -> DataFrame:
    """Forecast fraud cases per category for the week starting on `day`."""
    shop = ShopData(spark, data_dir)
    return forecast_cases(shop.orders(), shop.products(), day)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by how anomalous they are for their user and product."""
    shop = ShopData(spark, data_dir)
    return compute_anomaly_scores(shop.orders(), shop.users(), shop.products())


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a few candidate rules for fraud that the current rules miss, evaluated on held-out orders."""
    shop = ShopData(spark, data_dir)
    return suggest_rules(shop.orders(), shop.users(), shop.products(), shop.reviews())
