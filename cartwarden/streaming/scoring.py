"""Score the order stream with a trained model, alongside the rule-based verdict."""

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.learning.features import with_order_features
from cartwarden.learning.scorecard import Scorecard
from cartwarden.operators.joins import prefilter_by_keys
from cartwarden.plans.messages import score
from cartwarden.schemas import PRODUCTS, USERS
from cartwarden.session import cached
from cartwarden.sources.shop import TableSource
from cartwarden.sources.tables import AppendTable
from cartwarden.streaming.job import StreamJob


class ModelScorer(StreamJob):
    """Append a score for every valid message. The model is loaded once; master data is reread per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_root: str,
        masters: TableSource,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, root, policy)
        self.model = Scorecard.load(spark, model_root)
        self.masters = masters
        self.scores = AppendTable(
            spark,
            f"{root}/scores",
            "arrival_seq bigint, order_id string, status string, fraud_score double",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return score(messages, self.policy).drop(
            "received_at", "amount_text", "reasons"
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        with cached(batch) as batch_size:
            users, products = (
                prefilter_by_keys(self.masters.read(spec), spec.key, batch, batch_size)
                for spec in (USERS, PRODUCTS)
            )
            features = with_order_features(batch, users, products, self.policy)
            self.scores.append(
                features.withColumn("fraud_score", self.model.score()), commit_id
            )

    def result(self) -> DataFrame:
        return self.scores.read()
