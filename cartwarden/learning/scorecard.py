"""An interpretable fraud score: logistic regression on binary signals, stored as one weight per signal."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, create_map, exp, explode, expr, lit

from cartwarden.files import overwrite_table
from cartwarden.functions.numbers import total
from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.learning.features import FLAG_FEATURES
from cartwarden.learning.layout import repartition_deterministically
from cartwarden.learning.limits import compute_quantiles, roundest_between
from cartwarden.workspace import Scratch

_TABLE = "scorecard"
_INTERCEPT_CONDITION = "true"
# Floating-point sums across partitions vary slightly between runs. Rounding keeps the weights reproducible.
_WEIGHT_DECIMALS = 4


def select_signals(
    examples: DataFrame,
    numeric_features: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
    num_buckets: int = 8,
) -> list[str]:
    """Return the SQL predicates to fit weights for: flags, the current rules, and thresholds on `numeric_features`.

    Thresholds split the confirmed frauds into `num_buckets` roughly equal buckets, so they are densest where fraud is most
    common. They are derived only from `examples`. Predicates on the same feature overlap, so their weights are cumulative.
    """
    is_night = f"order_hour < {policy.night_end}"
    signals = [
        *FLAG_FEATURES,
        is_night,
        f"quantity > {policy.quantity_limit} AND {is_night}",
        f"amount > {policy.amount_limit} AND {is_night}",
        f"has_voucher AND amount < {policy.voucher_limit}",
    ]
    for name, values in compute_quantiles(
        examples.filter("confirmed"), numeric_features, num_buckets
    ).items():
        signals += (
            f"{name} < {roundest_between(value - abs(value) // 10 - 1, value)}"
            for value in values[1:-1]
        )
    return list(dict.fromkeys(signals))


@dataclass(frozen=True)
class Scorecard:
    """A linear model in which the log-odds of fraud are the sum of the weights of all true signals."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, signals: Sequence[str], penalty: float = 2.0
    ) -> "Scorecard":
        """Fit on examples with a `confirmed` label. The L2 `penalty` shrinks the weights of rare signals toward zero."""
        # Aggregate identical signal patterns into weighted rows so that iteration cost barely grows with data size.
        pattern = array(*(expr(f"IF({signal}, 1Y, 0Y)") for signal in signals)).alias(
            "signals"
        )
        with Scratch(examples.sparkSession) as scratch:
            patterns = scratch.keep(examples.groupBy(pattern, "confirmed").count())
            counts = patterns.agg(
                count("*"), total("count"), total("count", where=col("confirmed"))
            )
            pattern_count, example_count, fraud_count = counts.first()
            if fraud_count in (0, example_count):
                return cls(
                    {
                        _INTERCEPT_CONDITION: math.log(
                            (fraud_count + 1) / (example_count - fraud_count + 1)
                        )
                    }
                )
            training = repartition_deterministically(
                patterns, ["signals", "confirmed"], pattern_count
            ).withColumns(
                {
                    "features": array_to_vector(col("signals")),
                    "label": col("confirmed").cast("double"),
                }
            )
            model = LogisticRegression(
                weightCol="count",
                regParam=penalty / example_count,
                standardization=False,
            ).fit(training)
        weights = zip(
            (_INTERCEPT_CONDITION, *signals), (model.intercept, *model.coefficients)
        )
        return cls(
            {
                signal: round(float(weight), _WEIGHT_DECIMALS)
                for signal, weight in weights
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Scorecard":
        return cls(
            dict(
                spark.read.schema("signal string, weight double")
                .parquet(f"{root}/{_TABLE}")
                .collect()
            )
        )

    def save(self, spark: SparkSession, root: str) -> DataFrame:
        """Write and return the (signal, weight) table."""
        weights = create_map(
            *(lit(item) for entry in self.weights.items() for item in entry)
        )
        weights_df = spark.range(1, numPartitions=1).select(
            explode(weights).alias("signal", "weight")
        )
        return overwrite_table(weights_df, root, _TABLE)

    def score(self) -> Column:
        """Return the fraud probability. Null signals are treated as false, so the score is never null."""
        log_odds = " + ".join(
            f"IF({signal}, {weight!r}D, 0D)"
            for signal, weight in sorted(self.weights.items())
        )
        return 1 / (1 + exp(-expr(log_odds)))
