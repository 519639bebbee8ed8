"""Suggest new fraud rules, learned from reviewed orders that the current rules don't flag.

Uses sequential covering: grow a rule by adding the condition with the highest FOIL gain (Quinlan, 1990), prune
it, remove the orders it covers, and learn the next rule from the rest. Selecting a condition takes one pass that
counts labels per feature and threshold. Low-cardinality numeric features can be split between any two values,
the others at a thousand quantiles. Boolean and categorical features are tested for each of their values.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.functions.text import null_as_false, to_sql_literal
from cartwarden.learning.features import (
    FLAG_FEATURES,
    HISTORY_FEATURES,
    NUMERIC_ORDER_FEATURES,
    with_history_features,
    with_order_features,
)
from cartwarden.learning.limits import find_candidate_thresholds, floor_feature
from cartwarden.reports.reviews import join_labels
from cartwarden.workspace import Scratch, materialize

NUMERIC_FEATURES = NUMERIC_ORDER_FEATURES + HISTORY_FEATURES
CATEGORICAL_FEATURES = ("category", "country")

# How far a condition's fraud count must exceed the base-rate expectation, as a count and in standard errors.
_MIN_EXCESS_FRAUDS = 2
_MIN_STANDARD_ERRORS = 3


class Condition(NamedTuple):
    """A predicate on one feature, with the number of frauds and orders it matches among the current examples."""

    test: str
    operand: str
    frauds: int
    orders: int

    @property
    def sql(self) -> str:
        return f"{self.test} {self.operand}".rstrip()


def suggest_rules(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    max_rules: int = 5,
    max_conditions: int = 3,
    break_even_precision: float = 0.3,
    held_out_percent: int = 30,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return ranked rules as SQL predicates on the features, with metrics incremental to the higher-ranked rules.

    Blocking orders is profitable if their fraud rate exceeds `break_even_precision`. Some orders are held
    out from training and used to compute the `held_out_` columns. Lift is a rule's held-out precision divided
    by the fraud rate of all held-out orders that the current rules don't flag.
    """
    held_out = pmod(xxhash64("order_id"), lit(100)) < held_out_percent
    columns = (
        *FLAG_FEATURES,
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        "confirmed",
        held_out.alias("held_out"),
    )
    with Scratch(orders.sparkSession) as scratch:
        reviewed = join_labels(
            with_history_features(orders.drop("status"), scratch, policy), reviews
        )
        features = with_order_features(
            reviewed.filter(~policy.any_rule()), users, products, policy
        )
        examples = materialize(features.select(*columns), "missed-orders")

        training = examples.filter(~col("held_out"))
        thresholds = find_candidate_thresholds(training, NUMERIC_FEATURES)
        rules = []
        uncovered = scratch.keep(_bucketize_features(training, thresholds))
        while len(rules) < max_rules and (
            rule := _learn_rule(
                uncovered, thresholds, max_conditions, break_even_precision
            )
        ):
            rules.append(rule)
            uncovered = uncovered.filter(~null_as_false(expr(rule)))
    return _evaluate_rules(examples, rules)


def _bucketize_features(
    examples: DataFrame, thresholds: Mapping[str, list[int]]
) -> DataFrame:
    """Add a `values` array with each feature's bucket index (`step`) if numeric, or else its string value (`text`)."""
    splittable_features = [name for name in NUMERIC_FEATURES if thresholds[name]]
    bucketized = examples.withColumns(
        {f"{name}_whole": floor_feature(name) for name in splittable_features}
    )
    for name in splittable_features:
        splits = [-math.inf, *thresholds[name], math.inf]
        bucketized = Bucketizer(
            splits=splits, inputCol=f"{name}_whole", outputCol=f"{name}_step"
        ).transform(bucketized)

    def build_feature_struct(name: str, bucket: Column, text: Column) -> Column:
        return struct(
            lit(name).alias("feature"),
            bucket.cast("int").alias("step"),
            text.cast("string").alias("text"),
        )

    numeric_values = (
        build_feature_struct(name, col(f"{name}_step"), lit(None))
        for name in splittable_features
    )
    categorical_values = (
        build_feature_struct(name, lit(None), col(name))
        for name in FLAG_FEATURES + CATEGORICAL_FEATURES
    )
    return bucketized.select(
        *examples.columns, array(*numeric_values, *categorical_values).alias("values")
    )


def _learn_rule(
    examples: DataFrame,
    thresholds: Mapping[str, list[int]],
    max_conditions: int,
    break_even_precision: float,
) -> str:
    """Grow a rule and prune it to the prefix with the highest payoff. Return an empty string if no payoff is positive."""
    conditions: list[Condition] = []
    fraud_count, order_count = examples.agg(count_if("confirmed"), count("*")).first()
    while len(conditions) < max_conditions and (
        best := _find_best_condition(examples, thresholds, fraud_count, order_count)
    ):
        conditions.append(best)
        examples = examples.filter(best.sql)
        fraud_count = best.frauds
        order_count = best.orders
    payoffs = [
        0.0,
        *(
            condition.frauds - break_even_precision * condition.orders
            for condition in conditions
        ),
    ]
    # A later, tighter threshold replaces an earlier one with the same feature and operator.
    pruned = {
        condition.test: condition.sql
        for condition in conditions[: payoffs.index(max(payoffs))]
    }
    return " AND ".join(pruned.values())


def _find_best_condition(
    examples: DataFrame,
    thresholds: Mapping[str, list[int]],
    fraud_count: int,
    order_count: int,
) -> Condition | None:
    """Return the statistically significant condition with the highest FOIL gain, if any. Nulls match no condition."""
    if not 0 < fraud_count < order_count:
        return None
    counts = (
        examples.select("confirmed", inline("values"))
        .dropna(how="all", subset=["step", "text"])
        .groupBy("feature", "text", "step")
        .agg(count_if("confirmed").alias("frauds"), count("*").alias("orders"))
    )

    def aggregate_split_side(operator: str, frame_start: int, frame_end: int) -> Column:
        window = (
            Window.partitionBy("feature", "text")
            .orderBy("step")
            .rowsBetween(frame_start, frame_end)
        )
        sums = (F.sum(name).over(window).alias(name) for name in ("frauds", "orders"))
        return struct(lit(operator).alias("operator"), *sums)

    # A categorical value is the only row in its window partition: the ">=" side is that value and the "<" side is empty.
    sides = array(
        aggregate_split_side(">=", 0, Window.unboundedFollowing),
        aggregate_split_side("<", Window.unboundedPreceding, -1),
    )
    conditions = counts.withColumn("sides", sides).select(
        "feature", "text", "step", inline("sides")
    )
    conditions = conditions.filter(~col("step").eqNullSafe(0))

    base_rate = fraud_count / order_count
    matched_frauds = col("frauds")
    matched_orders = col("orders")
    excess = matched_frauds - base_rate * matched_orders
    standard_error = sqrt(
        matched_orders
        * base_rate
        * (1 - base_rate)
        * (1 - matched_orders / order_count)
    )
    significant = conditions.filter(
        (excess >= _MIN_EXCESS_FRAUDS)
        & (excess > _MIN_STANDARD_ERRORS * standard_error)
    )
    best = significant.orderBy(
        (matched_frauds * log(matched_frauds / matched_orders / base_rate)).desc(),
        "feature",
        "text",
        "step",
    ).first()
    if best is None:
        return None
    if best.feature in FLAG_FEATURES:
        test = best.feature if best.text == "true" else f"NOT {best.feature}"
        operand = ""
    elif best.feature in CATEGORICAL_FEATURES:
        test = f"{best.feature} ="
        operand = to_sql_literal(best.text)
    else:
        test = f"{best.feature} {best.operator}"
        operand = str(thresholds[best.feature][best.step - 1])
    return Condition(test, operand, best.frauds, best.orders)


def _evaluate_rules(examples: DataFrame, rules: list[str]) -> DataFrame:
    """Compute training and held-out metrics per rule, attributing each order to the first rule it matches."""
    matching_ranks = (when(expr(rule), rank) for rank, rule in enumerate(rules, 1))
    first_rule = coalesce(*matching_ranks, lit(None).cast("int"))
    confirmed = col("confirmed")
    held_out = col("held_out")
    base_rate = examples.filter(held_out).agg(avg(confirmed.cast("int"))).scalar()
    return (
        examples.withColumn("rule_rank", first_rule)
        .filter(col("rule_rank").isNotNull())
        .groupBy(
            "rule_rank",
            get(lit(rules).cast("array<string>"), col("rule_rank") - 1).alias("rule"),
        )
        .agg(
            count_if(~held_out).alias("training_orders"),
            count_if(~held_out & confirmed).alias("training_frauds"),
            count_if(held_out).alias("held_out_orders"),
            count_if(held_out & confirmed).alias("held_out_frauds"),
            total("amount", where=held_out & ~confirmed).alias(
                "held_out_blocked_legit_amount"
            ),
        )
        .withColumn(
            "held_out_precision", try_divide("held_out_frauds", "held_out_orders")
        )
        .withColumn("held_out_lift", try_divide("held_out_precision", base_rate))
        .orderBy("rule_rank")
    )
