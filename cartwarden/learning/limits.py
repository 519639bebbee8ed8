"""Candidate thresholds for numeric features, derived from the training examples."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sort_array,
    when,
)

# Doubles represent every integer exactly up to this value.
_MAX_THRESHOLD = 2**53


def floor_feature(feature: str) -> Column:
    """Clamp and floor a feature. Flooring doesn't affect `<` or `>=` comparisons with an integer threshold."""
    clamped = greatest(least(col(feature), lit(_MAX_THRESHOLD)), lit(-_MAX_THRESHOLD))
    return when(col(feature).isNotNull(), floor(clamped))


def compute_quantiles(
    examples: DataFrame, features: Sequence[str], num_buckets: int
) -> dict[str, list[int]]:
    """Return each feature's distinct approximate quantiles for `num_buckets` buckets, including the min and max."""
    probabilities = lit([i / num_buckets for i in range(num_buckets + 1)])
    quantiles = examples.agg(
        *(
            percentile_approx(floor_feature(name), probabilities).alias(name)
            for name in features
        )
    ).first()
    return {name: sorted(set(quantiles[name] or ())) for name in features}


def find_candidate_thresholds(
    examples: DataFrame, features: Sequence[str], max_buckets: int = 1000
) -> dict[str, list[int]]:
    """Return thresholds between each feature's adjacent values, or between quantiles above about `max_buckets` values."""
    cardinalities = examples.agg(
        *(approx_count_distinct(floor_feature(name)).alias(name) for name in features)
    ).first()
    values = compute_quantiles(examples, features, max_buckets)
    if low_cardinality := [
        name for name in features if cardinalities[name] <= max_buckets
    ]:
        values |= (
            examples.agg(
                *(
                    sort_array(collect_set(floor_feature(name))).alias(name)
                    for name in low_cardinality
                )
            )
            .first()
            .asDict()
        )
    return {
        name: [roundest_between(low, high) for low, high in pairwise(values[name])]
        for name in features
    }


def roundest_between(low: int, high: int) -> int:
    """Return the integer in (`low`, `high`] with the most trailing zeros."""
    return next(
        high // 10**zeros * 10**zeros
        for zeros in range(18, -1, -1)
        if high // 10**zeros * 10**zeros > low
    )
