"""Mix sources to target weights by upsampling and downsampling documents.

Tokens are summed per source, and each source is assigned a token target that determines its sampling rate. Each
document is emitted floor(rate) times, plus once more with probability equal to the rate's fractional part. Sampling
uses a hash of the document id, so it is deterministic across reruns and task retries. Sources are kept in a
DataFrame, so there is no limit on their number.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cartwarden.operators.ordered import with_row_number
from cartwarden.workspace import Scratch, materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The None key applies to a null source."""
    weight_map = create_map(
        *(lit(item) for pair in weights.items() if pair[0] is not None for item in pair)
    )
    weight = when(col("source").isNull(), weights.get(None)).otherwise(
        try_element_at(weight_map, "source")
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight.cast("double"), lit(default_weight))
    )


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed_df = sources.withColumns(
            {"is_null": isnull("source"), "name": coalesce("source", lit(""))}
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        ranked_df = with_row_number(keyed_df, [], ["is_null", "name"], "place")
        return ranked_df.select(
            *sources.columns,
            lit([float(weight) for weight in weights])[weight_index].alias("weight")
        )

    return assign_weights


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for allocating a token budget of `volume` times the corpus size across sources by weight.

    Each target is capped at `max_rate` times its source's size, and the excess is redistributed to the other
    sources by weight. Sources that are empty or have no positive weight get a target of zero.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_rate: float = 2.0
    seed: int = 0


def mix(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged the number of times computed by `plan_copies`."""
    plan_df = plan_copies(docs, config, size)
    return plan_df.select(
        "document", explode(array_repeat(lit(True), "copies"))
    ).select("document.*")


def plan_copies(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return (document, size, source_size, target, copies) for each row of `docs`, with the row in `document`.

    `docs` must have doc_id and source columns. `size` is the row's token count and defaults to the word count of
    `text`; null counts as 0. Rows with a null source are grouped as one source. Duplicate rows are counted
    separately, and rows with the same doc_id, including null, share the same random draw. Documents are never
    truncated, and empty input returns no rows.
    """
    size = coalesce(word_count("text") if size is None else size, lit(0)).cast("bigint")
    sized_df = docs.select(struct("*").alias("document"), "source", size.alias("size"))
    # Materialized targets have a known size, so Spark broadcasts them if small and otherwise splits skewed partitions.
    targets_df = compute_source_targets(sized_df, config).withColumnRenamed(
        "source", "target_source"
    )
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)),
        lit(float(config.max_rate)),
    )
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(config.seed), "document.doc_id"), 11
    ) / float(2**53)
    copies = floor(rate) + (uniform_draw < rate - floor(rate)).cast("int")
    joined_df = sized_df.join(
        targets_df, col("source").eqNullSafe(col("target_source"))
    )
    return joined_df.select(
        "document", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def compute_source_targets(sized_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Aggregate (source, size) rows into one (source, source_size, weight, target) row per source."""
    max_target = col("source_size") * float(config.max_rate)
    weight = greatest("weight", lit(0.0))
    with Scratch(sized_df.sparkSession) as scratch:
        totals_df = scratch.keep(
            sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = scratch.keep(config.weights(totals_df))
        # Redistributing the excess raises the target per unit of weight. Iterate until no more sources hit their cap.
        target_per_weight = 0.0
        while True:
            is_capped = max_target <= weight * target_per_weight
            remaining_budget = F.sum("source_size") * float(config.volume) - F.sum(
                when(is_capped, max_target).otherwise(0.0)
            )
            (next_target_per_weight,) = sources.agg(
                try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
            ).first()
            if (
                next_target_per_weight is None
                or next_target_per_weight <= target_per_weight
            ):
                return materialize(
                    sources.withColumn(
                        "target", least(max_target, weight * target_per_weight)
                    ),
                    "mix-targets",
                )
            target_per_weight = next_target_per_weight
