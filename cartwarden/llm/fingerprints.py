"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004), using only Spark built-ins.

The lexicon contains terms with mid-range inverse document frequency (IDF): common words don't distinguish documents,
and rare ones tend to be the typos and serial numbers that vary between near-duplicates. A signature is the hash of a
document's sorted distinct lexicon terms. Changing one term changes that hash, so additional signatures use random
subsets of the lexicon, each unaffected by changes outside it. Subset sizes range from large to tiny, so the fraction
of matching signatures decreases gradually with the size of an edit, for both short and long documents.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    first,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cartwarden.workspace import materialize

# Each term is a 64-bit hash, so this limits the broadcast table to about 64 MB.
MAX_BROADCAST_TERMS = 1_000_000
_SEPARATOR = "-"


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of hashed terms (term) and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, min_idf: float = 0.2, max_idf: float = 0.8
) -> Lexicon:
    """Build a lexicon of the terms in `text` whose normalised IDF is between `min_idf` and `max_idf`.

    Normalised IDF is log(rows / rows with the term) / log(rows). A term is a lowercased run of letters, marks
    and digits.
    """
    num_docs = docs.count()
    words = docs.select(explode(_distinct_terms("text")).alias("word"))
    doc_frequencies = words.groupBy(xxhash64("word").alias("term")).count()
    in_idf_range = col("count").between(
        num_docs ** (1 - max_idf), num_docs ** (1 - min_idf)
    )
    terms = materialize(doc_frequencies.filter(in_idf_range).select("term"), "lexicon")
    return Lexicon(terms, terms.count())


def compute_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    keep: Sequence[str] = (),
    halvings: Sequence[int] = (1, 2, 3, 4, 5, 6, 7, 8, 9),
    subsets_per_size: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, fingerprint) for each document (doc_id, text), as dash-separated hex signatures.

    The first signature covers the full lexicon. Each n in `halvings` adds `subsets_per_size` signatures over random
    subsets containing 1 / 2^n of the lexicon; these are empty if the document has no term in the subset.

    Identical texts have identical fingerprints. A text with no lexicon terms falls back to a hash of the full text,
    so it only matches exact duplicates. Null text is treated as empty, and duplicate rows produce one row. Columns
    in `keep` are passed through and others are ignored. Texts are never truncated, and empty input returns no rows.
    """
    text = coalesce("text", lit(""))
    texts = docs.select(
        "doc_id",
        xxhash64(text).alias("whole"),
        text.alias("text"),
        struct(*keep).alias("kept"),
    )
    words = texts.select(
        "doc_id",
        "whole",
        "kept",
        posexplode_outer(_distinct_terms("text")).alias("place", "word"),
    )
    # Larger lexicons use a shuffle join, where Spark splits the skewed partitions of the most common terms.
    lexicon_terms = (
        broadcast(lexicon.terms)
        if lexicon.size <= MAX_BROADCAST_TERMS
        else lexicon.terms
    )
    # Each document's first row is always retained, and is the only one carrying the passthrough columns.
    is_first_row = coalesce("place", lit(0)) == 0
    # The upper 32 bits of the hash are enough to distinguish terms within one document.
    terms = sort_array(collect_set(shiftright("term", 32).cast("int")))
    doc_terms = (
        words.withColumn("kept", when(is_first_row, col("kept")))
        .join(lexicon_terms, xxhash64("word") == col("term"), "left")
        .filter(is_first_row | col("term").isNotNull())
        .groupBy("doc_id", "whole")
        .agg(terms.alias("terms"), first("kept", ignorenulls=True).alias("kept"))
    )

    def compute_signature(subset: Column) -> Column:
        return F.hash(
            F.filter(
                "terms",
                lambda term: term.bitwiseAND(subset["bits"]) == subset["values"],
            )
        )

    def to_hex(signature: Column) -> Column:
        return when(
            signature != F.hash(array()), F.hex(signature.cast("bigint") + 2**31)
        ).otherwise("")

    full_signature = F.hex(
        when(F.size("terms") > 0, xxhash64("terms")).otherwise(col("whole"))
    )
    subset_signatures = transform(
        transform(_random_subsets(halvings, subsets_per_size, seed), compute_signature),
        to_hex,
    )
    return doc_terms.select(
        "doc_id",
        concat_ws(_SEPARATOR, full_signature, subset_signatures).alias("fingerprint"),
        "kept.*",
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both: 1 for duplicates, 0 for unrelated texts."""
    signatures = split(left, _SEPARATOR), split(right, _SEPARATOR)
    match_flags = array_compact(
        zip_with(*signatures, lambda a, b: when((a != "") | (b != ""), a == b))
    )
    return try_divide(
        array_size(array_remove(match_flags, False)), array_size(match_flags)
    )


def _distinct_terms(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _random_subsets(
    halvings: Sequence[int], subsets_per_size: int, seed: int
) -> Column:
    """Define random subsets as the terms whose hash, masked by `bits`, equals `values`. Each mask bit halves a subset."""
    rng, subsets = random.Random(seed), []
    for num_bits in halvings:
        for _ in range(subsets_per_size):
            mask = sum(1 << bit for bit in rng.sample(range(31), num_bits))
            subsets.append(
                struct(
                    lit(mask).alias("bits"),
                    lit(mask & rng.getrandbits(31)).alias("values"),
                )
            )
    return array(*subsets)
