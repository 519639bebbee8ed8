import math
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import xxhash64

from cartwarden.llm import fingerprints
from tests.llm.support import make_documents_df, generate_text
from tests.support import settings, tuples

TEXTS = [f"The {generate_text(n, 50 + 5 * n)}, and serial{n}." for n in range(100)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fingerprints.build_lexicon(make_documents_df(spark, enumerate(TEXTS)))


def prints_of(spark, texts, lexicon) -> list[str]:
    return [
        fingerprint
        for _, fingerprint in tuples(
            fingerprints.compute_fingerprints(
                make_documents_df(spark, enumerate(texts)), lexicon
            )
        )
    ]


def compute_similarities(spark, left_fingerprints, right_fingerprints) -> list[float]:
    pairs_df = spark.createDataFrame(
        zip(left_fingerprints, right_fingerprints), "one string, other string"
    )
    return [
        row[0]
        for row in pairs_df.select(
            fingerprints.fingerprint_similarity("one", "other")
        ).collect()
    ]


def test_lexicon_contains_exactly_the_terms_in_idf_range(spark, lexicon):
    doc_frequencies = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text.lower()))
    )
    expected_terms = [
        (term,)
        for term, count in doc_frequencies.items()
        if 0.2 <= math.log(100 / count, 100) <= 0.8
    ]
    assert tuples(lexicon.terms) == tuples(
        spark.createDataFrame(expected_terms, "word string").select(xxhash64("word"))
    )
    assert lexicon.size == len(expected_terms) < len(doc_frequencies)


def test_fingerprint_ignores_order_case_repetition_and_non_lexicon_terms(
    spark, lexicon
):
    reworded = " the ".join(reversed(TEXTS[9].upper().split() * 2)) + " mispeling"
    original, duplicate, unrelated = prints_of(
        spark, [TEXTS[9], reworded, TEXTS[10]], lexicon
    )
    assert original == duplicate != unrelated


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def replace_prefixes(fraction: float) -> list[str]:
        prefix_lengths = [int(len(text) * fraction) for text in TEXTS]
        return [
            generate_text(("new", length), 999)[:length] + text[length:]
            for text, length in zip(TEXTS, prefix_lengths)
        ]

    doc_fingerprints = prints_of(
        spark,
        [text for fraction in (0, 0.05, 0.5, 1) for text in replace_prefixes(fraction)],
        lexicon,
    )
    similarities = compute_similarities(
        spark, doc_fingerprints[:100] * 4, doc_fingerprints
    )
    identical, lightly_edited, half_replaced, unrelated = (
        mean(similarities[start : start + 100]) for start in range(0, 400, 100)
    )
    assert (
        identical == 1
        and 0.8 > lightly_edited > 0.3 > half_replaced > 0.02 > 0.005 > unrelated
    )


def test_handles_nulls_duplicates_long_texts_and_texts_without_lexicon_terms(
    spark, lexicon
):
    long_text = " ".join(["filler"] * 200_000)
    null, empty, punctuation, filler_only, with_terms = prints_of(
        spark, [None, "", "?!", long_text, f"{long_text} {TEXTS[0]}"], lexicon
    )
    assert null == empty and with_terms == prints_of(spark, TEXTS[:1], lexicon)[0]
    assert compute_similarities(
        spark,
        [null, empty, punctuation, filler_only],
        [empty, punctuation, filler_only, None],
    ) == [1, 0, 0, None]
    duplicates_df = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "b")])
    result_df = fingerprints.compute_fingerprints(duplicates_df, lexicon, keep=["term"])
    assert tuples(result_df, "doc_id", "term") == [(None, "own term"), (1, "own term")]


def test_fingerprints_match_when_lexicon_exceeds_broadcast_limit(spark, lexicon):
    oversized_lexicon = fingerprints.Lexicon(
        lexicon.terms, fingerprints.MAX_BROADCAST_TERMS + 1
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert prints_of(spark, TEXTS, oversized_lexicon) == prints_of(
            spark, TEXTS, lexicon
        )


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = make_documents_df(spark, [])
    assert fingerprints.compute_fingerprints(
        empty_df, fingerprints.build_lexicon(empty_df)
    ).isEmpty()
