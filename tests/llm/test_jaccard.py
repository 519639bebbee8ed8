import random
import re
from fractions import Fraction

import numpy as np
import pytest

from cartwarden.llm import jaccard
from cartwarden.llm.set_trie import SetTrie
from tests.llm.support import make_documents_df, generate_text
from tests.support import settings, tuples


def brute_force(
    texts: dict[int, str | None], similarity: jaccard.Similarity
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        n = similarity.words_per_shingle
        return {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }

    def are_similar(left: set, right: set) -> bool:
        return len(left & right) >= similarity.threshold * len(left | right) > 0

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    neighbours = {
        a: [b for b in shingles if a != b and are_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for _ in shingles:
        cluster_ids = {
            a: min([cluster_ids[a], *(cluster_ids[b] for b in neighbours[a])])
            for a in shingles
        }
    return sorted(
        (a, len(shingles[a]), cluster_ids[a], len(neighbours[a])) for a in shingles
    )


def generate_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate texts by successive small edits, forming cliques, chains and near misses, with a shared passage."""
    rng, texts = random.Random(seed), []
    for group_id in range(8):
        variants = [
            (
                generate_text((seed, group_id), rng.choice([6, 30, 90, 150]))
                + " "
                + generate_text(0, 25 * (group_id % 3))
            ).split()
        ]
        for _ in range(rng.choice([1, 12, 60])):
            words = rng.choice([variants[0], variants[-1], rng.choice(variants)]).copy()
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(2)] = [f"e{rng.randrange(3)}"]
            variants.append(words)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-500, 5000), len(texts)), texts))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_trie_similarity_search_matches_brute_force(threshold):
    rng = random.Random(1)
    sets = [sorted(rng.sample(range(12), rng.randrange(1, 13))) for _ in range(300)]
    sizes = [len(token_set) + rng.choice([0, 0, 1]) for token_set in sets]
    tokens = [np.array(token_set) for token_set in sets]
    actual = SetTrie(tokens[:200], sizes[:200], threshold).similar(tokens, sizes)
    overlaps = np.array([[len({*a} & {*b}) for b in sets[:200]] for a in sets])
    unions = np.add.outer(sizes, sizes[:200]) - overlaps
    assert (
        actual == (overlaps * threshold.denominator >= unions * threshold.numerator)
    ).all()


@pytest.mark.parametrize(
    ("similarity", "count_links"),
    [
        (jaccard.Similarity(tile_sets=4), False),
        (jaccard.Similarity(tile_shingles=700), True),
        (jaccard.Similarity(3, Fraction(9, 10), tile_sets=1), False),
    ],
)
def test_clusters_match_brute_force_with_small_tiles(spark, similarity, count_links):
    texts = generate_near_duplicate_texts(similarity.tile_sets)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = tuples(
            jaccard.cluster_near_duplicates(
                make_documents_df(spark, texts.items()), similarity, count_links
            )
        )
    assert actual == [row[: 3 + count_links] for row in brute_force(texts, similarity)]


def test_handles_threshold_boundary_short_and_long_texts_nulls_and_duplicates(spark):
    words = generate_text("limit", 14).split()
    long_text = generate_text("long", 80_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "One two",
        "oNE\ttwo ",
        "one two three",
        "É x",
        "é x",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
        long_text,
        long_text[:-9000],
        long_text[:300_000],
    ]
    texts_by_id = dict(enumerate(texts))
    docs_df = make_documents_df(
        spark, [*texts_by_id.items(), (11, texts[11]), (6, texts[6]), (None, texts[6])]
    )
    actual = tuples(jaccard.cluster_near_duplicates(docs_df, count_links=True))
    assert actual == brute_force(texts_by_id, jaccard.Similarity())
    assert actual[11:14] == [(11, 10, 11, 1), (12, 8, 11, 1), (13, 7, 13, 0)]


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (3, text + " more"),
        (1, None),
        (2, None),
        (7, generate_text(2, 200)),
        (None, text),
        (None, "x"),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        make_documents_df(
            spark, [(5, text), *expected_rows, (9, text), expected_rows[3]]
        )
    )
    assert tuples(deduplicated_df) == tuples(make_documents_df(spark, expected_rows))


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
