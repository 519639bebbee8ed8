import random

import numpy as np
import pytest

from cartwarden.llm import search
from tests.llm.support import with_conflicting_columns
from tests.support import tuples


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").coalesce(2)
    )


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), n)
            for n, candidate in candidates
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [1, 300, 10**8])
def test_blockwise_top_k_matches_brute_force_including_ties(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(rng.choice([0, 5, 19, 19]))])
        for n in range(200)
    ]
    rows += [(n, rows[0][1] or [1]) for n in range(200, 300)]
    top_k_df = search.top_k_by_inner_product(
        vectors(spark, rows[::7]),
        vectors(spark, rows),
        query_block=16,
        candidate_block=70,
    )
    assert tuples(top_k_df) == brute_force(rows[::7], rows, 5)


def test_top_k_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    df = vectors(
        spark,
        [
            (1, [1, 2]),
            (1, [1, 2]),
            (2, [-3, 1]),
            (3, None),
            (4, [1, None]),
            (None, [9, 9]),
        ],
    )
    assert tuples(search.top_k_by_inner_product(df, df)) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert tuples(search.top_k_by_inner_product(df, df, 1, exclude_self=False)) == [
        (1, 1, 1, 5),
        (2, 1, 2, 10),
    ]
    assert search.top_k_by_inner_product(df, vectors(spark, [])).isEmpty()
    assert search.top_k_by_inner_product(vectors(spark, []), df).isEmpty()


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.999],),
        ([],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    ]
    quantised = spark.createDataFrame(rows, "vector array<float>").select(
        search.quantise("vector")
    )
    assert [row[0] for row in quantised.collect()] == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]


def test_lower_bounds_tighten_with_finer_segments_and_never_exceed_exact_distance():
    left, right = np.random.default_rng(0).integers(-200, 200, (2, 500, 61))
    summaries = [
        (search.summarize_segments(left, n), search.summarize_segments(right, n))
        for n in (16, 4, 2)
    ]
    distances = [np.square(a - b).sum(axis=1) for a, b in [*summaries, (left, right)]]
    assert all(
        (coarse <= fine + 1e-6).all() for coarse, fine in zip(distances, distances[1:])
    )
    assert distances[2].mean() > 0.5 * distances[3].mean()
