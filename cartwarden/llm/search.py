"""Exact top-k search by inner product, pruned with segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into aligned segments of length n, with means m and standard deviations s. Their squared
distance is then at least the sum of n * ((m - m')^2 + (s - s')^2), and finer segments give a tighter bound. Since
2 q.c = |q|^2 + |c|^2 - distance^2, a lower bound on the distance gives an upper bound on the score. Pairs whose
upper bound is below the query's current k-th best score are pruned, from coarse to fine segments, and only the
remaining pairs are scored exactly.

Queries and candidates are both hash-partitioned into blocks, so neither side has to fit in memory or be broadcast.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnan,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from cartwarden.llm import arrays
from cartwarden.operators.firsts import top_n_per_key

# Maximum number of elements in an intermediate array (8 MB).
_MAX_MATRIX_CELLS = 2**20
# Floating-point bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_ROUNDING_MARGIN = 1e-9


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == float("inf"))
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    segment_lengths: Sequence[int] = (16, 4, 2),
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` candidates, or all if there are fewer.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties are broken by ascending
    vec_id. With `exclude_self`, the candidate with the query's own id is excluded. Rows with a null id, vector or
    component are skipped, duplicate rows count once, and shorter vectors are zero-padded. Scores are exact as long
    as they fit in 64 bits. If either input is empty, the result is empty. A task holds one block per side, of
    roughly `query_block` and `candidate_block` rows respectively.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    block_counts = {
        "query_block": max(1, -(-queries.count() // query_block)),
        "candidate_block": max(1, -(-candidates.count() // candidate_block)),
    }

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        block_id = pmod(xxhash64("vec_id"), lit(block_counts[block_col])).cast("int")
        other_block_ids = explode(
            sequence(lit(0), lit(block_counts[other_block_col] - 1))
        )
        return (
            df.withColumn(block_col, block_id)
            .withColumn(other_block_col, other_block_ids)
            .groupBy(*block_counts)
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_blocks(
            query_rows, candidate_rows, k, exclude_self, segment_lengths
        )

    query_col, candidate_col = block_counts
    block_pairs = group_by_block_pair(queries, query_col, candidate_col).cogroup(
        group_by_block_pair(candidates, candidate_col, query_col)
    )
    local_top_k = block_pairs.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_n_per_key(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k, place="rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def summarize_segments(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so summary distance is a lower bound on vector distance."""
    padded = np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % length)]
    )
    segments = padded.reshape(len(padded), padded.shape[1] // length, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return df.filter(is_valid).select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )


class _Block(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(
        cls, rows: pa.Table, dimension: int, segment_lengths: Sequence[int]
    ) -> "_Block":
        ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        lists = rows["vector"].combine_chunks().take(first_indices)
        vectors = np.zeros((len(ids), dimension), np.int64)
        vectors[np.arange(dimension) < lists.value_lengths().to_numpy()[:, None]] = (
            lists.flatten().to_numpy()
        )
        summaries = [summarize_segments(vectors, length) for length in segment_lengths]
        return cls(
            ids, vectors, np.square(vectors, dtype=np.float64).sum(axis=1), summaries
        )


def _search_blocks(
    query_rows: pa.Table,
    candidate_rows: pa.Table,
    k: int,
    exclude_self: bool,
    segment_lengths: Sequence[int],
) -> pa.Table:
    lengths = (
        rows["vector"].combine_chunks().value_lengths().to_numpy()
        for rows in (query_rows, candidate_rows)
    )
    dimension = max(int(vector_lengths.max(initial=1)) for vector_lengths in lengths)
    queries, candidates = (
        _Block.of(rows, dimension, segment_lengths)
        for rows in (query_rows, candidate_rows)
    )

    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids) and len(queries.ids):
        # Batches start small and double in size, so few pairs are scored before a pruning threshold is available.
        stop = min(
            len(candidates.ids),
            start + max(1, min(start + k, _MAX_MATRIX_CELLS // len(queries.ids))),
        )
        query_idx, candidate_idx = _prune_candidate_pairs(
            queries, candidates, np.arange(start, stop), thresholds, exclude_self
        )
        scored = np.stack(
            [
                query_idx,
                candidates.ids[candidate_idx],
                _compute_exact_scores(queries, candidates, query_idx, candidate_idx),
            ]
        )
        top_k = np.hstack([top_k, scored[:, scored[2] >= thresholds[query_idx]]])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = (
            np.arange(top_k.shape[1])
            - arrays.lengths_to_offsets(np.bincount(top_k[0]))[top_k[0]]
        )
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k, start = top_k[:, rank < k], stop
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _prune_candidate_pairs(
    queries: _Block,
    candidates: _Block,
    candidate_idx: np.ndarray,
    thresholds: np.ndarray,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that pass the bound at every resolution. Each pass skips rows with no active pairs."""
    query_idx = np.arange(len(queries.ids))
    active = (queries.ids[:, None] != candidates.ids[candidate_idx]) | (
        not exclude_self
    )
    for query_summaries, candidate_summaries in zip(
        queries.summaries, candidates.summaries
    ):
        row_mask = active.any(axis=1)
        col_mask = active.any(axis=0)
        query_idx = query_idx[row_mask]
        candidate_idx = candidate_idx[col_mask]
        active = active[row_mask][:, col_mask]
        # A summary has the same norm as its vector.
        norms = (
            queries.squared_norms[query_idx, None]
            + candidates.squared_norms[candidate_idx]
        )
        min_squared_distance = (
            norms
            - 2 * query_summaries[query_idx] @ candidate_summaries[candidate_idx].T
        )
        active &= (
            min_squared_distance
            <= norms * (1 + _ROUNDING_MARGIN) - 2 * thresholds[query_idx, None]
        )
    row, column = np.nonzero(active)
    return query_idx[row], candidate_idx[column]


def _compute_exact_scores(
    queries: _Block,
    candidates: _Block,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query_idx), np.int64)
    batch_size = max(1, _MAX_MATRIX_CELLS // queries.vectors.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.vectors[query_idx[batch]],
            candidates.vectors[candidate_idx[batch]],
        )
    return scores
