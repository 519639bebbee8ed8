"""A prefix tree over sorted sets, for finding those that meet a Jaccard similarity threshold with given probe sets.

Sets with a common prefix share a path, so the prefix's overlap with a probe is counted only once during traversal.
A subtree is pruned when the current overlap plus the maximum remaining overlap (limited by the probe and the
subtree's longest set) is less than its smallest set requires. Probes are processed in batches, as columns of one
membership matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from cartwarden.llm import arrays

# Memory budget in bytes for the token-by-probe membership matrix.
_TABLE_BYTES = 32 * 2**20


@dataclass(slots=True)
class _Node:
    """A compressed trie node: an edge label of one or more tokens, and its subtree."""

    label: np.ndarray
    longest_rest: int
    smallest_size: int
    ending_here: np.ndarray
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """A trie of one or more sets, each given as an array of tokens in ascending order.

    A set's size may exceed its array length: tokens unique to that set can be omitted and only counted in its size.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: Sequence[int], threshold: Fraction
    ):
        self._sizes = np.asarray(sizes, np.int64)
        # Jaccard >= t if and only if the overlap is at least t / (1 + t) times the sum of the two sizes.
        self._share = threshold / (1 + threshold)
        tokens = np.sort(np.concatenate(sets))
        self._vocabulary = tokens[arrays.differs_from_previous(tokens)]
        self._root = self._grow(
            [np.searchsorted(self._vocabulary, token_set) for token_set in sets]
        )

    def similar(self, probes: Sequence[np.ndarray], sizes: Sequence[int]) -> np.ndarray:
        """Return a boolean matrix (probes by stored sets) indicating which pairs meet the threshold."""
        matches = np.zeros((len(probes), len(self._sizes)), bool)
        batch_size = max(1, _TABLE_BYTES // max(len(self._vocabulary), 1))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            self._descend(
                [self._ranks(probe) for probe in probes[batch]],
                np.asarray(sizes[batch]),
                matches[batch],
            )
        return matches

    def _ranks(self, probe: np.ndarray) -> np.ndarray:
        ranks = np.searchsorted(self._vocabulary, probe)
        return ranks[ranks < np.searchsorted(self._vocabulary, probe, "right")]

    def _grow(self, sets: list[np.ndarray]) -> _Node:
        order = np.array(
            sorted(
                range(len(sets)), key=lambda index: sets[index].astype(">u4").tobytes()
            )
        )
        lengths = np.array([len(sets[index]) for index in order])
        lcp = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in zip(order, order[1:])],
            np.int64,
        )

        roots: list[_Node] = []
        stack = [(roots, 0, len(order), 0)]
        while stack:
            siblings, low, high, depth = stack.pop()
            split_depth = int(lcp[low : high - 1].min(initial=lengths[low]))
            child_start = low + int(np.count_nonzero(lengths[low:high] == split_depth))
            max_length = int(lengths[low:high].max())
            min_size = int(self._sizes[order[low:high]].min())
            node = _Node(
                sets[order[low]][depth:split_depth],
                max_length - depth,
                min_size,
                order[low:child_start],
            )
            siblings.append(node)
            if child_start < high:
                splits = [
                    child_start,
                    *(
                        child_start
                        + 1
                        + np.flatnonzero(lcp[child_start : high - 1] == split_depth)
                    ).tolist(),
                    high,
                ]
                stack += (
                    (node.children, start, end, split_depth)
                    for start, end in zip(splits, splits[1:])
                )
        return roots[0]

    def _descend(
        self, probes: list[np.ndarray], sizes: np.ndarray, matches: np.ndarray
    ) -> None:
        offsets = arrays.lengths_to_offsets([len(probe) for probe in probes])
        ranks = np.concatenate(probes)
        probe_idx = arrays.offsets_to_row_indices(offsets)
        vocab_size = len(self._vocabulary)
        has_token = np.zeros((vocab_size, len(probes)), bool)
        has_token[ranks, probe_idx] = True
        flat_keys = probe_idx * vocab_size + ranks

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.label):
                probe_remaining = offsets[active + 1] - np.searchsorted(
                    flat_keys, active * vocab_size + node.label[0]
                )
                max_overlap = overlap + np.minimum(probe_remaining, node.longest_rest)
                can_match = self._is_enough(
                    max_overlap, sizes[active] + node.smallest_size
                )
                if not can_match.any():
                    continue
                active = active[can_match]
                overlap = (
                    overlap[can_match]
                    + has_token[node.label].sum(axis=0, dtype=np.int32)[active]
                )
            for set_idx in node.ending_here:
                matches[active, set_idx] = self._is_enough(
                    overlap, sizes[active] + self._sizes[set_idx]
                )
            stack += ((child, active, overlap) for child in node.children)

    def _is_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return overlap * self._share.denominator >= size_sum * self._share.numerator


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
