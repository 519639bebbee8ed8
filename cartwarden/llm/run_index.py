"""A run-length index over a block of short strings (Gagie, Navarro and Prezza, 2020; Boucher et al., 2021).

The Burrows-Wheeler transform (BWT) of repetitive text consists of a few long runs. For each run, the index stores
only its start row, its LF-mapping target, and a suffix array sample from the end of a run. The full suffix array is
discarded after construction.
"""

import numpy as np

from cartwarden.llm import arrays

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS - 256


class RunLengthIndex:
    """Index of the strings `data[offsets[i]:offsets[i + 1]]`. Positions include one terminator after each string."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.bounds = offsets + np.arange(len(offsets))
        self._terminators = self.bounds[1:] - 1
        size = int(self.bounds[-1])
        if size > MAX_SYMBOLS:
            raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols, not {size}")
        # Pad with eight bytes so the text can be compared one machine word at a time.
        self._text = np.append(np.insert(data, offsets[1:], 0), np.zeros(8, np.uint8))
        symbols = self._text[:size].astype(np.int16)
        symbols[self._terminators] = -1

        suffix_array = _build_suffix_array(symbols, self._terminators)
        bwt = symbols[suffix_array - 1]
        self.run_starts = np.flatnonzero(arrays.differs_from_previous(bwt))
        run_ends = np.append(self.run_starts[1:], size)

        # The LF mapping (one step back in the text) keeps each run contiguous and orders the runs by symbol.
        run_order = np.argsort(bwt[self.run_starts], kind="stable")
        self._run_targets = np.empty_like(self.run_starts)
        self._run_targets[run_order] = arrays.lengths_to_offsets(
            (run_ends - self.run_starts)[run_order]
        )[:-1]
        # A run's first row therefore maps right after another run's last row, whose text position is the sample.
        self._samples = np.empty_like(self.run_starts)
        self._samples[run_order] = np.roll(suffix_array[run_ends - 1][run_order] - 1, 1)
        self._samples[self._run_targets == len(self._terminators)] = size - 1

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each suffix's lexicographic predecessor and their match length, up to `max_length`.

        All strings are traversed backwards through the index at once. Within a run, the previous row has the same
        BWT symbol, so the match length increases by one. At the start of a run, the match restarts from a sample.
        """
        size = int(self.bounds[-1])
        predecessors = np.empty(size, np.int64)
        is_restart = np.ones(size, bool)
        predecessors[self._terminators] = np.roll(self._terminators, 1)

        lengths = np.diff(self.bounds) - 1
        rows = np.argsort(-lengths, kind="stable")
        positions = self._terminators[rows]
        predecessor = predecessors[positions]
        for active_count in np.searchsorted(-lengths[rows], -np.arange(lengths.max())):
            rows = rows[:active_count]
            positions = positions[:active_count] - 1
            runs = np.searchsorted(self.run_starts, rows, "right") - 1
            offset_in_run = rows - self.run_starts[runs]
            predecessor = np.where(
                offset_in_run, predecessor[:active_count] - 1, self._samples[runs]
            )
            predecessors[positions], is_restart[positions] = (
                predecessor,
                offset_in_run == 0,
            )
            rows = self._run_targets[runs] + offset_in_run

        restarts = np.flatnonzero(is_restart)
        match_ends = restarts + self._common_prefix(
            restarts, predecessors[restarts], max_length
        )
        return predecessors, np.minimum(
            np.repeat(match_ends, np.diff(restarts, prepend=-1)) - np.arange(size),
            max_length,
        )

    def later_occurrences(self, length: int) -> np.ndarray:
        """Return the sorted start positions of `length`-byte substrings that also occur at an earlier position."""
        predecessors, match_lengths = self.matching_statistics(length)
        matches = np.flatnonzero(match_lengths == length)
        # Occurrences of a substring form a chain of predecessors. Pointer jumping finds the root of each chain.
        roots = np.arange(len(predecessors))
        roots[matches] = predecessors[matches]
        while not np.array_equal(next_roots := roots[roots[matches]], roots[matches]):
            roots[matches] = next_roots
        earliest = np.arange(len(predecessors))
        np.minimum.at(earliest, next_roots, matches)
        return np.flatnonzero(earliest[roots] < np.arange(len(predecessors)))

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        suffix_lengths = self._terminators[
            arrays.offsets_to_row_indices(self.bounds)
        ] - np.arange(self.bounds[-1])
        limit = np.minimum(
            np.minimum(suffix_lengths[left], suffix_lengths[right]), max_length
        )
        words = np.ndarray(len(self._text) - 7, "<u8", self._text, strides=1)
        prefix_lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limit)
        for offset in range(0, max_length, 8):
            diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
            prefix_lengths[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            active = active[(diff_bits == 0) & (limit[active] > offset + 8)]
        return np.minimum(prefix_lengths, limit)


def _build_suffix_array(symbols: np.ndarray, terminators: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Terminators are distinct and sort first, in input order."""
    ranks = symbols.astype(np.int64) + len(terminators)
    ranks[terminators] = np.arange(len(terminators))
    positions = np.arange(len(symbols))
    prefix_length = 1
    while True:
        keys = ranks << 2 * _POSITION_BITS | positions
        keys[:-prefix_length] |= ranks[prefix_length:] << _POSITION_BITS
        keys.sort()
        suffix_array = keys & (2**_POSITION_BITS - 1)
        is_new_rank = arrays.differs_from_previous(keys >> _POSITION_BITS)
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank) - 1
        prefix_length *= 2
