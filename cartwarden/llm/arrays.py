"""Array helpers for executor-side code. Ragged data is stored as one flat array plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the input text. This size keeps them in the CPU cache.
SLICE_BYTES = 256 * 1024

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
# Polynomial hashes modulo 2^64 collide on certain structured strings of about a thousand symbols or more.
_MAX_POLYNOMIAL_LENGTH = 256


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most `max_bytes` of text. An oversized row gets its own slice, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying `iter_text_slices` to `column`."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], max_bytes):
            yield batch[row_slice]


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their row offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the whitespace-delimited words in all texts."""
    is_word_byte = ~is_whitespace(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & is_word_byte),
        np.flatnonzero(is_boundary[1:] & is_word_byte) + 1,
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert n row lengths to n + 1 row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values in place, making their sort order pseudorandom."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= np.uint64(_BASE)
    return values


class SpanHasher:
    """Computes 64-bit rolling hashes of spans in constant time each. Equal spans have equal hashes across sequences."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        terms = np.full(len(symbols), _BASE, np.uint64).cumprod()
        terms *= symbols + np.uint64(1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
        self._rewind = np.full(len(symbols), _INVERSE_BASE, np.uint64).cumprod()

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given non-empty spans. Long spans fall back to xxHash, which takes linear time."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._rewind[starts]
        for idx in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH):
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self._symbols[starts[idx] : ends[idx]].tobytes()
            )
        return mix_bits(hashes)

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length` symbols, indexed by start position."""
        sums = self._sums[length:] - self._sums[:-length]
        sums *= self._rewind[: len(sums)]
        return mix_bits(sums)
