"""Convert documents to sets of hashed word n-grams (shingles)."""

import numpy as np
import pyarrow as pa

from cartwarden.llm import arrays


def build_shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `words_per_shingle`
    words produces one shingle; a null text, or one without words, produces none.
    """
    data, offsets = arrays.to_utf8_bytes(texts)
    data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    starts, ends = arrays.find_word_spans(data, offsets)
    word_hashes = arrays.SpanHasher(data).spans(starts, ends)
    word_offsets = np.searchsorted(starts, offsets)

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - words_per_shingle + 1, word_counts > 0)
    shingle_starts = arrays.expand_ranges(word_offsets[:-1], shingle_counts)
    lengths = np.repeat(np.minimum(word_counts, words_per_shingle), shingle_counts)
    shingles = (
        arrays.SpanHasher(word_hashes)
        .spans(shingle_starts, shingle_starts + lengths)
        .view(np.int64)
    )

    shingle_offsets = arrays.lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = arrays.differs_from_previous(shingles)
    is_first_occurrence[shingle_offsets[:-1][shingle_counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        arrays.lengths_to_offsets(is_first_occurrence)[shingle_offsets],
    )
