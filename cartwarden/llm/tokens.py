"""Encode batches of texts as token ids, using a tokenizer file from the `tokenizers` library."""

import json
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartwarden.llm import arrays

# Word cache memory budget and per-entry overhead. Once the cache is full, uncached words are re-encoded each time.
_CACHE_BYTES, _BYTES_PER_ENTRY = 64 * 2**20, 120
_WORDS_PER_TEXT = 128


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
_VISIBLE_MASK = _build_byte_mask(bytes(range(0x21, 0x7F)))
# Exclude the UTF-8 lead bytes C2 and E1 to E3, which can start non-ASCII whitespace.
_VISIBLE_LEAD_BYTE_MASK = _VISIBLE_MASK | _build_byte_mask(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class TextEncoder:
    """Produces the same ids as tokenizing full texts without added special tokens, but several times faster.

    A byte-level tokenizer never merges across word boundaries, so each distinct word needs to be encoded only
    once. Other tokenizer types fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._known: dict[bytes, bytes] = {}
        self._cache_room = _CACHE_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids and per-text offsets. Null texts are treated as empty."""
        if not self._by_word:
            return self._encode_whole(texts.fill_null("").to_pylist())
        data, offsets = arrays.to_utf8_bytes(texts)
        word_boundaries = _find_word_boundaries(data, offsets)
        words = _to_binary_array(data, word_boundaries).dictionary_encode()

        encoded, encoded_offsets = arrays.to_utf8_bytes(self._look_up(words.dictionary))
        word_indices = words.indices.to_numpy()
        starts = (encoded_offsets[:-1] // 4)[word_indices]
        lengths = (np.diff(encoded_offsets) // 4)[word_indices]
        ids = encoded.view(np.uint32)[arrays.expand_ranges(starts, lengths)]
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[
                np.searchsorted(word_boundaries, offsets)
            ],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(~encoded.astype(bool))
        if len(cache_misses):
            newly_encoded = self._encode_words(distinct_words.take(cache_misses))
            encoded[cache_misses] = newly_encoded.to_numpy(zero_copy_only=False)
            if (
                required_bytes := 2 * newly_encoded.nbytes
                + _BYTES_PER_ENTRY * len(cache_misses)
            ) <= self._cache_room:
                self._known.update(zip(words[cache_misses], encoded[cache_misses]))
                self._cache_room -= required_bytes
        return pa.array(encoded, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return token ids per word. Space-prefixed words are encoded together, then split, to reduce per-text overhead."""
        data, offsets = arrays.to_utf8_bytes(words)
        starts, raw = offsets[:-1], data.tobytes()
        can_concat = (data[starts] == 0x20) & _VISIBLE_LEAD_BYTE_MASK[
            data[np.minimum(starts + 1, offsets[1:] - 1)]
        ]
        can_concat[::_WORDS_PER_TEXT] = False
        ids, _ = self._encode_whole(
            [
                raw[a:b].decode()
                for a, b in pairwise([*starts[~can_concat].tolist(), len(raw)])
            ]
        )
        return _to_binary_array(
            ids,
            4
            * np.searchsorted(
                arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
            ),
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), arrays.lengths_to_offsets(list(map(len, ids)))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can be split without changing their tokenization."""
    # The previous and next byte within the same text, or 0 at a text boundary.
    prev_bytes = np.append(np.uint8(0), data)
    next_bytes = np.append(data, np.uint8(0))
    prev_bytes[offsets] = next_bytes[offsets] = 0
    follows_visible = _VISIBLE_MASK[prev_bytes[:-1]]
    precedes_visible = _VISIBLE_LEAD_BYTE_MASK[next_bytes[1:]]

    # Consecutive whitespace may form a single token, so only split on whitespace next to a visible character.
    is_newline = (data == ord("\n")) & follows_visible
    is_space = (data == ord(" ")) & (follows_visible | precedes_visible)
    is_punctuation = ((data == ord(".")) | (data == ord(","))) & _LETTER_MASK[
        prev_bytes[:-1]
    ]
    is_boundary = np.append(is_newline | is_space | is_punctuation, True)
    is_boundary[1:] |= is_newline & precedes_visible
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_supported_token(token: dict) -> bool:
        spans_words = any(delimiter in token["content"] for delimiter in " \n.,")
        return token["content"].isascii() and not (
            spans_words or token["lstrip"] or token["rstrip"]
        )

    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
            or model.get("dropout")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(is_supported_token, config.get("added_tokens") or []))
    )
