"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document longer than the context window is first split into full-window chunks, and the remainder is never split
further. Remainders are assigned, longest first, to the sequence with the least remaining capacity that fits them.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from cartwarden.llm import arrays
from cartwarden.llm.tokens import TextEncoder

_CHUNK_SCHEMA = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_CHUNK_SCHEMA),
    }
)
_TEXT_BYTES_PER_BATCH = 2**20
# Smaller shards have too few documents for best-fit packing to be effective.
_MIN_SHARD_ROWS = 1000


@dataclass(frozen=True)
class SequenceLayout:
    """Packing settings. Each sequence holds at most `window` tokens, and `end_id` is appended to every document.

    Sequences are padded to `window` with `pad_id`, unless their length is a power of two, which already batches
    efficiently. Remainders are packed in buffers of about `pool_tokens` tokens to bound memory per task.
    """

    window: int = 1024
    end_id: int = 0
    pad_id: int = 0
    pool_tokens: int = 8_000_000

    def padding(self, length: int) -> bytes:
        return self.pad_id.to_bytes(4, "little") * (
            0 if length.bit_count() == 1 else self.window - length
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    layout: SequenceLayout = SequenceLayout(),
    shards: int | None = None,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into rows of (sequence_id, n_tokens, token_ids, pieces).

    `token_ids` is the padded sequence as little-endian unsigned 32-bit integers, and `n_tokens` is its unpadded
    length. `pieces` lists its contiguous chunks as (doc_id, start, length, doc_tokens, offset). Every input token
    belongs to exactly one chunk. A null or empty text produces only the end token, duplicate rows are packed
    separately, and a null doc_id is preserved. Other columns are ignored, and empty input returns no rows.

    Rows are distributed round-robin across `shards` partitions, which also spreads out copies of a document. The
    default is the session's shuffle partition count, reduced for small inputs. Each partition is sorted before
    packing, so task retries produce the same sequences.
    """
    docs = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _TokenizerSpec(Path(tokenizer_file).read_bytes())
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        next_id = TaskContext.get().partitionId() << 32
        for sequences in _iter_sequences(
            batches, tokenizer_broadcast.value.encoder, layout
        ):
            batch_size = max(1, _TEXT_BYTES_PER_BATCH // layout.window)
            for start in range(0, len(sequences), batch_size):
                yield _to_record_batch(
                    sequences[start : start + batch_size], next_id + start, layout
                )
            next_id += len(sequences)

    partitioned_df = docs.repartition(
        shards or _get_shard_count(docs)
    ).sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
    return partitioned_df.mapInArrow(pack_shard, from_arrow_schema(_SEQUENCE_SCHEMA))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Group the indices of `lengths`, each from 1 to `capacity`, into bins. Equal lengths keep their order."""
    bins: list[list[int]] = []
    open_bins = _BinCapacityTree(capacity)
    for item_index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        if best_fit := open_bins.take_tightest(lengths[item_index]):
            bin_index, remaining_capacity = best_fit
        else:
            bin_index = len(bins)
            remaining_capacity = capacity
            bins.append([])
        bins[bin_index].append(item_index)
        open_bins.put(bin_index, remaining_capacity - lengths[item_index])
    return bins


def _get_shard_count(docs: DataFrame) -> int:
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(docs.count() // _MIN_SHARD_ROWS, shuffle_partitions))


@dataclass
class _TokenizerSpec:
    """A serialized tokenizer. The encoder uses far more memory, so it is built lazily on the workers."""

    definition: bytes

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self.definition.decode())


class _BinCapacityTree:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum over its subtree's bins."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_index: int, remaining_capacity: int) -> None:
        self._with_room[remaining_capacity].append(bin_index)
        self._refresh(remaining_capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return (bin index, remaining capacity), or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining_capacity = node - self._leaves
        bin_index = self._with_room[remaining_capacity].pop()
        self._refresh(remaining_capacity)
        return bin_index, remaining_capacity

    def _refresh(self, remaining_capacity: int) -> None:
        node = self._leaves + remaining_capacity
        self._most_room[node] = (
            remaining_capacity if self._with_room[remaining_capacity] else 0
        )
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def _iter_sequences(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, layout: SequenceLayout
) -> Iterator[list[list[_Chunk]]]:
    buffer: list[_Chunk] = []
    for batch in arrays.split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        chunks = list(_iter_chunks(batch, encoder, layout))
        yield [[chunk] for chunk in chunks if chunk.length == layout.window]
        buffer += (chunk for chunk in chunks if chunk.length < layout.window)
        # Each chunk's metadata uses about as much memory as 60 token ids.
        if sum(chunk.length + 60 for chunk in buffer) >= layout.pool_tokens:
            yield _pack_chunks(buffer, layout.window)
            buffer = []
    yield _pack_chunks(buffer, layout.window)


def _iter_chunks(
    batch: pa.RecordBatch, encoder: TextEncoder, layout: SequenceLayout
) -> Iterator[_Chunk]:
    token_ids, offsets = encoder.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], layout.end_id).astype(
        "<u4", copy=False
    )
    offsets = (offsets + np.arange(len(offsets))).tolist()
    for doc_id, doc_start, doc_end in zip(
        batch["doc_id"].to_pylist(), offsets, offsets[1:]
    ):
        for start in range(doc_start, doc_end, layout.window):
            chunk_tokens = token_ids[start : min(start + layout.window, doc_end)]
            yield _Chunk(
                doc_id,
                start - doc_start,
                len(chunk_tokens),
                doc_end - doc_start,
                chunk_tokens.tobytes(),
            )


def _pack_chunks(chunks: list[_Chunk], window: int) -> list[list[_Chunk]]:
    return [
        [chunks[index] for index in indices]
        for indices in best_fit_decreasing([chunk.length for chunk in chunks], window)
    ]


def _to_record_batch(
    sequences: list[list[_Chunk]], first_id: int, layout: SequenceLayout
) -> pa.RecordBatch:
    rows = []
    for sequence_id, chunks in enumerate(sequences, first_id):
        chunk_metadata, length = [], 0
        for chunk in chunks:
            chunk_metadata.append(
                (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, length)
            )
            length += chunk.length
        rows.append(
            (
                sequence_id,
                length,
                b"".join([*(chunk.ids for chunk in chunks), layout.padding(length)]),
                chunk_metadata,
            )
        )
    return pa.record_batch(list(map(list, zip(*rows))), schema=_SEQUENCE_SCHEMA)
