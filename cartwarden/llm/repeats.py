"""Exact substring deduplication: keep only the first occurrence of each long passage in the corpus.

A *window* is a substring of the minimum length. Run-length indexes find duplicate windows, but the corpus does not
fit in a single index, so potentially equal windows must first be shuffled to the same task:

1. Each window's *anchor* is its minimizer, the short substring with the smallest hash (Roberts et al., 2004). Equal
   windows have equal anchors, and adjacent windows with the same anchor form a *segment*.
2. A segment with a unique anchor contains no repeats. This covers most of a corpus, and that text is not regrouped.
3. The remaining segments of each anchor are assigned to one small *group*, usually along with adjacent segments.
4. Groups are indexed, and the matching statistics flag each window that also occurs earlier in the index.

An anchor with many occurrences is *skewed* (a hot key) and would make its group too large. Its identical segments
are first deduplicated, keeping the earliest, so a passage with a million copies is indexed once. If it is still
skewed, like a boilerplate phrase in a million contexts, its segments are reprocessed with a longer anchor, and
finally with the whole window as the anchor, which eliminates the remaining skew.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    decode,
    encode,
    exists,
    floor,
    inline,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from cartwarden.llm import arrays
from cartwarden.llm.run_index import MAX_SYMBOLS, RunLengthIndex
from cartwarden.llm.staging import staged
from cartwarden.operators.joins import join_aggregate
from cartwarden.workspace import Scratch, materialize

_BLOCK_BYTES = 256 * 1024
# The low bits of an anchor's hash are replaced with its position in the slice, so a single minimum yields both.
_POSITION_MASK = np.uint64(2**24 - 1)
# A window range covers the windows of a document whose start offsets are in [start, end).
_SPAN_COLUMNS = ("doc_id", "start", "end")
# Documents are divided into cells of this many bytes. Anchors are grouped by the lowest-hash cell they occur in.
_CELL_BYTES = 256


def find_repeated_spans(
    docs: DataFrame, min_length: int = 100, skew_threshold: int = 32
) -> DataFrame:
    """Return (doc_id, spans) for each document (doc_id, text) that contains repeated text.

    Spans are sorted, maximal byte ranges (start, end). A byte is in a span if it is part of a sequence of
    `min_length` UTF-8 bytes that also occurs earlier, in the same document or in one with a smaller id. Occurrences
    may overlap but never cross documents. Null texts are treated as empty, rows with a null id are skipped, and rows
    with the same id are assumed to be duplicates and count once. Texts are never truncated, other columns are
    ignored, and empty input returns no rows. An anchor is skewed if it has more than `skew_threshold` occurrences;
    this only affects how the work is partitioned.
    """
    if (
        min(min_length, skew_threshold) < 1
        or _CELL_BYTES * skew_threshold * 2 * min_length + _BLOCK_BYTES > MAX_SYMBOLS
    ):
        raise ValueError(
            "min_length and crowd must be positive, and their product small enough for one index"
        )
    eligible_docs = docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= min_length)
    )
    chunks = eligible_docs.select(
        col("doc_id").cast("bigint"),
        lit(0).alias("origin"),
        col("text").cast("binary").alias("bytes"),
    )
    with staged(docs.sparkSession) as scratch:
        repeat_dfs = []
        for anchor_length in sorted(
            {-(-min_length // 3), -(-4 * min_length // 5), min_length}
        ):
            repeats, chunks = _search_repeats(
                chunks, min_length, anchor_length, skew_threshold, scratch
            )
            repeat_dfs.append(repeats)
            if chunks.isEmpty():
                break
        byte_ranges = reduce(DataFrame.unionByName, repeat_dfs).withColumn(
            "end", col("end") + min_length - 1
        )
        spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        return materialize(
            _merge_ranges(byte_ranges, ["doc_id"]).groupBy("doc_id").agg(spans),
            "repeated-spans",
        )


def split_on_repeats(
    docs: DataFrame, min_length: int = 100, skew_threshold: int = 32
) -> DataFrame:
    """Return (document, spans, kept): each input row, its repeated spans, and the byte strings outside them."""
    wrapped_docs = docs.select(struct("*").alias("document"), "doc_id")
    with_spans = wrapped_docs.join(
        find_repeated_spans(docs, min_length, skew_threshold), "doc_id", "left"
    )
    with_spans = with_spans.select(
        "document", coalesce("spans", array()).alias("spans")
    )

    def extract_between_spans(text_bytes: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", length(text_bytes))
        return zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )

    # Transform a single-element array so all substrings share the text's bytes instead of each copying the full text.
    retained = transform(
        array(coalesce("document.text", lit("")).cast("binary")), extract_between_spans
    )[0]
    return with_spans.withColumn("kept", retained)


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove repeated spans from `text`, dropping documents that become empty as a result.

    A multi-byte character split by a span boundary is removed entirely. All other values, including null texts,
    are unchanged.
    """
    split_docs = split_on_repeats(docs, min_length)
    deduped_text = array_join(transform("kept", _decode_complete_characters), "")
    updated_doc = when(size("spans") == 0, col("document")).otherwise(
        col("document").withField("text", deduped_text)
    )
    has_remaining_text = exists(
        "kept", lambda piece: _decode_complete_characters(piece) != ""
    )
    return split_docs.filter((size("spans") == 0) | has_remaining_text).select(
        inline(array(updated_doc))
    )


def _decode_complete_characters(piece: Column) -> Column:
    """Decode UTF-8 bytes, dropping any incomplete character at either end."""
    partial_char_pattern = r"^[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = encode(
        regexp_replace(decode(piece, "ISO-8859-1"), partial_char_pattern, ""),
        "ISO-8859-1",
    )
    return coalesce(try_validate_utf8(piece.cast("string")), trimmed.cast("string"))


def _search_repeats(
    chunks: DataFrame,
    window: int,
    anchor_length: int,
    skew_threshold: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated window ranges in `chunks` (doc_id, origin, bytes) and the chunks left at skewed anchors."""
    segments = _build_segments(chunks, window, anchor_length)
    recurring = scratch.keep(
        segments.join(scratch.keep(_find_recurring_anchors(segments)), "anchor")
    )

    is_skewed = col("count") > skew_threshold
    earliest = F.min(struct(*_SPAN_COLUMNS, "origin")).alias("earliest")
    skewed = recurring.filter(is_skewed)
    deduped = scratch.keep(
        skewed.groupBy("anchor", "content").agg(earliest).select("anchor", "earliest.*")
    )
    candidates = join_aggregate(deduped, _find_recurring_anchors(deduped), "anchor")
    candidates = candidates.unionByName(recurring.filter(~is_skewed).drop("content"))

    grouped = candidates.withColumn("group", when(~is_skewed, col("group")))
    fetched = chunks.join(
        _merge_ranges(grouped, ["doc_id", "origin", "group"]), ["doc_id", "origin"]
    )
    span_bytes = col("bytes").substr(
        col("start") - col("origin") + 1, col("end") - col("start") + window - 1
    )
    fetched = scratch.keep(
        fetched.select(
            "group", "doc_id", col("start").alias("origin"), span_bytes.alias("bytes")
        )
    )
    matches = _find_window_matches(fetched.filter(col("group").isNotNull()), window)
    return matches.unionByName(_find_duplicate_spans(skewed, deduped)), fetched.filter(
        col("group").isNull()
    ).drop("group")


def _find_duplicate_spans(segments: DataFrame, originals: DataFrame) -> DataFrame:
    """Exclude `originals` from `segments` and merge the remaining ranges. Both steps share one shuffle by doc_id."""
    flagged = originals.select(*_SPAN_COLUMNS, lit(True).alias("is_original"))
    combined = flagged.unionByName(
        segments.select(*_SPAN_COLUMNS), allowMissingColumns=True
    ).repartition("doc_id")
    duplicates = (
        combined.groupBy(*_SPAN_COLUMNS)
        .agg(count("is_original").alias("marks"))
        .filter(col("marks") == 0)
    )
    return _merge_ranges(duplicates, ["doc_id"])


def _find_recurring_anchors(segments: DataFrame) -> DataFrame:
    """Return (anchor, count, group) for anchors that occur in more than one segment."""
    cell_hash = xxhash64("doc_id", floor(col("start") / _CELL_BYTES))
    anchors = segments.groupBy("anchor").agg(
        count("*").alias("count"), F.min(cell_hash).alias("group")
    )
    return anchors.filter(col("count") > 1)


def _build_segments(chunks: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return each segment's window range with its anchor and content hashes (128 bits combined)."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes"):
            data, offsets = arrays.to_utf8_bytes(batch["bytes"])
            # Only very long chunks need multiple slices. Slices overlap so that every window is in exactly one.
            for slice_start in range(0, len(data) - window + 1, arrays.SLICE_BYTES):
                data_slice = data[
                    slice_start : slice_start + arrays.SLICE_BYTES + window - 1
                ]
                rows, starts, ends, anchors, content_hashes = _split_by_anchor(
                    data_slice, offsets - slice_start, window, anchor_length
                )
                origins = batch["origin"].take(rows)
                shift = slice_start - offsets[rows] + origins.to_numpy()
                start = (starts + shift).astype(np.int32)
                end = (ends - window + 1 + shift).astype(np.int32)
                location = {
                    "doc_id": batch["doc_id"].take(rows),
                    "origin": origins,
                    "start": start,
                    "end": end,
                }
                yield pa.record_batch(
                    {**location, "anchor": anchors, "content": content_hashes}
                )

    return chunks.mapInArrow(
        segment_batches,
        "doc_id bigint, origin int, start int, end int, anchor bigint, content bigint",
    )


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    hasher = arrays.SpanHasher(data)
    hashes = hasher.sliding(anchor_length)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - anchor_length + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_boundary = np.append(arrays.differs_from_previous(minimizers), True)
    is_boundary[
        np.clip(np.concatenate([offsets, offsets - window + 1]), 0, len(minimizers))
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    ends = boundaries[1:] + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]

    anchors = hashes[minimizers[starts] & _POSITION_MASK]
    midpoints = (starts + ends) // 2
    content_hashes = hasher.spans(starts, midpoints + 1) + np.uint64(3) * hasher.spans(
        midpoints, ends
    )
    return rows, starts, ends, anchors.view(np.int64), content_hashes.view(np.int64)


def _find_window_matches(chunks: DataFrame, window: int) -> DataFrame:
    """Return the ranges of windows that also occur earlier in their group."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_group_blocks(batches):
            index = RunLengthIndex(*arrays.to_utf8_bytes(block["bytes"]))
            repeats = index.later_occurrences(window)
            run_starts = np.flatnonzero(np.diff(repeats, prepend=-2) > 1)
            rows = np.searchsorted(index.bounds, repeats[run_starts], "right") - 1
            starts = (
                block["origin"].to_numpy()[rows]
                + repeats[run_starts]
                - index.bounds[rows]
            )
            ends = starts + np.diff(run_starts, append=len(repeats))
            yield pa.record_batch(
                [block["doc_id"].take(rows), *np.int32([starts, ends])], _SPAN_COLUMNS
            )

    sorted_chunks = (
        chunks.repartition("group")
        .distinct()
        .sortWithinPartitions("group", "doc_id", "origin")
    )
    return sorted_chunks.mapInArrow(match_batches, "doc_id bigint, start int, end int")


def _iter_group_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of complete groups. The input must be sorted by group."""
    pending = []
    for batch in arrays.split_batches(batches, "bytes", _BLOCK_BYTES):
        rows = pa.concat_batches([*pending, batch])
        groups = rows["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def _merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent (start, end) ranges that have the same keys."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = count_if(col("start") > col("reach")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = (
        ranges.withColumn("reach", prev_max_end)
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )
