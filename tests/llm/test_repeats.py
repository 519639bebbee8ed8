import hashlib
import random
import re
from os.path import commonprefix

import pyarrow as pa
import pytest

from cartwarden.llm import arrays, queries, repeats
from cartwarden.llm.run_index import RunLengthIndex
from tests.llm.support import make_documents_df, generate_text, read_sample_table
from tests.support import settings, tuples


def brute_force(texts: dict[int, str | None], length: int) -> list[tuple]:
    """Return (doc_id, removed spans, retained bytes) per document by tracking every byte window seen."""
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        raw = (text or "").encode()
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            if raw[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(raw[start : start + length])
        retained = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, [run.span() for run in re.finditer(b"x+", removal_mask)], retained)
        )
    return results


def collect_span_removals(docs, *args) -> list[tuple]:
    rows = repeats.split_on_repeats(docs, *args).collect()
    return sorted(
        (row.document.doc_id, [tuple(span) for span in row.spans], b"".join(row.kept))
        for row in rows
    )


def build_index(strings: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex(*arrays.to_utf8_bytes(pa.array(strings)))


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_agree_with_naive_suffix_array(seed):
    rng = random.Random(seed)
    alphabet = [0, 255, 97][: 1 + seed % 3]
    strings = [
        bytes(rng.choices(alphabet, k=rng.randrange(40)))
        for _ in range(rng.randrange(1, 12))
    ] * 2
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)

    index = build_index(strings)
    predecessors, lcp_lengths = index.matching_statistics(19)
    for previous, position in zip(suffix_array, suffix_array[1:]):
        assert predecessors[position] == previous
        assert lcp_lengths[position] == min(
            19, len(commonprefix([suffixes[previous], suffixes[position]]))
        )
    windows = [suffix[:5] for suffix in suffixes]
    expected = [
        position
        for position, window in enumerate(windows)
        if len(window) == 5 and window in windows[:position]
    ]
    assert index.later_occurrences(5).tolist() == expected


def test_duplicate_texts_do_not_increase_run_count():
    text = generate_text(1, 30).encode()
    assert len(build_index([text] * 500).run_starts) == len(
        build_index([text]).run_starts
    )


@pytest.mark.parametrize(("length", "crowd"), [(100, 32), (100, 3), (12, 8), (1, 256)])
def test_span_removal_matches_brute_force_on_random_documents(spark, length, crowd):
    rng = random.Random(length + crowd)
    passages = [generate_text(n, 60).replace("1", "é") for n in range(6)] + [
        "ab" * 200,
        " " * 300,
        "😀" * 80,
    ]

    def make_fragment() -> str:
        start = rng.choice([0, rng.randrange(100)])
        return rng.choice(passages)[
            start : start + rng.choice([40, 99, 100, 101, 250])
        ] + generate_text(rng.random(), 1)

    texts = {
        doc_id: "".join(make_fragment() for _ in range(rng.randrange(6)))
        for doc_id in rng.sample(range(-99, 999), 150)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_span_removals(
            make_documents_df(spark, texts.items()), length, crowd
        ) == brute_force(texts, length)


def test_span_removal_handles_boundaries_long_texts_nulls_and_duplicate_rows(spark):
    passage = generate_text("passage", 40)[:100]
    long_text = generate_text("long", 120_000)
    texts = [
        None,
        "",
        passage[:60],
        passage[60:],
        passage,
        f"({passage[:99]})",
        f"<{passage}>",
        long_text,
        f"!{long_text[5:]}",
    ]
    texts_by_id = dict(enumerate(texts))
    expected = brute_force(texts_by_id, 100)
    assert [spans for _, spans, _ in expected] == [
        [],
        [],
        [],
        [],
        [],
        [],
        [(1, 101)],
        [],
        [(1, len(long_text) - 4)],
    ]
    assert collect_span_removals(
        make_documents_df(spark, [*texts_by_id.items(), (4, passage)])
    ) == sorted([*expected, expected[4]])
    assert collect_span_removals(make_documents_df(spark, [])) == []


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text("passage", 40)
    # The accented letters differ in only one of their two UTF-8 bytes, so the span starts and ends mid-character.
    docs = make_documents_df(
        spark,
        [
            (1, f"é{passage}é"),
            (2, f"aĩ{passage}èb"),
            (3, passage),
            (4, None),
            (None, passage),
        ],
    )
    result_df = repeats.remove_repeats(docs)
    assert result_df.columns == docs.columns
    assert tuples(result_df, "doc_id", "text") == [
        (None, passage),
        (1, f"é{passage}é"),
        (2, "ab"),
        (4, None),
    ]


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample_shop):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(sample_shop, "documents")
    }
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, spans, retained in brute_force(texts, 100)
    ]
    assert tuples(queries.repeated_passages(spark, sample_shop)) == expected
