import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwarden.llm import packing, queries
from cartwarden.llm.tokens import TextEncoder
from tests.llm.support import make_documents_df, generate_text, read_sample_table
from tests.support import tuples


def encode_without_special_tokens(
    texts: list[str | None], tokenizer_path=None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(tokenizer_path or queries.get_standard_tokenizer_path())
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(1)
    tokenizer_path = queries.get_standard_tokenizer_path().with_name(name)
    fragments = [*"     \n\t\r\x1c\x85  é😀.'1\0", "the", "'s", "'ll", "<|endoftext|>"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)),
        "x" * 20_000,
    ]
    ids, offsets = TextEncoder(tokenizer_path.read_text("utf-8")).encode(
        pa.array(texts)
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == encode_without_special_tokens(texts, tokenizer_path)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_scan(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins = packing.best_fit_decreasing(lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(400))
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        loads
    )


def test_packs_all_sample_tokens_with_low_padding_overhead(spark, sample_shop):
    docs = read_sample_table(sample_shop, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*token_ids, 0]
        for row, token_ids in zip(
            docs, encode_without_special_tokens([row["text"] for row in docs])
        )
    }
    chunks = queries.packed_pieces(spark, sample_shop).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.length == min(1024, len(token_ids) - chunk.start)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_nulls_duplicates_and_long_texts_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "same again")] * 3,
        (4, generate_text(4, 20_000)),
    ]
    rows += [(n, generate_text(n, n % 9)) for n in range(5, 60)]
    layout = packing.SequenceLayout(window=24, end_id=7, pad_id=9, pool_tokens=100)
    sequences = tuples(
        packing.pack_documents(
            make_documents_df(spark, rows),
            queries.get_standard_tokenizer_path(),
            layout,
            shards=2,
        )
    )
    assert len({sequence[0] for sequence in sequences}) == len(sequences)

    chunks_by_doc = defaultdict(list)
    for _, length, token_bytes, chunks in sequences:
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert ids[length:] == (
            [] if length in (1, 2, 4, 8, 16) else [9] * (24 - length)
        )
        for chunk in chunks:
            chunks_by_doc[chunk.doc_id].append(
                (chunk.start, ids[chunk.offset : chunk.offset + chunk.length])
            )
    for (doc_id, _), token_ids in zip(
        rows, encode_without_special_tokens([text for _, text in rows])
    ):
        assert [
            n for _, chunk_tokens in sorted(chunks_by_doc[doc_id]) for n in chunk_tokens
        ] == [*token_ids, 7] * (3 if doc_id == 3 else 1)


def test_power_of_two_lengths_are_not_padded_and_empty_input_returns_no_sequences(
    spark,
):
    assert [
        len(packing.SequenceLayout().padding(length)) // 4
        for length in (1, 3, 512, 513, 1024)
    ] == [0, 1021, 0, 511, 0]
    assert packing.pack_documents(
        make_documents_df(spark, []), queries.get_standard_tokenizer_path()
    ).isEmpty()
