"""Test the built-in queries against their SQL definitions and the pipeline against injected test documents."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline, length
from tokenizers import Tokenizer

import corpus_pipeline
from cartwarden.llm import definitions, queries
from cartwarden.llm.__main__ import main
from tests.llm.support import (
    assert_same_as_sql,
    make_documents_df,
    generate_text,
    read_sample_table,
)
from tests.support import tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, definitions.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["nearest_vectors", "near_duplicate_groups"],
)
def test_query_matches_sql_definition(spark, sample_shop, query, sql):
    assert_same_as_sql(query(spark, sample_shop), sql, sample_shop)


def test_near_duplicate_groups_include_link_count_per_document(spark, tmp_path):
    words = generate_text("chain", 130).split()
    chain = [" ".join(words[start : start + 104]) for start in (0, 10, 20)]
    texts = [*chain, chain[0], generate_text("alone", 50), None]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    actual = tuples(
        queries.near_duplicate_groups(spark, str(tmp_path)),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert actual == [(0, 0, 2), (1, 0, 3), (2, 0, 1), (3, 0, 2), (4, 4, 0), (5, 5, 0)]


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("formatted_chats", "conversations", "conv_id"),
        ("document_fingerprints", "documents", "doc_id"),
    ],
)
def test_cli_runs_query_by_name(spark, sample_root, tmp_path, name, table, key):
    main([name, f"--data={sample_root}/sf0.001", f"--output={tmp_path}/result"])
    expected = {row[key] for row in read_sample_table(sample_root / "sf0.001", table)}
    assert sorted(pq.read_table(tmp_path / "result")[key].to_pylist()) == sorted(
        expected
    )


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, sample_shop, tmp_path
):
    sample = pq.read_table(Path(sample_shop, "documents.parquet"))
    quality_ids = {
        row["doc_id"]
        for row in read_sample_table(sample_shop, "labels")
        if row["quality"]
    }
    words = " ".join(
        row["text"] for row in sample.to_pylist() if row["doc_id"] in quality_ids
    ).split()
    clean, original, passage, prefix_a, prefix_b = (
        " ".join(words[start::211][:200]) for start in range(5)
    )
    # The second text is deliberately corrupted to simulate a low-quality document.
    texts = [
        clean,
        clean.upper().replace(" ", "!! "),
        original,
        original,
        f"{original} more",
        f"{prefix_a} {passage}",
    ]
    texts += [f"{prefix_b}\n{passage}", None, ""]
    injected = [
        {"doc_id": 10**6 + n, "text": text, "source": None}
        for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        pa.concat_tables([sample, pa.Table.from_pylist(injected, sample.schema)])
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_shop).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.toArrow())
    *tables, packed = results
    for table in tables:
        assert (table.column_names, table.schema.types) == (
            sample.column_names,
            sample.schema.types,
        )
    filtered, deduplicated, trimmed, mixed = (table.to_pylist() for table in tables)

    def get_injected_texts(rows: list[dict]) -> dict:
        return {
            row["doc_id"] - 10**6: row["text"]
            for row in rows
            if row["doc_id"] >= 10**6 and row["text"]
        }

    assert get_injected_texts(filtered).keys() == {0, 2, 3, 4, 5, 6}
    assert len(quality_ids - {row["doc_id"] for row in filtered}) <= 0.01 * len(
        quality_ids
    )
    assert get_injected_texts(deduplicated).keys() == {0, 2, 5, 6}
    assert get_injected_texts(trimmed) == {
        0: clean,
        2: original,
        5: texts[5],
        6: f"{prefix_b}\n",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed if row["text"])
    size_before, size_after = (
        sum(len((row["text"] or "").split()) for row in rows)
        for rows in (trimmed, mixed)
    )
    assert size_after == pytest.approx(1.5 * size_before, rel=0.05)

    tokenizer = Tokenizer.from_file(str(queries.get_standard_tokenizer_path()))
    encodings = tokenizer.encode_batch(
        [row["text"] or "" for row in mixed], add_special_tokens=False
    )
    sequences = (
        np.frombuffer(row["token_ids"], "<u4")[: row["n_tokens"]].tolist()
        for row in packed.to_pylist()
    )
    assert Counter(n for ids in sequences for n in ids) == Counter(
        n for enc in encodings for n in (*enc.ids, 0)
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, sample_shop, tmp_path
):
    # None of these IDs has a label, so the classifier rejects nothing.
    rows = [
        (-1, None, None),
        (-2, "", "a"),
        (None, "no id", "a"),
        *[(-3, "twice", "a")] * 2,
    ]
    rows.append((-4, generate_text(4, 60_000), "a"))
    docs = input_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_shop).write.parquet(f"{tmp_path}/{name}")
        results.append(docs := spark.read.parquet(f"{tmp_path}/{name}"))
    filtered, deduplicated, trimmed, mixed = map(tuples, results[:4])
    assert filtered == tuples(input_df) and deduplicated == trimmed == tuples(
        input_df.distinct()
    )
    # The null source has no words, so its mixture weight is zero.
    assert set(mixed) == {row for row in trimmed if row[0] != -1}
    assert tuples(docs.select(inline("pieces")).filter("start = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


def test_pipeline_returns_no_sequences_for_empty_corpus(spark, sample_shop, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_shop, name)).empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
