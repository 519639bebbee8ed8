import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import length

from cartwarden.llm import mixing, queries
from tests.llm.support import make_documents_df, generate_text, read_sample_table
from tests.support import settings, tuples


def compute_expected_shares(sizes: dict, weights: dict, total: float) -> dict:
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        shares = {
            s: (total - sum(capped.values()))
            * weights[s]
            / sum(weights[r] for r in uncapped)
            for s in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sample_targets_match_reference_and_sampled_sizes_are_within_tolerance(
    spark, large_shop
):
    docs = read_sample_table(large_shop, "documents")
    word_counts = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for row in docs
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in docs:
        sizes[row["source"]] += word_counts[row["doc_id"]]
    targets = compute_expected_shares(
        sizes,
        {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(sizes))},
        1.5 * sizes.total(),
    )

    plan_rows = queries.source_mix(spark, large_shop).collect()
    assert {row.doc_id: row.size for row in plan_rows} == word_counts
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(row.target / row.source_size)
            <= row.copies
            <= math.ceil(row.target / row.source_size)
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.15)


def test_mix_replicates_whole_rows_and_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, "a b", ["big", "big", "big", None, "unwanted"][n % 5])
            for n in range(3000)
        ],
    )
    config = mixing.MixtureConfig(
        mixing.named_weights({"big": 1, None: 2}), volume=0.75, max_rate=3
    )
    mixed_rows = tuples(mixing.mix(docs_df, config))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert tuples(mixing.mix(docs_df.repartition(7), config)) == mixed_rows
    assert set(mixed_rows) <= set(tuples(docs_df))
    assert Counter(row[2] for row in mixed_rows) == pytest.approx(
        {"big": 750, None: 1500}, rel=0.06
    )
    assert {(row[2], count) for row, count in Counter(mixed_rows).items()} == {
        ("big", 1),
        (None, 2),
        (None, 3),
    }


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sizes_df = spark.createDataFrame(
        [(s, 100) for s in (None, "😀", "￿", "a", "B", "")],
        "source string, size bigint",
    )
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.MixtureConfig(mixing.cycling_weights([3, 1, 2]), volume=1.5)
    )
    expected = {
        "": 200,
        "B": 250 / 3,
        "a": 500 / 3,
        "￿": 200,
        "😀": 250 / 3,
        None: 500 / 3,
    }
    assert dict(tuples(targets_df, "source", "target")) == pytest.approx(expected)


def test_handles_nulls_duplicates_long_texts_unreachable_volumes_and_empty_input(spark):
    rows = [
        (1, None, "void"),
        (2, " \t", "void"),
        (None, "a b\vc", "x"),
        *[(4, generate_text(4, 100_000), "x")] * 2,
    ]
    config = mixing.MixtureConfig(mixing.cycling_weights([1]), volume=5)
    plan_df = mixing.plan_copies(make_documents_df(spark, rows), config)
    expected = [(None, 2, 2), (1, 0, 0), (2, 0, 0), (4, 100_000, 2), (4, 100_000, 2)]
    assert tuples(plan_df, "document.doc_id", "size", "copies") == expected
    assert mixing.mix(
        make_documents_df(spark, []), config, size=length("text")
    ).isEmpty()
