"""Test the generic operators against pure Python reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql.functions import col, desc

from cartwarden.operators import graph, ordered
from cartwarden.operators.firsts import MAX_PER_GROUP, first_per_key, top_n_per_key
from cartwarden.operators.graph import connected_components, find_nearest_sources
from cartwarden.operators.ordered import Lookback
from cartwarden.operators.throttle import throttle_events
from cartwarden.workspace import Scratch
from tests.support import settings, tuples


@pytest.fixture(params=[1, 7, 100_000], ids=lambda size: f"{size}-row-slices")
def any_slicing(spark, request):
    with settings(spark, {ordered.ROWS_PER_SLICE_SETTING: request.param}):
        yield


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return time-ordered (key, at, id, value) rows with a hot key, a null key and a third sharing one timestamp."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(30)}"]),
            rng.choice([50, *rng.sample(range(200), 2)]),
            n,
        )
        for n in range(500)
    ]
    return [
        (*row, rng.randrange(-5, 20)) for row in sorted(rows, key=lambda row: row[1:])
    ]


@pytest.fixture(scope="module")
def event_table(spark, events):
    return spark.createDataFrame(
        events[::-1], "key string, at bigint, id int, value int"
    )


def test_running_totals(any_slicing, events, event_table):
    totals, expected = defaultdict(int), []
    for key, _, event_id, value in events:
        totals[key] += value
        expected.append((event_id, totals[key], key))
    result = ordered.with_running_total(
        event_table, ["key"], ["at", "id"], col("value"), "so_far", "overall"
    )
    assert tuples(result, "id", "so_far", "overall") == sorted(
        (n, cumsum, totals[key]) for n, cumsum, key in expected
    )


def test_global_row_numbers(any_slicing, events, event_table):
    numbered = ordered.with_row_number(event_table, [], ["at", "id"], "number")
    assert tuples(numbered, "number", "id") == [
        (number, row[2]) for number, row in enumerate(events, 1)
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_when_sampled_boundaries_exceed_limit(spark, monkeypatch, keys):
    monkeypatch.setattr(ordered, "MAX_CUTS", 16_000)
    with settings(spark, {ordered.ROWS_PER_SLICE_SETTING: 1}):
        df = spark.range(3 * ordered.MAX_CUTS).withColumn("key", col("id") < 0)
        numbered = ordered.with_row_number(df, keys, ["id"], "number")
        assert numbered.filter("number = id + 1").count() == 3 * ordered.MAX_CUTS


def test_row_number_range_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_MAX_ROWS_PER_RANGE", 100)
    numbered = ordered.with_row_number(spark.range(5000), [], ["id"], "number")
    assert sum("/ranges-" in path for path in numbered.inputFiles()) == 50
    assert numbered.filter("number = id + 1").count() == 5000


def test_previous_rows(any_slicing, events, event_table):
    previous_by_key, expected = {}, []
    for key, _, event_id, value in events:
        expected.append((event_id, *previous_by_key.get(key, (None, None))))
        previous_by_key[key] = event_id, value
    result = ordered.with_previous(event_table, ["key"], ["at", "id"], ["value"])
    assert tuples(result, "id", "previous.id", "previous.value") == sorted(expected)


def test_lookbacks(any_slicing, events, event_table):
    spans = {"short": 1, "long": 50, "ever": None}

    def sum_lookback(key: str, ts: int, span: int | None) -> int:
        return sum(
            row[3]
            for row in events
            if row[0] == key and 0 < ts - row[1] <= (span or ts)
        )

    lookbacks = {name: Lookback("value", span) for name, span in spans.items()}
    assert tuples(
        ordered.with_lookbacks(event_table, ["key"], "at", "id", lookbacks),
        "id",
        *spans,
    ) == sorted(
        (event_id, *(sum_lookback(key, ts, span) for span in spans.values()))
        for key, ts, event_id, _ in events
    )


def test_exact_percentiles(any_slicing, events, event_table):
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    percentiles = ordered.compute_exact_percentiles(
        event_table.groupBy("key", "at").count(), ["key"], "at", "count", quantiles
    )
    assert percentiles.count() == len({row[0] for row in events})
    for key, count, *actual in percentiles.collect():
        times = [row[1] for row in events if row[0] == key]
        assert (count, actual) == (
            len(times),
            [times[ceil(q * len(times)) - 1] for q in quantiles.values()],
        )


def test_first_and_top_rows_per_key(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 5, "y"), (None, 6, "z")]
    df = spark.createDataFrame(rows, "key string, n int, v string")
    assert tuples(first_per_key(df, ["key"], "n")) == [(None, 5, "y"), ("a", 1, None)]
    assert tuples(top_n_per_key(df, ["key"], [desc("n")], 1)) == [
        (None, 6, "z", 1),
        ("a", 2, "x", 1),
    ]
    with pytest.raises(ValueError):
        top_n_per_key(df, ["key"], ["n"], MAX_PER_GROUP + 1)


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Return the edges of a test graph with shuffled node IDs.

    It contains a long path, a star, a ladder, a sparse random graph, a self-loop and a duplicate edge.
    """
    rng = random.Random(4)
    edge_list = [(n, n + 1) for n in range(400)] + [(500, n) for n in range(501, 700)]
    edge_list += [(n, n + 2) for n in range(700, 760)] + [
        (n, n + 1) for n in range(700, 760, 2)
    ]
    edge_list += [
        (rng.randrange(800, 990), rng.randrange(800, 990)) for _ in range(150)
    ] + [(999, 999), (1, 0)]
    node_ids = rng.sample(range(1000), 1000)
    return [(node_ids[a], node_ids[b]) for a, b in edge_list]


def search(edges: list[tuple], sources: list) -> dict:
    """Map each reachable node to (hops, nearest source) using multi-source BFS, breaking ties by lowest source."""
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        arcs = [
            (a, b)
            for edge in edges
            for a, b in (edge, edge[::-1])
            if a in frontier and b not in visited
        ]
        frontier = dict(
            sorted(
                ((b, (frontier[a][0] + 1, frontier[a][1])) for a, b in arcs),
                reverse=True,
            )
        )
        visited = visited | frontier
    return visited


def test_connected_components(spark, edges):
    members = defaultdict(list)
    for node, component in tuples(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        members[component].append(node)
    assert all(
        nodes == sorted(search(edges, [component]))
        for component, nodes in members.items()
    )
    assert sum(map(len, members.values())) == len(
        {node for a, b in edges if a != b for node in (a, b)}
    )


@pytest.mark.parametrize("spacing", [9, 23, 397])
def test_nearest_sources_converge_in_few_iterations_on_long_path(
    spark, edges, spacing, monkeypatch
):
    calls, original_fn = [], graph._passed_on
    monkeypatch.setattr(
        graph, "_passed_on", lambda *args: calls.append(1) or original_fn(*args)
    )
    sources = [a for a, _ in edges[::spacing]] + [-1, -1]
    sources_df = spark.createDataFrame(zip(sources), "node int")
    result = find_nearest_sources(
        spark.createDataFrame(edges, "a int, b int"), sources_df
    )
    assert len(calls) <= 20
    assert tuples(result) == sorted(
        (node, *nearest) for node, nearest in search(edges, sources).items()
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"per_period": 3},
        {"per_period": 8, "periods": 2},
        {"per_period": 1, "periods": 1},
    ],
)
def test_throttling_is_exact_regardless_of_per_pass_limits(spark, options):
    rng, period = random.Random(6), 100
    jitter = [0, 0, 0, 7, -30, -250, 40]
    rows = [
        (rng.choice("hhhhhhabc"), seq, 2 * seq + rng.choice(jitter))
        for seq in range(600)
    ]
    next_allowed_at = {"h": 55, "a": -1000, "b": 600, "c": 5000}
    initial_state_df = spark.createDataFrame(
        list(next_allowed_at.items()), "key string, open_at bigint"
    )
    expected = []
    for key, seq, ts in rows:
        if ts >= next_allowed_at[key]:
            expected.append((key, seq, ts))
            next_allowed_at[key] = ts + period
    events_df = spark.createDataFrame(rows, "key string, seq bigint, at bigint")
    with Scratch(spark) as scratch:
        assert tuples(
            throttle_events(events_df, initial_state_df, period, scratch, **options)
        ) == sorted(expected)
