"""Connected components and shortest paths on an undirected graph given as edges (a, b).

Every iteration is materialized to shared storage. This truncates the lineage, avoids a full recomputation after
an executor is lost, and gives each join two plain scans as inputs, so that skew from high-degree nodes can be split.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from cartwarden.operators.joins import join_aggregate
from cartwarden.workspace import Scratch, materialize

# Bypassing a node connects all its neighbours to each other. Up to this degree, that adds very few arcs.
_MAX_BYPASSED_DEGREE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with an edge to another node. A component's id is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, whatever its topology.
    """
    is_not_self_loop = col("a") != col("b")
    sorted_endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.select("a", "b").filter(is_not_self_loop))
        leader_mappings = []
        while not leader_mappings or not edges.isEmpty():
            leaders = _elect_leaders(edges, len(leader_mappings), scratch)
            contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders)
            edges = scratch.keep(
                contracted.filter(is_not_self_loop).select(*sorted_endpoints).distinct()
            )
            leader_mappings.append(leaders)
        # Compose the mappings from smallest to largest, so that the largest is joined only once.
        components = reduce(
            lambda acc, mapping: _relabel(mapping, "leader", acc),
            reversed(leader_mappings),
        )
        return materialize(
            components.select("node", col("leader").alias("component")), "components"
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reversed_edge)))


def _elect_leaders(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    def node_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    candidates = (
        _symmetrize_edges(edges)
        .groupBy(col("a").alias("node"))
        .agg(min_by("b", node_hash("b")).alias("neighbour"))
    )
    leader = when(
        node_hash("neighbour") < node_hash("node"), col("neighbour")
    ).otherwise(col("node"))
    pointers = scratch.keep(candidates.select("node", leader.alias("leader")))
    # A leader may have a leader of its own. Following two more pointers contracts chains much faster.
    return scratch.keep(
        _relabel(_relabel(pointers, "leader", pointers), "leader", pointers)
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, hops, source) for the `sources` (node) and every reachable node. Ties go to the lowest source.

    In each iteration, nodes whose shortest path just improved propagate it along their arcs (Bellman-Ford). A random
    subset of low-degree nodes is also bypassed with shortcut arcs, so the distance covered along chains, trees and
    ladder graphs grows geometrically and the iteration count is logarithmic in their length. Settled nodes, whose
    paths can no longer improve, are pruned from the search together with their incoming arcs.
    """
    initial_path = struct(lit(0).alias("hops"), col("node").alias("source")).alias(
        "way"
    )
    with Scratch(edges.sparkSession) as scratch:
        arcs = scratch.keep(
            _symmetrize_edges(edges.filter(col("a") != col("b"))).withColumn(
                "hops", lit(1)
            )
        )
        paths = scratch.keep(
            sources.distinct().select("node", initial_path, lit(True).alias("is_new"))
        )
        settled: list[DataFrame] = []
        while (
            min_hops := paths.filter("is_new").agg(F.min("way.hops")).first()[0]
        ) is not None:
            # Any path found later will be longer than the shortest of the new paths.
            settled.append(paths.filter(col("way.hops") <= min_hops))
            active_arcs = arcs.join(
                settled[-1].select(col("node").alias("b")), "b", "left_anti"
            )
            arcs = scratch.keep(_add_shortcut_edges(active_arcs, seed=len(settled)))
            # Propagate new paths along the shortcuts and, one last time, along the arcs they replace.
            paths = scratch.keep(
                _passed_on(paths, arcs.unionByName(active_arcs), min_hops)
            )
        return materialize(
            reduce(DataFrame.unionByName, settled, paths).select("node", "way.*"),
            "distances",
        )


def _passed_on(ways: DataFrame, arcs: DataFrame, settled_hops: int) -> DataFrame:
    """Relax the arcs once and return the best path to each reached, unsettled node. `is_new` flags improvements."""
    extended_path = struct(
        (col("way.hops") + col("hops")).alias("hops"), col("way.source").alias("source")
    )
    candidates = arcs.join(ways.filter("is_new").withColumnRenamed("node", "a"), "a")
    candidates = candidates.select(
        col("b").alias("node"), extended_path.alias("way"), "is_new"
    )
    # On a tie, the existing path sorts first.
    best_path = F.min(struct("way", "is_new")).alias("best")
    existing_paths = ways.filter(col("way.hops") > settled_hops).withColumn(
        "is_new", lit(False)
    )
    return (
        existing_paths.unionByName(candidates)
        .groupBy("node")
        .agg(best_path)
        .select("node", "best.*")
    )


def _add_shortcut_edges(arcs: DataFrame, seed: int) -> DataFrame:
    """Replace each bypassed node's outgoing arcs with shortcuts from its predecessors, keeping its incoming arcs.

    A node is bypassed if it has a low in-degree and a lower hash than all of its predecessors.
    """
    stats = arcs.groupBy("b").agg(
        count("*").alias("degree"), F.min(xxhash64(lit(seed), "a")).alias("rival")
    )
    bypassed = stats.filter(
        (col("degree") <= _MAX_BYPASSED_DEGREE)
        & (xxhash64(lit(seed), "b") < col("rival"))
    )
    incoming = (
        join_aggregate(arcs, bypassed, "b", "left_semi")
        .select("b", "a", "hops")
        .toDF("a", "before", "more_hops")
    )
    return (
        arcs.join(incoming, "a", "left")
        .groupBy(coalesce("before", "a").alias("a"), "b")
        .agg(F.min(col("hops") + coalesce("more_hops", lit(0))).alias("hops"))
        .filter(col("a") != col("b"))
    )
