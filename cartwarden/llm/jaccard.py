"""Exact Jaccard similarity self-join of documents over word shingles, using prefix trees.

1. Documents with identical shingle sets are deduplicated, and a prefix filter prunes those that overlap too little
   with the rest of the corpus to match anything (Chaudhuri et al., 2006; Wang, Li and Feng, 2012).
2. The remaining sets are sorted in a global shingle order, rarest first, and sets with overlapping prefixes are
   partitioned into *tiles* of bounded size.
3. Each tile is indexed in a trie and self-joined. When a group spans several tiles, its most typical set (the
   centre) is replicated to all of them, which usually connects the whole group in linear time.
4. When sets in different tiles share a prefix shingle and are not yet connected, one probes the other's trie.

No step drops a link that would change the result, and no step enumerates all pairs in a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartwarden.llm import arrays
from cartwarden.llm.set_trie import SetTrie
from cartwarden.llm.shingles import build_shingle_sets
from cartwarden.llm.staging import staged
from cartwarden.operators.graph import connected_components
from cartwarden.operators.joins import join_aggregate
from cartwarden.workspace import Scratch, materialize

_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Similarity:
    """Join settings. Two documents are linked if their shingle sets have Jaccard similarity of at least `threshold`.

    A tile holds about `tile_sets` sets or `tile_shingles` shingles. These only affect partitioning, not the result.
    """

    words_per_shingle: int = 5
    threshold: Fraction = Fraction(4, 5)
    tile_sets: int = 128
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be a Fraction above 0 and at most 1, not {self.threshold!r}"
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Cluster documents (doc_id, text) by similarity and return (doc_id, n_shingles, component_id) for each.

    `component_id` is the smallest id in the document's connected component. `count_links` adds `n_links`, the exact
    number of documents it links to. This requires every comparison within a group of near-duplicates, so unlike
    clustering alone it is quadratic in the group size.

    Text that is null or has no words has no shingles and no links. Rows with a null id are dropped, rows sharing an
    id are assumed to be duplicates and produce one row, and other columns are ignored. Texts are never truncated,
    the threshold is inclusive, and empty input returns no rows.
    """
    docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )
    with staged(docs.sparkSession) as scratch:
        screened_docs = _screen_candidates(docs, similarity, scratch)
        candidates = screened_docs.filter(
            col("may_link") & (col("doc_id") == col("representative"))
        )
        sets = _build_ordered_sets(
            docs.join(candidates.select("doc_id", "copies"), "doc_id"),
            similarity,
            scratch,
        )
        tile_components = scratch.keep(
            _join_within_tiles(
                _assign_tiles(sets, similarity, scratch), similarity.threshold
            )
        )
        cross_tile_links = scratch.keep(
            _join_across_tiles(
                sets.join(tile_components, "doc_id"), similarity, count_links, scratch
            )
        )

        components = _resolve_component_ids(
            tile_components, connected_components(cross_tile_links), scratch
        )
        if count_links:
            link_counts = (
                tile_components.unionByName(cross_tile_links, allowMissingColumns=True)
                .groupBy("doc_id")
                .sum("n_links")
            )
            components = components.join(
                link_counts.toDF("doc_id", "n_links"), "doc_id"
            )
        clustered_docs = screened_docs.join(
            components.withColumnRenamed("doc_id", "representative"),
            "representative",
            "left",
        )
        component_id = when(
            col("n_shingles") > 0, coalesce("least_id", "representative")
        ).otherwise(col("doc_id"))
        columns = ["doc_id", "n_shingles", component_id.alias("component_id")]
        if count_links:
            n_links = coalesce("n_links", lit(0)) + col("copies") - 1
            columns.append(
                when(col("n_shingles") > 0, n_links).otherwise(0).alias("n_links")
            )
        return materialize(clustered_docs.select(*columns), "similar-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop documents linked directly or transitively to a smaller id, leaving the remaining rows unchanged.

    Rows are also deduplicated by id. All rows with a null id are kept.
    """
    duplicates = cluster_near_duplicates(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    has_id = col("doc_id").isNotNull()
    deduplicated = (
        docs.filter(has_id)
        .join(duplicates.select("doc_id"), "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return docs.filter(~has_id).unionByName(deduplicated)


def _screen_candidates(
    docs: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Group identical sets and evaluate the prefix filter, returning (doc_id, n_shingles, representative, copies, may_link)."""
    with Scratch(docs.sparkSession) as local_scratch:
        profiles = local_scratch.keep(_build_set_profiles(docs, similarity))
        by_shingle = profiles.select(
            "doc_id", explode("prefix").alias("shingle")
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        ).filter(col("holders") == 1)
        unshared_counts = singletons.groupBy("doc_id").agg(count("*").alias("unshared"))

        deduplicated = profiles.groupBy("doc_id").agg(
            F.max(struct("digest", "n_shingles", "max_unshared")).alias("profile")
        )
        doc_profiles = deduplicated.select("doc_id", "profile.*")
        digest_groups = doc_profiles.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), count("*").alias("copies")
        )
        members = join_aggregate(
            doc_profiles.join(unshared_counts, "doc_id", "left"),
            digest_groups,
            "digest",
        )
        may_link = (coalesce("unshared", lit(0)) <= col("max_unshared")).alias(
            "may_link"
        )
        return scratch.keep(
            members.select("doc_id", "n_shingles", "representative", "copies", may_link)
        )


def _build_set_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each set's size, digest, prefix in hash order, and the maximum number of unshared prefix shingles.

    If two sets must have `overlap` shingles in common, the first k of those lie within the first
    size - overlap + k of each. Here k is an eighth of the overlap, so one boilerplate phrase can't pass the filter.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * numerator // denominator)

    def prefix_extension(sizes: np.ndarray) -> np.ndarray:
        return -(-min_overlap(sizes) // 8)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            shingles, offsets = build_shingle_sets(
                batch["text"], similarity.words_per_shingle
            )
            sizes = np.diff(offsets)
            prefix_lengths = sizes - min_overlap(sizes) + prefix_extension(sizes)
            prefixes = _to_list_array(
                shingles[arrays.expand_ranges(offsets[:-1], prefix_lengths)],
                arrays.lengths_to_offsets(prefix_lengths),
            )
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            # The smallest set that could match has the shortest prefix extension.
            max_unshared = prefix_lengths - prefix_extension(min_overlap(sizes))
            base_columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "max_unshared": max_unshared,
            }
            yield pa.record_batch(
                {**base_columns, "digest": digests, "prefix": prefixes}
            )

    schema = "doc_id bigint, n_shingles bigint, max_unshared bigint, digest binary, prefix array<bigint>"
    return docs.mapInArrow(profile_batches, schema)


def _build_ordered_sets(
    candidates: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return (doc_id, copies, size, tokens) for sets with enough overlap. Tokens are the shared shingles, rarest first."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            shingles = _to_list_array(
                *build_shingle_sets(batch["text"], similarity.words_per_shingle)
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    texts = candidates.groupBy("doc_id", "copies").agg(F.max("text").alias("text"))
    with Scratch(candidates.sparkSession) as local_scratch:
        sets = local_scratch.keep(
            texts.mapInArrow(
                shingle_batches, "doc_id bigint, copies bigint, shingles array<bigint>"
            )
        )
        doc_shingles = sets.select(
            "doc_id", "copies", F.size("shingles").alias("size"), "shingles"
        )
        doc_shingles = doc_shingles.withColumn("shingle", explode("shingles")).drop(
            "shingles"
        )
        frequencies = local_scratch.keep(
            doc_shingles.groupBy("shingle").count().filter(col("count") > 1)
        )
        # The top byte of a token is its log-scaled frequency, so sorting numerically gives the global order.
        token = shiftleft(floor(2 * log2("count")), 56) + shiftrightunsigned(
            "shingle", 8
        )
        tokens = sort_array(collect_list(token)).alias("tokens")
        ordered_sets = (
            doc_shingles.join(frequencies, "shingle")
            .groupBy("doc_id", "copies", "size")
            .agg(tokens)
        )
        return scratch.keep(
            ordered_sets.filter(_prefix_length(similarity.threshold) > 0)
        )


def _prefix_length(overlap_ratio: Fraction) -> Column:
    """Return the prefix length that must contain a common token if a set shares `overlap_ratio` of its shingles with another."""
    return (
        F.size("tokens")
        - ceil(
            col("size").cast("bigint")
            * overlap_ratio.numerator
            / overlap_ratio.denominator
        ).cast("int")
        + 1
    )


def _explode_prefix_tokens(overlap_ratio: Fraction) -> Column:
    return explode(
        F.slice("tokens", 1, greatest(_prefix_length(overlap_ratio), lit(0)))
    ).alias("token")


def _assign_tiles(
    sets: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Assign each set to a tile (leader, part), adding its group's tile count (`parts`) and `centre`.

    A set's leader is the smallest id it shares a prefix token with. The centre is replicated to every tile in its group.
    """
    threshold = similarity.threshold
    # The smaller of two similar sets has a higher overlap ratio, so one side can use a shorter prefix.
    short_prefixes = sets.select(
        "doc_id", _explode_prefix_tokens(2 * threshold / (1 + threshold))
    )
    leaders = short_prefixes.groupBy("token").agg(F.min("doc_id").alias("leader"))
    candidate_leaders = join_aggregate(
        sets.select("doc_id", _explode_prefix_tokens(threshold)), leaders, "token"
    )
    # The centre has the fewest unshared shingles; ties go to the set whose rarest token is most frequent.
    centre_rank = struct(
        F.size("tokens") - col("size"), col("tokens")[0], "doc_id"
    ).alias("typical")
    set_stats = sets.select("doc_id", F.size("tokens").alias("length"), centre_rank)
    group_members = scratch.keep(
        candidate_leaders.groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
        .join(set_stats, "doc_id")
    )

    required_tiles = ceil(
        greatest(
            count("*") / similarity.tile_sets,
            F.sum("length") / similarity.tile_shingles,
        )
    )
    num_parts = least(required_tiles, count("*")).alias("parts")
    groups = group_members.groupBy("leader").agg(
        num_parts, F.max("typical")["doc_id"].alias("centre")
    )
    primary_part = pmod(xxhash64("doc_id"), "parts")
    target_parts = when(
        col("doc_id") == col("centre"), _index_range("parts")
    ).otherwise(array(primary_part))
    grouped_sets = sets.join(
        join_aggregate(group_members.select("doc_id", "leader"), groups, "leader"),
        "doc_id",
    )
    return grouped_sets.withColumn("part", explode(target_parts)).withColumn(
        "is_guest", col("part") != primary_part
    )


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


class _TileMember(NamedTuple):
    """A shingle set in a tile. `is_guest` marks a set replicated from another tile.

    `label` is the group's centre before the within-tile join, and the set's component afterwards.
    """

    leader: int
    part: int
    is_guest: bool
    doc_id: int
    parts: int
    label: int
    copies: int
    size: int
    tokens: np.ndarray


def _join_within_tiles(tiled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each tile, returning each set's tile, its `component` within its group, and its in-tile link count."""

    def join_tile(tile: Iterator[_TileMember]) -> Iterator[tuple]:
        members = list(tile)
        tokens = [member.tokens for member in members]
        sizes = [member.size for member in members]
        adjacency = SetTrie(tokens, sizes, threshold).similar(tokens, sizes)
        np.fill_diagonal(adjacency, False)
        doc_ids = np.array([member.doc_id for member in members])
        centre = members[0].label
        components = doc_ids.copy()
        for index, match_mask in enumerate(adjacency):
            if len(
                other_components := set(components[match_mask].tolist())
                - {components[index]}
            ):
                components[np.isin(components, list(other_components))] = components[
                    index
                ]
        # The centre is in every tile of its group, so using its id as the label merges components across tiles.
        components[components == components[doc_ids == centre]] = centre
        n_links = adjacency @ np.array(
            [0 if member.is_guest else member.copies for member in members]
        )
        for member, component, link_count in zip(
            members, components.tolist(), n_links.tolist()
        ):
            if not member.is_guest:
                yield member.doc_id, member.leader, member.part, member.parts, component, link_count

    columns = ["doc_id", "leader", "part", "parts", "component", "n_links"]
    return _apply_per_tile(
        tiled_sets.withColumnRenamed("centre", "label"), join_tile, columns
    )


def _join_across_tiles(
    tiled_sets: DataFrame,
    similarity: Similarity,
    find_all_links: bool,
    scratch: Scratch,
) -> DataFrame:
    """Return (doc_id, n_links, a, b): a set's link counts in each tile it probes, and the components those links connect."""
    threshold = similarity.threshold

    def join_tile(tile: Iterator[_TileMember]) -> Iterator[tuple]:
        indexed_sets: list[_TileMember] = []
        for is_probe, members in groupby(tile, attrgetter("is_guest")):
            if not is_probe:
                indexed_sets = list(members)
            elif indexed_sets:
                yield from _probe_tile(indexed_sets, members, threshold)

    routes = scratch.keep(
        _route_to_groups(tiled_sets, threshold, find_all_links, scratch)
    )
    # Salt heavily probed groups: split the probe side into buckets and replicate the tile for each bucket.
    bucket_counts = routes.groupBy("leader").agg(
        ceil(count("*") / similarity.tile_sets).alias("parties")
    )
    build_side = join_aggregate(tiled_sets, bucket_counts, "leader").withColumn(
        "party", explode(_index_range("parties"))
    )
    source_sets = tiled_sets.drop("parts").withColumnsRenamed(
        {"leader": "own_leader", "part": "own_part"}
    )
    probe_side = (
        source_sets.join(join_aggregate(routes, bucket_counts, "leader"), "doc_id")
        .withColumn("part", explode(_index_range("parts")))
        .filter((col("leader") != col("own_leader")) | (col("part") != col("own_part")))
        .withColumns(
            {"party": pmod(F.hash("doc_id"), "parties"), "is_guest": lit(True)}
        )
    )
    members = build_side.withColumn("is_guest", lit(False)).unionByName(
        probe_side, allowMissingColumns=True
    )
    salted_part = col("part") * col("parties") + col("party")
    members = members.withColumns({"part": salted_part, "label": col("component")})
    return _apply_per_tile(members, join_tile, ["doc_id", "n_links", "a", "b"])


def _route_to_groups(
    tiled_sets: DataFrame, threshold: Fraction, find_all_links: bool, scratch: Scratch
) -> DataFrame:
    """Return (doc_id, leader, parts) for the groups each set must probe because they contain one of its prefix tokens.

    Unless `find_all_links` is set, the component with the most occurrences of a token does not probe for it: its
    members are already connected, and every other set with that token probes them.
    """
    postings = tiled_sets.select(
        "doc_id", "leader", "parts", "component", _explode_prefix_tokens(threshold)
    )
    spans_tiles = (F.min("leader") != F.max("leader")) | (F.max("parts") > 1)
    needs_probe = spans_tiles & (
        (F.min("component") != F.max("component")) | lit(find_all_links)
    )
    probe_tokens = (
        postings.groupBy("token").agg(needs_probe.alias("is_open")).filter("is_open")
    )
    probe_postings = postings = scratch.keep(
        join_aggregate(postings, probe_tokens, "token", "left_semi")
    )
    if not find_all_links:
        component_counts = postings.groupBy("token", "component").count()
        top_components = component_counts.groupBy("token").agg(
            F.max(struct("count", "component"))["component"].alias("stays")
        )
        probe_postings = join_aggregate(postings, top_components, "token").filter(
            col("component") != col("stays")
        )

    only_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("only_component")
    groups = postings.groupBy("token", "leader", "parts").agg(only_component)
    candidate_routes = join_aggregate(
        probe_postings.select("doc_id", "component", "token"), groups, "token"
    )
    routes = candidate_routes.filter(
        ~col("component").eqNullSafe(col("only_component")) | lit(find_all_links)
    )
    return routes.select("doc_id", "leader", "parts").distinct()


def _probe_tile(
    indexed_sets: list[_TileMember],
    probe_sets: Iterator[_TileMember],
    threshold: Fraction,
) -> Iterator[tuple]:
    """Yield one row per probe set and matched component. Components connected by an earlier probe count as one."""
    trie = SetTrie(
        [member.tokens for member in indexed_sets],
        [member.size for member in indexed_sets],
        threshold,
    )
    components = np.array([member.label for member in indexed_sets])
    copies = np.array([member.copies for member in indexed_sets])
    while batch := list(islice(probe_sets, _ROWS_PER_BATCH)):
        for probe, match_mask in zip(
            batch,
            trie.similar(
                [member.tokens for member in batch], [member.size for member in batch]
            ),
        ):
            matched_components = sorted(set(components[match_mask].tolist()))
            for component in matched_components:
                yield probe.doc_id, int(
                    copies[match_mask & (components == component)].sum()
                ), probe.label, component
            if len(matched_components) > 1:
                components[np.isin(components, matched_components)] = (
                    matched_components[0]
                )


def _apply_per_tile(members: DataFrame, join_fn, columns: list[str]) -> DataFrame:
    """Stream each tile's members, `is_guest` rows last, through `join_fn`, which yields rows of integers."""

    def read_members(batch: pa.RecordBatch) -> Iterator[_TileMember]:
        *scalar_columns, token_lists = batch.columns
        tokens = np.split(
            token_lists.flatten().to_numpy(),
            np.cumsum(token_lists.value_lengths().to_numpy())[:-1],
        )
        return map(
            _TileMember, *(column.to_pylist() for column in scalar_columns), tokens
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            (member for batch in batches for member in read_members(batch)),
            attrgetter("leader", "part"),
        )
        rows = (row for _, tile in tiles for row in join_fn(tile))
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*batch_rows)], columns
            )

    by_tile = members.select(*_TileMember._fields).repartition("leader", "part")
    sorted_members = by_tile.sortWithinPartitions(
        "leader", "part", "is_guest", "doc_id"
    )
    return sorted_members.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in columns)
    )


def _resolve_component_ids(
    tile_components: DataFrame, merges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return (doc_id, least_id): the smallest id in each set's component after merging components across tiles."""
    merge_mapping = merges.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    resolved = tile_components.join(merge_mapping, "component", "left").select(
        "doc_id", coalesce("merged", "component").alias("whole")
    )
    resolved = scratch.keep(resolved)
    return join_aggregate(
        resolved,
        resolved.groupBy("whole").agg(F.min("doc_id").alias("least_id")),
        "whole",
    ).drop("whole")


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
