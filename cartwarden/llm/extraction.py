"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable: a long advert can outscore a short article. Pages on the same host share
templates, so each page scores its containers and votes for the tag-and-class path of the highest-scoring one. Votes
are aggregated per host, and a second pass extracts each page's text from the best consensus path it contains.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from cartwarden.llm import arrays
from cartwarden.llm.page_outline import Outline, parse_outline
from cartwarden.workspace import Scratch, materialize

# A parent inherits this fraction of its children's scores, so it only wins when the text spans several children.
_PARENT_SCORE_DECAY = 0.7
# Semantic content tags are instead scored on all their text, without decay, using these weights.
_CONTENT_TAG_WEIGHTS = {"article": 1.5, "main": 1.1}
_PATH_SEPARATOR = " > "
_MIN_VOTES = 2
# A page's vote, hashes of the selected text and the full page text, and every path in the page.
_VOTE_SCHEMA = pa.struct(
    {
        "path": pa.string(),
        "own_id": pa.int64(),
        "is_sole": pa.bool_(),
        "text_hash": pa.int64(),
        "page_hash": pa.int64(),
        "candidates": pa.list_(
            pa.struct({"path_id": pa.int64(), "contends": pa.bool_()})
        ),
    }
)


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return (page_id, url, text, path, by_consensus) for every row of `pages` (page_id, url, html).

    `text` is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments. Character references are decoded, whitespace and line breaks within a block collapse to one space, and
    blocks are joined by a newline. `path` is where the text was found. An article that spans several containers at
    one path is extracted from all of them, in document order. A page with no host, or with none of its host's
    consensus paths, falls back to its own highest-scoring container.

    Null or empty html yields empty text, duplicate rows are preserved, and other columns are ignored. Pages are
    never truncated, and empty input returns no rows. `paths` may be a precomputed result of `find_consensus_paths`.
    """
    with Scratch(pages.sparkSession) as scratch:
        votes = scratch.keep(_compute_path_votes(pages))
        # Materialized tables have a known size, so Spark can broadcast small ones and split skewed keys otherwise.
        paths = scratch.keep(_aggregate_votes(votes) if paths is None else paths)
        disputed_pages = materialize(
            _find_disputed_pages(votes, paths), "disputed-pages"
        )
    pages_with_winners = pages.select("page_id", "url", "html", _page_key()).join(
        disputed_pages, "page_key", "left"
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "html"):
            texts, text_paths, by_consensus = zip(
                *map(
                    _extract_page_text,
                    _decode_pages(batch["html"]),
                    batch["winners"].to_pylist(),
                )
            )
            passthrough = {"page_id": batch["page_id"], "url": batch["url"]}
            yield pa.record_batch(
                {
                    **passthrough,
                    "text": texts,
                    "path": text_paths,
                    "by_consensus": by_consensus,
                }
            )

    schema = (
        pages.select("page_id", "url")
        .schema.add("text", "string")
        .add("path", "string")
    )
    return pages_with_winners.select("page_id", "url", "html", "winners").mapInArrow(
        extract_batches, schema.add("by_consensus", "boolean")
    )


def find_consensus_paths(pages: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    """Return (host, path_id, path, votes, share, is_sole, is_fixture) for paths with at least `min_votes` on a host.

    A host may have any number of templates, and therefore of paths. Pages without text or a host don't vote.
    `share` is the path's votes divided by the number of pages where it was eligible. `is_sole` means most pages
    voting for the path have only one non-empty container there, so it is not reused for layout. `is_fixture` marks
    boilerplate, such as a site-wide advert: the voting pages differ but all have the same text at that path.
    """
    return _aggregate_votes(_compute_path_votes(pages), min_votes)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    return nullif(
        lower(
            regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
        ),
        lit(""),
    )


def _decode_pages(markup: pa.Array) -> list[str]:
    return [
        (page or b"").decode(errors="replace")
        for page in markup.cast(pa.large_binary()).to_pylist()
    ]


def _page_key() -> Column:
    """Build a join key from the host and HTML, which determine the extracted text. Page ids may be null or duplicated."""
    return unhex(
        sha2(concat_ws(" ", coalesce(extract_host("url"), lit("")), "html"), 256)
    ).alias("page_key")


def _compute_path_votes(pages: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_VOTE_SCHEMA))
    def compute_votes(markup: pa.Array) -> pa.Array:
        outlines = (
            parse_outline(page)
            for chunk in arrays.iter_text_slices(markup)
            for page in _decode_pages(markup[chunk])
        )
        return pa.array(map(_compute_page_vote, outlines), _VOTE_SCHEMA)

    votes = pages.select(
        _page_key(),
        extract_host("url").alias("host"),
        compute_votes("html").alias("ballot"),
    )
    return votes.select("page_key", "host", "ballot.*")


def _aggregate_votes(votes: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    is_vote = (col("path_id") == col("own_id")) & col("host").isNotNull()

    def is_constant_across_votes(column: str) -> Column:
        return F.min(when(is_vote, col(column))) == F.max(when(is_vote, col(column)))

    by_path = votes.select("*", inline("candidates")).groupBy("host", "path_id")
    return by_path.agg(
        F.min(when(is_vote, col("path"))).alias("path"),
        count_if(is_vote).alias("votes"),
        try_divide(count_if(is_vote), count_if("contends")).alias("share"),
        (2 * count_if(is_vote & col("is_sole")) > count_if(is_vote)).alias("is_sole"),
        (
            is_constant_across_votes("text_hash")
            & ~is_constant_across_votes("page_hash")
        ).alias("is_fixture"),
    ).where(col("votes") >= max(min_votes, 1))


def _find_disputed_pages(votes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return (page_key, winners), where `winners` lists the consensus paths in the page and may be empty.

    A page is omitted if its only consensus path is the single container it voted for. Keeping the result small
    lets Spark broadcast it for larger inputs instead of shuffling the HTML.
    """
    settled_id = when(col("is_sole"), col("own_id")).alias("settled_id")
    candidates = votes.select(
        "page_key", "host", settled_id, explode("candidates.path_id").alias("path_id")
    )
    winner = when(
        col("votes").isNotNull(),
        struct("path", "path_id", "votes", "share", "is_sole", "is_fixture"),
    )
    by_page = (
        candidates.distinct()
        .join(paths, ["host", "path_id"], "left")
        .groupBy("page_key", "settled_id")
    )
    page_winners = by_page.agg(sort_array(collect_list(winner)).alias("winners"))
    return page_winners.where(
        ~col("winners.path_id").eqNullSafe(array("settled_id"))
    ).drop("settled_id")


def _compute_page_vote(page: Outline) -> tuple:
    if not page.blocks:
        return (
            None,
            None,
            False,
            None,
            None,
            [(path_id, False) for path_id in _group_by_path(page)],
        )
    best_index = _find_best_container(page)
    by_path = _group_by_path(page)
    best_path_id, best_matches = next(
        (path_id, matches)
        for path_id, matches in by_path.items()
        if best_index in matches
    )
    wrappers = _find_wrappers(page) - {best_index}
    candidates = [
        (path_id, not wrappers.issuperset(matches))
        for path_id, matches in by_path.items()
    ]
    hashes = _hash_text(_text(page, [best_index])), _hash_text(_text(page, [0]))
    return (
        _path(page, best_index),
        best_path_id,
        len(_filter_non_empty_containers(page, best_matches)) == 1,
        *hashes,
        candidates,
    )


def _extract_page_text(
    markup: str, winners: Sequence[dict] | None
) -> tuple[str, str, bool]:
    """Return (text, path, by_consensus). `winners` is None if the page's vote already matches the host consensus."""
    page = parse_outline(markup)
    best_index = _find_best_container(page)
    by_path = _group_by_path(page)
    if winners:
        winner = _select_consensus_path(page, best_index, by_path, winners)
        matches, is_sole = by_path[winner["path_id"]], winner["is_sole"]
    else:
        matches, is_sole = (
            next(matches for matches in by_path.values() if best_index in matches),
            False,
        )
    return (
        _text(page, _select_article_containers(page, matches, is_sole)),
        _path(page, matches[0]),
        winners != [],
    )


def _select_consensus_path(
    page: Outline,
    best_index: int,
    by_path: dict[int, list[int]],
    winners: Sequence[dict],
) -> dict:
    """Select the consensus path to extract a page's text from. Ties go to the path that sorts first.

    Boilerplate and wrapper-only paths rank lowest, just below paths with no text in this page. Among the rest, the
    page's own best path is chosen if no other has more votes. Otherwise vote share takes priority over vote count,
    so a rare template's path that wins wherever it occurs outranks a teaser at a common template's path.
    """
    _, scores = _score_containers(page)
    wrappers = _find_wrappers(page) - {best_index}
    max_votes = max(winner["votes"] for winner in winners)

    def rank(winner: dict) -> tuple:
        matches = by_path[winner["path_id"]]
        return (
            not winner["is_fixture"] and not wrappers.issuperset(matches),
            bool(_filter_non_empty_containers(page, matches)),
            best_index in matches and winner["votes"] == max_votes,
            winner["share"],
            winner["votes"],
            max(scores[index] for index in matches),
        )

    return max(winners, key=rank)


def _select_article_containers(
    page: Outline, matches: Sequence[int], is_sole: bool
) -> Sequence[int]:
    """Select which of the containers at one path make up the article.

    Sections are all included, however short, as are containers at a path that the host does not reuse for layout.
    Other containers may be layout columns or separate articles, so they are only all included if their combined
    score, or their parent's score, is at least the best individual score.
    """
    if len(matches) == 1:
        return matches
    decayed_scores, scores = _score_containers(page)
    best_index = max(matches, key=scores.__getitem__)
    container = page.containers[best_index]
    if container.tag == "section" or (is_sole and container.tag != "article"):
        return matches
    combined_score = max(
        scores[container.parent],
        _PARENT_SCORE_DECAY * sum(decayed_scores[index] for index in matches),
    )
    return matches if combined_score >= scores[best_index] else [best_index]


def _filter_non_empty_containers(page: Outline, indices: Sequence[int]) -> list[int]:
    return [
        index
        for index in indices
        if page.containers[index].end_block > page.containers[index].first_block
    ]


def _text(page: Outline, indices: Sequence[int]) -> str:
    containers = (page.containers[index] for index in indices)
    return "\n".join(
        block
        for container in containers
        for block in page.blocks[container.first_block : container.end_block]
    )


def _find_best_container(page: Outline) -> int:
    """Return the index of the highest-scoring container. Ties go to the first."""
    _, scores = _score_containers(page)
    return scores.index(max(scores))


def _score_containers(page: Outline) -> tuple[list[float], list[float]]:
    """Return the containers' depth-decayed text scores (plain minus link characters) and their final scores."""
    decayed_scores = [
        float(container.plain_chars - container.link_chars)
        for container in page.containers
    ]
    subtree_totals = decayed_scores.copy()
    for index in range(len(decayed_scores) - 1, 0, -1):
        parent = page.containers[index].parent
        decayed_scores[parent] += _PARENT_SCORE_DECAY * decayed_scores[index]
        subtree_totals[parent] += subtree_totals[index]

    def score(index: int) -> float:
        weight = _CONTENT_TAG_WEIGHTS.get(page.containers[index].tag)
        return weight * subtree_totals[index] if weight else decayed_scores[index]

    return decayed_scores, [score(index) for index in range(len(decayed_scores))]


def _path(page: Outline, index: int | None) -> str:
    steps = []
    while index is not None:
        steps.append(page.containers[index].step)
        index = page.containers[index].parent
    return _PATH_SEPARATOR.join(reversed(steps))


def _group_by_path(page: Outline) -> dict[int, list[int]]:
    """Group container indices by path hash, in document order. Building full path strings is quadratic in depth."""
    path_ids: dict[int | None, int] = {None: 0}
    by_path: dict[int, list[int]] = {}
    for index, container in enumerate(page.containers):
        path_ids[index] = _hash_text(f"{path_ids[container.parent]} {container.step}")
        by_path.setdefault(path_ids[index], []).append(index)
    return by_path


def _find_wrappers(page: Outline) -> set[int]:
    """Find containers whose text lies entirely in one child container. These are not eligible for votes."""
    spans = [
        (container.first_block, container.end_block) for container in page.containers
    ]
    parents = {
        index: page.containers[index].parent
        for index in _filter_non_empty_containers(page, range(1, len(spans)))
    }
    return {
        parent for index, parent in parents.items() if spans[index] == spans[parent]
    }


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - 2**63
