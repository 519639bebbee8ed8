"""License detection using sentence-matching rules (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalized and mapped to the ids of known license sentences. The
sequence of ids is then matched against ordered rules. Detection is therefore insensitive to line wrapping, comment
markers and punctuation, distinguishes licenses that differ by a single clause, and ignores licenses that are only
mentioned within an unrelated sentence.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from cartwarden.llm import arrays
from cartwarden.llm.licence_rules import (
    CATEGORIES,
    LICENCES,
    RULES,
    SENTENCE_PATTERNS,
    STATEMENT_PATTERN,
    Rule,
)

_FINDINGS_SCHEMA = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "form": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)
_SENTENCE_END = re.compile(r"[.!?:;](?!\S)")
_PRESERVED_BYTES = f"{string.ascii_letters}{string.digits}\n".encode()
_NORMALIZATION_TABLE = bytes(
    byte if byte in _PRESERVED_BYTES else ord(" ") for byte in range(256)
).lower()


def scan_licences(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Return (doc_id, licences, category, findings) for each row of `docs` (doc_id, text), without a shuffle.

    `licences` holds the sorted distinct SPDX ids, and `category` is their most restrictive category, or null if
    none are found. `findings` lists (licence, form, start, end) in text order, with zero-based code point offsets.
    Consecutive sentences of a rule may be separated by up to `max_gap` characters of unrecognized sentences.

    Null or empty texts have no findings, and long texts are not truncated. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    detector = LicenceDetector(max_gap)

    @arrow_udf(from_arrow_type(_FINDINGS_SCHEMA))
    def licence_findings(texts: pa.Array) -> pa.Array:
        raw_texts = (
            text
            for text_slice in arrays.iter_text_slices(texts)
            for text in texts[text_slice].cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [
                detector.findings((text or b"").decode(errors="replace"))
                for text in raw_texts
            ],
            _FINDINGS_SCHEMA,
        )

    findings_df = docs.select("doc_id", licence_findings("text").alias("findings"))
    licences_df = findings_df.withColumn(
        "licences", sort_array(array_distinct("findings.licence"))
    )
    return licences_df.select(
        "doc_id",
        "licences",
        _get_strictest_category(col("licences")).alias("category"),
        "findings",
    )


def _get_strictest_category(licences: Column) -> Column:
    def category_if_present(category: str) -> Column:
        licence_ids = [
            name for name, licence in LICENCES.items() if licence.category == category
        ]
        return when(arrays_overlap(licences, lit(licence_ids)), category)

    return coalesce(*map(category_if_present, reversed(CATEGORIES)))


class _Sentence(NamedTuple):
    id: str
    start: int
    end: int


class LicenceDetector:
    """Detects the licenses in a single text."""

    def __init__(self, max_gap: int):
        self._max_gap = max_gap
        # Each alternative ends in an empty capture group, whose index identifies the matched sentence.
        self._ids = [None, *SENTENCE_PATTERNS, *LICENCES]
        sentence_pattern = "|".join(
            f"{pattern}()" for pattern in SENTENCE_PATTERNS.values()
        )
        name_pattern = "|".join(
            f"(?:{licence.name})()" for licence in LICENCES.values()
        )
        combined_pattern = f"^(?:{sentence_pattern}|(?:{STATEMENT_PATTERN})(?:{name_pattern})(?: license)?)$"
        # Line breaks and abbreviations look like sentence boundaries, so a match may span several segments.
        self._known = re.compile(
            combined_pattern.replace(" ", r"\s++").encode(), re.MULTILINE
        )

    def findings(self, text: str) -> list[tuple[str, str, int, int]]:
        # These steps keep one byte per code point, so offsets can be mapped back to the original text.
        ascii_text = (
            _SENTENCE_END.sub("\n", text)
            .encode("ascii", "replace")
            .translate(_NORMALIZATION_TABLE)
        )
        raw = ascii_text.replace(b"licenc", b"licens").split(b"\n")
        normalized = [b" ".join(sentence.split()) for sentence in raw]
        matches = self._known.finditer(b"\n".join(normalized))
        matched_sentences = [
            _Sentence(self._ids[match.lastindex], *match.span()) for match in matches
        ]
        if not matched_sentences:
            return []

        raw_starts, normalized_starts = (
            list(accumulate((len(s) + 1 for s in sentences), initial=0))
            for sentences in (raw, normalized)
        )
        findings = []
        for rule, start, end in self._apply_rules(matched_sentences):
            first, last = (
                bisect_right(normalized_starts, position) - 1
                for position in (start, end)
            )
            indent = len(raw[first]) - len(raw[first].lstrip())
            findings.append(
                (
                    *rule[:2],
                    raw_starts[first] + indent,
                    raw_starts[last] + len(raw[last].rstrip()),
                )
            )
        return findings

    def _apply_rules(
        self, sentences: Sequence[_Sentence]
    ) -> Iterator[tuple[Rule, int, int]]:
        """Scan left to right, yielding the rule that matches the most sentences. Ties go to the earlier rule."""
        start = 0
        while start < len(sentences):
            ends = [self._end_of(rule, sentences, start) for rule in RULES]
            if (end := max(ends)) > start:
                yield RULES[ends.index(end)], sentences[start].start, sentences[
                    end - 1
                ].end
            start = max(end, start + 1)

    def _end_of(self, rule: Rule, sentences: Sequence[_Sentence], start: int) -> int:
        """Return the exclusive end index of the rule's match, or `start` if the rule doesn't match there."""
        index = start
        for expected_id in rule.sentences:
            is_match = index < len(sentences) and sentences[
                index
            ].id == expected_id.removesuffix("?")
            if is_match and (
                index == start
                or sentences[index].start - sentences[index - 1].end <= self._max_gap
            ):
                index += 1
            elif not expected_id.endswith("?"):
                return start
        return index
