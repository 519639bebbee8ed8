"""Formatting multimodal conversations as training text with a loss mask, in built-in functions only.

A turn's content is a list of typed parts. Visitors flatten it: text is escaped, and every image, audio clip or
document becomes a placeholder, with a record of where the attachment is and how many tokens it will expand to.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

ATTACHMENT_TYPES = ("image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_ESCAPE = "&#"


def part(kind: str, **values: Column) -> Column:
    """A content part of one type, such as `part("image", uri=..., width=..., height=...)`."""
    if unknown := values.keys() - PART_FIELDS.keys():
        raise ValueError(f"parts have no field {', '.join(sorted(unknown))}")
    values["type"] = lit(kind)
    return struct(
        *(
            values.get(name, lit(None)).cast(to).alias(name)
            for name, to in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Builds one expression from a case per type of part. A part of null or unknown type is visited as text."""

    def visit(self, content: Column) -> Column:
        return (
            when(content["type"] == "image", self.image(content))
            .when(content["type"] == "audio", self.audio(content))
            .when(content["type"] == "document", self.document(content))
            .otherwise(self.text(content))
        )

    @abstractmethod
    def text(self, content: Column) -> Column: ...

    @abstractmethod
    def image(self, content: Column) -> Column: ...

    @abstractmethod
    def audio(self, content: Column) -> Column: ...

    @abstractmethod
    def document(self, content: Column) -> Column: ...


@dataclass(frozen=True)
class ChatTemplate(PartVisitor):
    """The markers of a turn and the placeholders of attachments. As a visitor, it gives a part's formatted text.

    Where a role or text holds a marker, a placeholder or one of the `reserved` strings of other templates, its
    first character is written as a numeric reference: `</s>` becomes `&#60;/s>`. So content can't forge a turn,
    `unescape` restores it exactly, and ordinary text stays as it is.
    """

    turn_start: str = "<|start|>"
    role_end: str = "<|message|>"
    turn_end: str = "<|end|>"
    placeholder: str = "<|{}|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self._controls():
            if control != _ESCAPE and not re.fullmatch(r"[^&#;0-9][^&]*", control):
                raise ValueError(
                    f"the control string {control!r} can't be told from an escape"
                )

    def text(self, content: Column) -> Column:
        return self.escape(content["text"])

    def image(self, content: Column) -> Column:
        return lit(self.placeholder.format("image"))

    def audio(self, content: Column) -> Column:
        return lit(self.placeholder.format("audio"))

    def document(self, content: Column) -> Column:
        return lit(self.placeholder.format("document"))

    def escape(self, text: Column) -> Column:
        """A control string that is cut off by the end of the text is escaped too: the next part could finish it."""
        text = coalesce(text, lit(""))
        for lead in self._leads():
            rests = [control[1:] for control in self._controls() if control[0] == lead]
            cut_off = sorted(
                {
                    re.escape(rest[:length]) + r"\z"
                    for rest in rests
                    for length in range(len(rest))
                }
            )
            pattern = (
                f"{re.escape(lead)}(?={'|'.join([*map(re.escape, rests), *cut_off])})"
            )
            text = regexp_replace(text, pattern, f"{_ESCAPE}{ord(lead)};")
        return text

    def unescape(self, text: Column) -> Column:
        for lead in reversed(self._leads()):
            text = replace(text, lit(f"{_ESCAPE}{ord(lead)};"), lit(lead))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """The (role, text) of each turn of a formatted text, unescaped. Placeholders stay in the text."""

        def read(turn: Column) -> Column:
            halves = split(
                substr(turn, lit(len(self.turn_start) + 1)), re.escape(self.role_end), 2
            )
            return struct(
                self.unescape(halves[0]).alias("role"),
                self.unescape(halves[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), read
        )

    def read_trained(self, formatted: Column, loss_spans: Column) -> Column:
        """The unescaped text under each span of the loss mask."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )

    def _controls(self) -> list[str]:
        placeholders = map(self.placeholder.format, ATTACHMENT_TYPES)
        return [
            _ESCAPE,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        ]

    def _leads(self) -> list[str]:
        return list(dict.fromkeys(control[0] for control in self._controls()))


@dataclass(frozen=True)
class TokenCosts(PartVisitor):
    """Visits a part for the tokens that its placeholder expands to. A size that is no positive number is unknown."""

    patch_pixels: int = 28
    per_second: int = 25
    per_page: int = 256
    if_unknown: int = 256

    def text(self, content: Column) -> Column:
        return lit(0)

    def image(self, content: Column) -> Column:
        across, down = (
            _parse_size(content[side] / self.patch_pixels)
            for side in ("width", "height")
        )
        return coalesce(across * down, lit(self.if_unknown))

    def audio(self, content: Column) -> Column:
        return coalesce(
            _parse_size(content["seconds"] * self.per_second), lit(self.if_unknown)
        )

    def document(self, content: Column) -> Column:
        return coalesce(
            _parse_size(content["pages"]) * self.per_page, lit(self.if_unknown)
        )


def format_chats(
    turns: DataFrame,
    content: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    turns_per_piece: int = 256,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role). `content` is their array of parts, by default just the column `text`.

    Returns (conv_id, piece, n_turns, text, loss_spans, attachments, attachment_tokens). A conversation is cut
    every `turns_per_piece` turn numbers, so that an endless one neither fills a row nor lands in one task; its
    whole text is that of its pieces in order. `loss_spans` are the (start, length) of the trained roles' content
    in the piece's text, in code points from 0. `attachments` are (turn, type, uri, tokens), one per placeholder
    and in the same order.

    Null roles, texts, parts and contents are empty. Rows without a turn number come last, rows with the same
    number are ordered by role and text, and repeated rows are repeated turns. Null conv_ids form one
    conversation. No text is shortened, other columns are ignored, and an empty table gives no rows.
    """
    content = array(part("text", text=col("text"))) if content is None else content

    def record(attached: Column) -> Column:
        tokens = costs.visit(attached).cast("bigint").alias("tokens")
        return struct(
            "turn", attached["type"].alias("type"), attached["uri"].alias("uri"), tokens
        )

    attachments = transform(
        F.filter(content, lambda each: each["type"].isin(*ATTACHMENT_TYPES)), record
    )
    flat = turns.select(
        "conv_id",
        coalesce(floor(col("turn") / turns_per_piece), lit(2**63 - 1)).alias("piece"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        concat(
            lit(template.turn_start),
            template.escape(col("role")),
            lit(template.role_end),
        ).alias("head"),
        concat_ws("", transform(content, lambda each: template.visit(each))).alias(
            "body"
        ),
        coalesce(attachments, array()).alias("attachments"),
    )

    in_order = Window.partitionBy("conv_id", "piece").orderBy(
        asc_nulls_last("turn"), "role", "body", "attachments"
    )
    formatted = concat("head", "body", lit(template.turn_end))
    end = F.sum(F.length(formatted)).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body_start = (col("end") - len(template.turn_end) - F.length("body")).cast("int")
    span = struct(body_start.alias("start"), F.length("body").alias("length"))
    loss_span = when(col("role").isin(*template.trained_roles), span)
    placed = struct(
        "end", formatted.alias("text"), loss_span.alias("loss_span"), "attachments"
    )
    all_turns = sort_array(collect_list(placed)).alias("all")
    pieces = flat.withColumn("end", end).groupBy("conv_id", "piece").agg(all_turns)

    attached = flatten("all.attachments")
    return pieces.select(
        "conv_id",
        "piece",
        F.size("all").cast("bigint").alias("n_turns"),
        array_join("all.text", "").alias("text"),
        array_compact("all.loss_span").alias("loss_spans"),
        attached.alias("attachments"),
        aggregate(attached["tokens"], lit(0).cast("bigint"), lambda a, b: a + b).alias(
            "attachment_tokens"
        ),
    )


def _parse_size(size: Column) -> Column:
    return when((size > 0) & (size < 2**31), ceil(size))
