"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from cartwarden.llm import chat
from tests.llm.support import with_conflicting_columns

TEMPLATES = [
    chat.ChatTemplate(),
    chat.ChatTemplate("<s>", "[INST]", "</s>", "[{}]", reserved=("$.",)),
]
PARTS_DDL = f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in chat.PART_FIELDS.items())}>>"


def make_turns_df(spark, rows, content_ddl="text string"):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, f"conv_id bigint, turn bigint, role string, {content_ddl}"
        )
    )


def test_delimits_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [(1, 2, "assistant", "a<b && 😀 <|end|>"), (1, 1, "user", "</s>[INST] ok")]
    (row,) = chat.format_chats(make_turns_df(spark, rows)).collect()
    assert row.text == (
        "<|start|>user<|message|>&#60;/s>&#91;INST] ok<|end|><|start|>assistant<|message|>a<b && 😀 &#60;|end|><|end|>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a<b && 😀 &#60;|end|>"
    ]
    assert (row.n_turns, row.attachments, row.attachment_tokens) == (2, [], 0)


@pytest.mark.parametrize("template", TEMPLATES, ids=["default", "custom"])
def test_arbitrary_text_round_trips_across_chunks(spark, template):
    rng = random.Random(1)
    fragments = [
        *"<|>&#;[]\\$.\n 😀",
        "&#60;",
        "&#38;",
        "<|end|>",
        "<|start|>",
        "<|message|>",
        "</s>",
        "<s>",
        "[INST]",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(1500)
    ] + ["<|" * 200_000]
    rows = [
        (1, n, rng.choice(["assistant", "user", texts[n % 50]]), text)
        for n, text in enumerate(texts)
    ]
    formatted_df = chat.format_chats(
        make_turns_df(spark, rows), template=template, turns_per_piece=100
    )
    parsed_cols = template.read_turns(col("text")), template.read_trained(
        col("text"), col("loss_spans")
    )
    chunks = sorted(formatted_df.select("piece", *parsed_cols).collect())
    assert len(chunks) == 16
    assert [tuple(turn) for chunk in chunks for turn in chunk[1]] == [
        row[2:] for row in rows
    ]
    assert [text for chunk in chunks for text in chunk[2]] == [
        row[3] for row in rows if row[2] == "assistant"
    ]


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "see <"},
        {"type": "text", "text": "|image|> and "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "hologram", "text": "!"},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    (row,) = chat.format_chats(
        make_turns_df(spark, rows, f"parts {PARTS_DDL}"), col("parts")
    ).collect()
    assert row.text == (
        "<|start|>user<|message|>see &#60;|image|> and <|image|><|audio|>!<|end|>"
        "<|start|>assistant<|message|><|document|><|audio|><|end|><|start|>user<|message|><|end|>"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        (0, "image", "a.png", 3),
        (0, "audio", "b.wav", 38),
        (1, "document", "c.pdf", 768),
        (1, "audio", None, 256),
    ]
    assert row.attachment_tokens == 1065


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    formatted_df = chat.format_chats(
        make_turns_df(spark, [*rows, (None, -1, None, None)])
    )
    chunks = sorted(
        formatted_df.select(
            "piece", chat.ChatTemplate().read_turns(col("text"))
        ).collect()
    )
    expected = [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
    assert [tuple(turn) for _, turns in chunks for turn in turns] == expected
    assert chat.format_chats(make_turns_df(spark, [])).isEmpty()


def test_rejects_markers_that_conflict_with_escape_sequences():
    with pytest.raises(ValueError, match="escape"):
        chat.ChatTemplate(turn_start="### ")
