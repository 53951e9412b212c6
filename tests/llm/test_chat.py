"""Round-trip tests for chat formatting. All turns are synthetic, and special tokens are injected deliberately."""

import random

import pytest
from pyspark.sql import functions as F

from lakedeps.llm import chat
from tests.comparison import collect_sorted

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items())


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows,
        f"conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<STRUCT<{PART_SCHEMA}>>",
    )


def make_text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def parse_formatted_chat(formatted) -> tuple[list[tuple], str]:
    columns = chat.parse_turns(F.col("text")), chat.extract_span_text(
        F.col("text"), F.col("loss_spans")
    )
    segments = formatted.orderBy("segment").select(*columns).collect()
    return [tuple(turn) for turns, _ in segments for turn in turns], "".join(
        loss_text for _, loss_text in segments
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 1_025, "height": 512}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 2.5}
    document = {"type": "document", "uri": "vet.pdf"}
    rows = [
        (
            1,
            1,
            "assistant",
            [*make_text_parts("a "), document, *make_text_parts(" cat")],
        ),
        (1, 0, "user", [*make_text_parts("see "), image, audio]),
    ]
    (row,) = chat.count_expanded_tokens(
        chat.format_conversations(make_turns_df(spark, rows), loss_on_end=True)
    ).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>see <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>a <|document|> cat<|im_end|>\n"
    )
    attachments = [(item.uri, item.tokens) for item in row.attachments]
    assert attachments == [("cat.png", 768), ("purr.wav", 75), ("vet.pdf", 512)]
    assert all(
        row.text.startswith(f"<|{item.type}|>", item.start) for item in row.attachments
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "a ",
        " cat",
        "<|im_end|>",
    ]
    assert row.expanded_tokens == 5 + 6 + 768 + 75 + 512


@pytest.mark.parametrize("segment_chars", [1 << 20, 500])
def test_escapes_special_tokens_and_splits_long_conversations_at_turn_boundaries(
    spark, segment_chars
):
    rng = random.Random(13)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "😀",
        "im_end",
        "<|image|>",
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
    ]
    texts = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    texts[7] = ["long " * 50_000]
    roles = [rng.choice(["assistant", "user", f"x{chat.ROLE_END}\n<"]) for _ in texts]
    rows = [
        (None, turn, role, make_text_parts(*parts))
        for turn, (role, parts) in enumerate(zip(roles, texts))
    ]
    formatted = chat.format_conversations(
        make_turns_df(spark, rows[::-1]), segment_chars=segment_chars
    )
    expected = [(role, "".join(parts)) for role, parts in zip(roles, texts)]
    assert parse_formatted_chat(formatted) == (
        expected,
        "".join(text for role, text in expected if role == "assistant"),
    )
    assert formatted.agg(F.max("n_turns")).first()[0] <= segment_chars / 30


def test_handles_nulls_tied_turn_numbers_and_duplicates(spark):
    rows = [
        (1, None, "user", make_text_parts("last")),
        (1, 0, None, None),
        (1, 2, "user", [None, *make_text_parts(None), {"type": "other", "text": "b"}]),
        (1, 2, "assistant", make_text_parts("twice")),
        (1, 2, "assistant", make_text_parts("twice")),
        (1, 2, "user", make_text_parts("a")),
    ]
    formatted = chat.format_conversations(
        make_turns_df(spark, rows).withColumn("text", F.lit("clash"))
    )
    expected = [
        ("", ""),
        *[("assistant", "twice")] * 2,
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse_formatted_chat(formatted) == (expected, "twicetwice")
    assert collect_sorted(chat.format_conversations(make_turns_df(spark, []))) == []
