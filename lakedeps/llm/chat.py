"""Format conversations of typed content parts as training text, using only DataFrame functions.

Each turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` plus a newline. A visitor flattens its parts
in order: text is kept as text, and an image, audio clip or document becomes a placeholder whose URI and expanded token
count are recorded. Only the template emits ``<|``: in texts and roles it is reversibly escaped with a backslash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedeps.llm.batches import with_text_features
from lakedeps.llm.encoding import TextEncoder
from lakedeps.operators.ordered import OrderedGroups
from lakedeps.scratch import materialize_with_stats

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as text and computes its expanded token count. Subclass it for other models.

    A missing or non-positive size counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Return a struct of ``text`` and ``tokens`` (null for text parts). Unknown types are treated as text."""
        part_type = part["type"]
        return (
            F.when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _rendered_part(escape(part["text"]), F.lit(None))

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_size(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return _rendered_part(
            F.lit("<|image|>"), tiles_x * tiles_y * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        return _rendered_part(
            F.lit("<|audio|>"), _ceil_size(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return _rendered_part(
            F.lit("<|document|>"), _ceil_size(part["pages"]) * self.tokens_per_page
        )


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Any ``PART_FIELDS`` not provided are null."""
    fields = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    loss_on_end: bool = False,
    segment_chars: int = 1 << 17,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``content_part``) as training text.

    Each conversation produces one row with ``is_whole`` set to true. Conversations longer than ``segment_chars``
    characters are split at turn boundaries into rows that concatenate to the full text in ``segment`` order, so
    nothing is truncated and no task has to hold the entire conversation.

    Each row has ``n_turns``, ``text`` and ``loss_spans``, whose ``start`` and ``end`` are zero-based character offsets.
    The spans cover the assistant's text parts and, with ``loss_on_end``, its end markers. ``attachments`` lists the
    ``type``, ``uri``, ``start`` and expanded ``tokens`` of each placeholder, in order.

    A null role, text, part or parts array is treated as empty. Turns are sorted by number (nulls last), then by role
    and content; duplicate rows are kept as repeated turns. Rows with a null id form a single conversation. Other
    columns are ignored.
    """
    rendered = _render_turns(turns, visitor, loss_on_end)
    sizes = rendered.groupBy("conv_id").agg(F.sum("length").alias("length"))
    oversized_ids = materialize_with_stats(
        sizes.filter(F.col("length") > segment_chars).select(
            F.col("conv_id").alias("long_id")
        )
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    unsegmented = rendered.join(
        oversized_ids.join_side(), join_condition, "left_anti"
    ).withColumn("segment", F.lit(0).cast("long"))

    ordered_groups = OrderedGroups(["conversation"], ["place"])
    segmented = rendered.join(
        oversized_ids.join_side(), join_condition, "left_semi"
    ).withColumn("conversation", F.struct("conv_id"))
    segmented = ordered_groups.running_total(
        ordered_groups.slice(segmented.withColumn("place", _turn_sort_key())),
        "length",
        into="end",
    )
    segmented = segmented.withColumn(
        "segment", F.expr(f"(end - length) div {segment_chars}")
    )
    return _concat_turns(unsegmented, is_whole=True).unionByName(
        _concat_turns(segmented, is_whole=False)
    )


def count_expanded_tokens(
    formatted: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``expanded_tokens``: the text and role tokens, one token per marker, and each attachment's token count."""
    encoder = TextEncoder(formatted.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> list:
        fragments = pc.split_pattern_regex(texts, r"<\|\w+\|>")
        offsets = fragments.offsets.to_numpy()
        return [np.diff(encoder(fragments.values)[1][offsets]) + np.diff(offsets) - 1]

    with_counts = with_text_features(formatted, count_tokens, "expanded_tokens BIGINT")
    expanded_tokens = F.aggregate(
        "attachments.tokens", "expanded_tokens", lambda acc, tokens: acc + tokens - 1
    )
    return with_counts.withColumn("expanded_tokens", expanded_tokens)


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that precedes ``|``, a backslash or the end (another part may follow)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``. Also works on a concatenation of escaped texts."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            F.substring_index(F.substring_index(turn, TURN_END, 1), ROLE_END, side)
            for side in (1, -1)
        )
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_span_text(text: Column, spans: Column) -> Column:
    """Concatenate the substrings covered by ``spans`` without a separator, and unescape the result."""
    substrings = F.transform(
        spans,
        lambda span: F.substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(F.array_join(substrings, ""))


def _rendered_part(text: Column, tokens: Column) -> Column:
    return F.struct(text.alias("text"), tokens.cast("long").alias("tokens"))


def _ceil_size(size: Column) -> Column:
    return F.when(size.between(1, 2**31), F.ceil(size)).otherwise(1)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _turn_sort_key() -> Column:
    return F.struct(
        F.isnull("turn"), "turn", "role", "text", "attachments", "loss_spans"
    )


def _render_turns(
    turns: DataFrame, visitor: PartVisitor, loss_on_end: bool
) -> DataFrame:
    """Compute each turn's ``text`` and ``length``, with span and attachment offsets relative to the turn's start."""
    parts = F.array_compact(F.coalesce("parts", F.array()))
    rendered = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)).alias(
            "header"
        ),
        F.transform(
            parts,
            lambda part: visitor.visit(part).withField("part", part.dropFields("text")),
        ).alias("flat"),
    )
    bounds = F.aggregate(
        "flat.text",
        F.array(F.length("header")).cast("array<int>"),
        lambda acc, text: F.array_append(acc, F.element_at(acc, -1) + F.length(text)),
    )
    parts_with_spans = F.transform(
        "flat",
        lambda item, index: item.withField(
            "span", _span(F.get("bounds", index), F.get("bounds", index + 1))
        ),
    )
    with_spans = rendered.withColumn("bounds", bounds).withColumn(
        "flat", parts_with_spans
    )

    def to_attachment(item: Column) -> Column:
        fields = (
            item["part"]["type"],
            item["part"]["uri"],
            item["span"]["start"],
            item["tokens"],
        )
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("type", "uri", "start", "tokens"))
            )
        )

    spans = F.filter(
        "flat", lambda item: item["tokens"].isNull() & (item["text"] != "")
    )["span"]
    if loss_on_end:
        spans = F.array_append(
            spans,
            _span(
                F.element_at("bounds", -1), F.element_at("bounds", -1) + len(TURN_END)
            ),
        )
    return with_spans.select(
        "conv_id",
        "turn",
        "role",
        F.concat("header", F.array_join("flat.text", ""), F.lit(f"{TURN_END}\n")).alias(
            "text"
        ),
        (F.element_at("bounds", -1) + len(TURN_END) + 1).alias("length"),
        F.filter(spans, lambda _: F.col("role") == "assistant").alias("loss_spans"),
        F.transform(
            F.filter("flat", lambda item: item["tokens"].isNotNull()), to_attachment
        ).alias("attachments"),
    )


def _concat_turns(turns: DataFrame, *, is_whole: bool) -> DataFrame:
    preceding_turns = (
        Window.partitionBy("conv_id", "segment")
        .orderBy(_turn_sort_key())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("offset")
    shifted = turns.withColumn(
        "offset", F.zeroifnull(F.sum("length").over(preceding_turns)).cast("int")
    ).withColumns(
        {
            "loss_spans": F.transform(
                "loss_spans",
                lambda span: _span(span["start"] + offset, span["end"] + offset),
            ),
            "attachments": F.transform(
                "attachments",
                lambda item: item.withField("start", item["start"] + offset),
            ),
        }
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("offset", "text", "loss_spans", "attachments"))
    )
    segments = shifted.groupBy("conv_id", "segment").agg(sorted_turns.alias("turns"))
    return segments.select(
        "conv_id",
        "segment",
        F.lit(is_whole).alias("is_whole"),
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    )
