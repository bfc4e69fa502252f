"""Format conversations for supervised training using only native Spark expressions.

Consecutive turns with the same role are merged into one block:

    <|start|>user<|message|>first text<|next|>second text<|end|>

Control strings in a role or text are escaped with a backslash after their first character, so
`<|end|>` becomes `<\\|end|>` and no text can inject a turn. `parse_turns` reverses the formatting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.llm.columns import null_to_empty
from oddslens.operators.joins import broadcast_within_limit, with_keys, without_keys
from oddslens.operators.running import row_number, with_running_aggregates
from oddslens.sources.storage import materialize, materialize_with_count

START = "<|start|>"
MESSAGE = "<|message|>"
NEXT = "<|next|>"
END = "<|end|>\n"

# The prefix of this template's markers, plus the control strings of other common chat tokenizers.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

TURNS_PER_PART = 1024


def _build_escape_pattern(quantifier: str) -> str:
    """Build a regex for a control string's escape position; `quantifier` applies to backslashes."""
    return "|".join(
        rf"(?<={re.escape(control[0])})(?=\\{quantifier}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    """Insert a backslash into every control string, including those that are already escaped."""
    return F.regexp_replace(text, rf"([<\[])(?:{_build_escape_pattern('*+')})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, returning the original text."""
    return F.regexp_replace(text, rf"([<\[])(?:{_build_escape_pattern('++')})\\", "$1")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, part, formatted, loss_spans)`.

    `loss_spans` is the loss mask: a zero-based `(start, length)` in code points for each text of
    `trained_role`. Conversations with more than `turns_per_part` rows are split into parts of at
    most that size, so no task has to collect a whole long conversation. Parts are numbered from 0,
    and concatenating them in order gives the transcript.

    A part that continues the previous part's last block starts with `<|next|>` and has that block's
    role in an additional column, `open_role`, which is otherwise null. Rows are counted eagerly to
    check whether any conversation needs splitting.

    Null roles and texts are treated as empty. Null turn numbers sort last. Ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    single_part, multipart = format_single_and_multipart(
        turns, trained_role, turns_per_part
    )
    return single_part if multipart is None else single_part.union(multipart)


def format_single_and_multipart(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> tuple[DataFrame, DataFrame | None]:
    """Like `format_conversations`, but return single-part and multipart (or None) separately."""
    text_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *text_cols).alias(
        "turn"
    )
    counts = turns.groupBy("conv_id").count()
    long_ids, n_long = materialize_with_count(
        counts.filter(F.col("count") > turns_per_part)
    )
    long_ids, turns = broadcast_within_limit(long_ids, n_long), turns.select(
        "conv_id", turn
    )
    null_role = F.lit(None).cast("string")
    single_part_cols = {
        "part": F.lit(0).cast("bigint"),
        "open_role": null_role,
        "left_open": F.lit(False),
    }
    if not n_long:
        return _format_parts(turns.withColumns(single_part_cols), trained_role), None
    short_df, long_df = (
        key_filter(turns, long_ids, ["conv_id"])
        for key_filter in (without_keys, with_keys)
    )
    multipart = _format_parts(_split_into_parts(long_df, turns_per_part), trained_role)
    return (
        _format_parts(short_df.withColumns(single_part_cols), trained_role),
        multipart,
    )


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a transcript, or a single part given its `open_role`, into `(role, text)` turns."""

    def parse_block(block: Column) -> Column:
        role = unescape(F.substring_index(block, MESSAGE, 1))
        body = F.substring_index(F.substring_index(block, MESSAGE, -1), END, 1)
        return F.transform(
            F.split(body, re.escape(NEXT)),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    if open_role is not None:
        rest = F.substr(formatted, F.lit(len(NEXT) + 1))
        with_header = F.concat(_render_header(escape(open_role)), rest)
        formatted = F.when(open_role.isNull(), formatted).otherwise(with_header)
    blocks = F.filter(F.split(formatted, re.escape(START)), lambda block: block != "")
    return F.flatten(F.transform(blocks, parse_block))


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts selected by the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )


def _format_parts(part_turns: DataFrame, trained_role: str) -> DataFrame:
    grouped = part_turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.max("open_role").alias("open_role"),
        F.max("left_open").alias("left_open"),
    )
    blocks = F.col("blocks")
    is_continuation = F.isnotnull("open_role")
    return grouped.withColumn(
        "blocks", _merge_consecutive_turns(F.col("turns"))
    ).select(
        "conv_id",
        "part",
        _render_blocks(blocks, is_continuation, F.col("left_open")).alias("formatted"),
        _compute_role_spans(blocks, is_continuation, trained_role).alias("loss_spans"),
        "open_role",
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts by row number rather than by turn number.

    Each part gets an extra row with a null turn, describing the blocks that cross its boundaries.
    """
    # Wrap the id in a struct so that a null id can be sliced like any other key.
    keyed = turns.withColumn("conversation", F.struct("conv_id"))
    numbered = with_running_aggregates(
        keyed, ["conversation"], ["turn"], place=row_number()
    )
    part = F.floor((F.col("place") - 1) / turns_per_part).alias("part")
    part_turns = materialize(numbered.select("conv_id", part, "turn"))
    sort_key = F.struct("turn.unnumbered", "turn.turn", "turn.role")
    boundary_roles = part_turns.groupBy("conv_id", "part").agg(
        F.min(sort_key)["role"].alias("first"), F.max(sort_key)["role"].alias("last")
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    first_role = F.col("first")
    last_role = F.col("last")
    boundaries = boundary_roles.select(
        "conv_id",
        "part",
        F.when(F.lag(last_role).over(part_window) == first_role, first_role).alias(
            "open_role"
        ),
        (F.lead(first_role).over(part_window) == last_role).alias("left_open"),
    )
    return part_turns.unionByName(boundaries, allowMissingColumns=True)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into escaped `(role, texts)` blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        role = escape(turn["role"])
        texts = F.array(escape(turn["text"]))
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended = last_block.withField("texts", F.concat(last_block["texts"], texts))
        return F.when(
            last_block["role"] == role,
            F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended),
        ).otherwise(
            F.array_append(blocks, F.struct(role.alias("role"), texts.alias("texts")))
        )

    empty_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_blocks, append_turn)


def _render_header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MESSAGE))


def _render_blocks(
    blocks: Column, is_continuation: Column, left_open: Column
) -> Column:
    """Render a part as text; its first and last blocks may extend into the adjacent parts."""

    def render_block(block: Column, index: Column) -> Column:
        start = F.when(is_continuation & (index == 0), NEXT).otherwise(
            _render_header(block["role"])
        )
        end = F.when(left_open & (index == F.size(blocks) - 1), "").otherwise(END)
        return F.concat(start, F.array_join(block["texts"], NEXT), end)

    return F.array_join(F.transform(blocks, render_block), "")


def _compute_role_spans(blocks: Column, is_continuation: Column, role: str) -> Column:
    """Compute the `(start, length)` span of each text of `role` in the rendered blocks."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def scan_block(state: Column, block: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            span = F.struct(
                acc["position"].alias("start"), F.length(text).alias("length")
            )
            spans = F.when(
                block["role"] == escape(F.lit(role)), F.array_append(acc["spans"], span)
            )
            return make_state(
                acc["position"] + F.length(text) + len(NEXT),
                spans.otherwise(acc["spans"]),
            )

        header_length = len(START) + F.length(block["role"]) + len(MESSAGE)
        return F.aggregate(
            block["texts"],
            make_state(state["position"] + header_length, state["spans"]),
            scan_text,
            lambda acc: make_state(
                acc["position"] - len(NEXT) + len(END), acc["spans"]
            ),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    start = F.when(
        is_continuation, len(NEXT) - F.length(_render_header(blocks[0]["role"]))
    ).otherwise(0)
    return F.aggregate(
        blocks, make_state(start, empty_spans), scan_block, lambda acc: acc["spans"]
    )
