"""Digests of conversations parsed back from their transcripts, to verify lossless formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.llm.chat_format import (
    TURNS_PER_PART,
    format_single_and_multipart,
    extract_masked_texts,
    parse_turns,
)


def compute_transcript_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format turns as `format_conversations` does, then parse the output and compute its digests.

    Returns one row per `conv_id` with `n_turns`; `turns_sha256`, over each role and text followed
    by a newline; `loss_chars` and `loss_sha256`, over all text selected by the loss mask; and
    `formatted_chars`.

    Partial SHA-256 digests cannot be combined, so multipart conversations are merged before hashing.
    """
    single_part, multipart = format_single_and_multipart(
        turns, turns_per_part=turns_per_part
    )
    parsed = _parse_formatted_parts(single_part).drop("part")
    if multipart is not None:
        parsed = parsed.unionByName(_merge_parts(_parse_formatted_parts(multipart)))
    return parsed.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    """Parse each formatted part into the `turns` and `loss` strings to be hashed."""
    parts = parts.withColumn(
        "turns", parse_turns(F.col("formatted"), F.col("open_role"))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Merge the output of `_parse_formatted_parts` into one row per conversation, in part order."""

    def concat_in_order(name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", name)))
        return F.array_join(sorted_parts[name], "").alias(name)

    totals = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    return parts.groupBy("conv_id").agg(
        concat_in_order("turns"), concat_in_order("loss"), *totals
    )
