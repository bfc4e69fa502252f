"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A document span that contains enough of them
must contain one of the window's rarest shingles, its prefix (Chaudhuri et al., 2006), so only those
are joined to the documents. Length and position filters prune spans that cannot match, and the
remaining candidates are verified word by word. Neither side of a join has to be small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddslens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from oddslens.llm.batches import iter_balanced_batches, records, make_text_udf
from oddslens.llm.columns import unique_column_name, row_key
from oddslens.llm.words import NO_PUNCTUATION, TokenizedTexts
from oddslens.sources.storage import materialize_as_parquet

_FILTER_BITS_PER_SHINGLE = 512
# 32 MB. A fuller Bloom filter passes more false positives to the join, but results are unchanged.
_MAX_FILTER_BITS = 1 << 28

_WINDOWS_SCHEMA = (
    "array<struct<words: array<string>, width: int, shingles: array<bigint>>>"
)
_CANDIDATE_MATCHES_SCHEMA = """
    n_words bigint,
    sightings array<struct<shingle: bigint, place: int, n_before: int, nearby: array<string>>>
"""


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for matching benchmark passages and flagging a document as contaminated.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the entire item if it is shorter. It matches a
    document span of equal length that has `containment_percent` of its shingles at the same
    positions; 100 requires an exact match. A document is contaminated if matching spans cover at
    least one word and at least `contaminated_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 4
    containment_percent: int = 100
    contaminated_percent: int = 5


def compute_benchmark_overlap(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Measure each document's overlap with the `(item_id, text)` benchmark items.

    Returns `(row, doc_id, n_words, n_hit, spans, item_ids, contaminated)` for every row of `docs`.
    `row` is its `row_key`, `spans` holds the maximal zero-based word ranges covered by matching
    windows, and `item_ids` holds the sorted item ids of those windows. A null text has no words.
    Duplicate documents get the same result, and duplicate items count once. Items with a null id
    contribute to coverage but are omitted from `item_ids`.
    """
    windows = materialize_as_parquet(_build_windows(items, rule))
    prefixes = materialize_as_parquet(_select_prefix_shingles(windows, docs, rule))
    candidates_udf = make_text_udf(
        partial(_find_candidate_matches, _build_shingle_filter(prefixes)),
        _CANDIDATE_MATCHES_SCHEMA,
    )
    candidates = docs.select(
        row_key().alias("row"), candidates_udf("text").alias("seen")
    )
    candidates = materialize_as_parquet(candidates.select("row", "seen.*"))
    matches = materialize_as_parquet(_find_occurrences(candidates, prefixes))

    window_items = windows.select("window", "item_id").distinct()
    item_ids = (
        matches.select("row", "window")
        .distinct()
        .join(window_items, "window")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    overlap = candidates.join(
        _compute_coverage(matches).join(item_ids, "row"), "row", "left"
    ).select(
        "row",
        "row.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    meets_threshold = (
        F.col("n_hit") * 100 >= F.col("n_words") * rule.contaminated_percent
    )
    return overlap.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop contaminated documents and return the rest unchanged."""
    join_key = unique_column_name(docs, "row")
    contaminated = (
        compute_benchmark_overlap(docs, items, rule)
        .filter("contaminated")
        .select("row")
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(contaminated.toDF(join_key), join_key, "left_anti")
        .drop(join_key)
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A bounded-size Bloom filter over shingle hashes: no false negatives, few false positives.

    `reaches` maps each shingle width to how many words its windows may extend on either side.
    """

    bits: np.ndarray
    reaches: dict[int, int]

    def passing(
        self, words: TokenizedTexts, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word indices and hashes of the shingles that pass the filter."""
        starts, hashes = words.shingles(width)
        hashes = hashes.view(np.int64)
        for shift in (0, 32):
            bit_index = (hashes >> shift) & (64 * len(self.bits) - 1)
            passed = np.flatnonzero(self.bits[bit_index >> 6] >> (bit_index & 63) & 1)
            starts, hashes = starts[passed], hashes[passed]
        return starts, hashes


def _build_shingle_filter(shingles: DataFrame) -> _ShingleFilter:
    """Build a Bloom filter from `(shingle, width, words)` rows."""
    max_context = F.max(F.size("words") - F.col("width"))
    width_stats = shingles.groupBy("width").agg(max_context, F.count("*")).collect()
    target_bits = _FILTER_BITS_PER_SHINGLE * (
        1 + sum(n_rows for _, _, n_rows in width_stats)
    )
    n_bits = min(1 << target_bits.bit_length() - 1, _MAX_FILTER_BITS)
    hash_halves = F.array("shingle", F.shiftright("shingle", 32))
    bitmasks = (
        shingles.select(F.explode(hash_halves).alias("hash"))
        .groupBy(F.shiftright(F.pmod("hash", n_bits), 6).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, np.int64)
    bits[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return _ShingleFilter(
        bits, {width: n_context for width, n_context, _ in width_stats}
    )


def _build_windows(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Split items into `(item_id, words, width, shingles, window)`; `window` hashes the words."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NO_PUNCTUATION)
        n_windows = np.maximum(words.counts - rule.window_words + 1, words.counts > 0)
        window_starts = concat_ranges(words.offsets[:-1], n_windows)
        sizes = np.minimum(words.counts, rule.window_words)[words.owners[window_starts]]
        widths = np.minimum(sizes, rule.shingle_words)
        n_shingles = sizes - widths + 1
        shingle_starts = concat_ranges(window_starts, n_shingles)
        shingle_widths = np.repeat(widths, n_shingles)
        shingles = np.empty(len(shingle_starts), np.uint64)
        for width in np.unique(widths).tolist():
            mask = shingle_widths == width
            shingles[mask] = rolling_hashes(words.hashes, width)[shingle_starts[mask]]
        windows = records(
            words=to_list_array(
                words.spelled(concat_ranges(window_starts, sizes)),
                lengths_to_offsets(sizes),
            ),
            width=widths.astype(np.int32),
            shingles=to_list_array(
                shingles.view(np.int64), lengths_to_offsets(n_shingles)
            ),
        )
        return to_list_array(windows, lengths_to_offsets(n_windows))

    windows = items.select(
        "item_id", F.inline(make_text_udf(extract_windows, _WINDOWS_SCHEMA)("text"))
    )
    return windows.withColumn("window", F.unhex(F.md5(F.array_join("words", " "))))


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Select each distinct window's rarest shingles: one more than the mismatches allowed."""
    n_required = F.ceil(F.size("shingles") * rule.containment_percent / 100)
    shingles = windows.dropDuplicates(["window"]).select(
        "window",
        "words",
        "width",
        (F.size("shingles") - n_required).alias("n_spare"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    counts = _count_corpus_shingles(docs, _build_shingle_filter(shingles))
    by_frequency = Window.partitionBy("window").orderBy("count", "shingle", "offset")
    with_counts = shingles.join(counts, "shingle", "left").fillna({"count": 0})
    ranked = with_counts.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter("rank <= n_spare + 1 AND count > 0").drop("rank", "count")


def _count_corpus_shingles(docs: DataFrame, sieve: _ShingleFilter) -> DataFrame:
    """Return `(shingle, count)` over all documents for the shingles that pass the Bloom filter."""

    def filter_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_balanced_batches(batch["text"]):
                words = TokenizedTexts(texts, NO_PUNCTUATION)
                for width in sieve.reaches:
                    yield pa.record_batch({"shingle": sieve.passing(words, width)[1]})

    return (
        docs.select("text")
        .mapInArrow(filter_shingles, "shingle bigint")
        .groupBy("shingle")
        .count()
    )


def _find_candidate_matches(sieve: _ShingleFilter, texts: pa.Array) -> pa.StructArray:
    """Return each text's word count and candidate prefix shingles, with position and context."""
    words = TokenizedTexts(texts, NO_PUNCTUATION)
    hits = [np.empty((4, 0), np.int64)]
    for width, max_context in sieve.reaches.items():
        positions, hashes = sieve.passing(words, width)
        hits.append(
            [
                positions,
                hashes,
                positions - max_context,
                positions + width + max_context,
            ]
        )
    hits = np.concatenate(hits, axis=1)
    positions, hashes, context_starts, context_ends = hits[:, np.argsort(hits[0])]
    text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
    context_starts = np.maximum(context_starts, words.offsets[text_idx])
    context_sizes = (
        np.minimum(context_ends, words.offsets[text_idx + 1]) - context_starts
    )
    candidates = records(
        shingle=hashes,
        place=(positions - words.offsets[text_idx]).astype(np.int32),
        n_before=(positions - context_starts).astype(np.int32),
        nearby=to_list_array(
            words.spelled(concat_ranges(context_starts, context_sizes)),
            lengths_to_offsets(context_sizes),
        ),
    )
    candidate_offsets = np.searchsorted(positions, words.offsets)
    return records(
        n_words=words.counts, sightings=to_list_array(candidates, candidate_offsets)
    )


def _find_occurrences(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return `(row, window, start, end)` for each document span that matches a window."""
    size = F.size("words")
    start = F.col("place") - F.col("offset")
    in_bounds = (size <= F.col("n_words")) & start.between(0, F.col("n_words") - size)
    span_words = F.slice("nearby", F.col("n_before") - F.col("offset") + 1, size)
    mismatches = F.filter(
        F.sequence(F.lit(1), size - F.col("width") + 1),
        lambda pos: F.slice(span_words, pos, "width") != F.slice("words", pos, "width"),
    )
    is_match = (span_words == F.col("words")) | (F.size(mismatches) <= F.col("n_spare"))
    return (
        candidates.select("row", "n_words", F.inline("sightings"))
        .join(prefixes, "shingle")
        .filter(F.when(in_bounds, is_match))
        .select("row", "window", start.alias("start"), (start + size).alias("end"))
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches, returning `(row, n_hit, spans)`."""
    by_position = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.select("row", "start", "end")
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(by_position))
        .groupBy("row", "span")
        .agg(
            F.min("start").alias("first_word"),
            (F.max("end") - F.min("start")).alias("n_words"),
        )
    )
    return spans.groupBy("row").agg(
        F.sum("n_words").alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("spans"),
    )
