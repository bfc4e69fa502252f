"""Vocabulary divergence between the sources of a language, and each source's distinctive terms.

A group is a (language, source) pair. It assigns each of the language's V terms the weight

    p = 1 + floor(10^9 * (count + 1) / (N + V)),

where N is the group's total count of those terms. Language-level weights use the same formula. The
contribution of a weight p relative to a weight q is floor((p - q)^2 / q), a term of Pearson's
chi-square. All arithmetic is exact.

The term-by-source matrix is sparse, so it is never materialized in full. Each divergence is first
computed as if the two vocabularies were disjoint, which requires only the frequency spectrum (the
number of terms with each count), and then adjusted for shared terms. The sources of a common term
are hashed into blocks, and each pair of blocks is processed as a separate tile. Even a term used by
every source therefore produces only a few hundred pairs per row in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.llm.columns import null_to_empty
from oddslens.llm.shards import SHARD_BYTES
from oddslens.llm.term_counts import term_counts
from oddslens.operators.joins import (
    broadcast_within_limit,
    fits_broadcast,
    aggregate_per_key,
    tiled_join,
)
from oddslens.operators.selection import top_per_key
from oddslens.session import get_shuffle_partitions
from oddslens.sources.storage import materialize_as_parquet

_RESOLUTION = 1_000_000_000
_GROUP = ["lang", "source"]
_SOURCES_PER_BLOCK = 256


@dataclass(frozen=True)
class SourceAudit:
    """Materialized term counts for a corpus, with per-group and per-language totals."""

    counts: DataFrame
    spectra: DataFrame
    groups: DataFrame
    n_groups: int

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int = 3, shard_bytes: int = SHARD_BYTES
    ) -> SourceAudit:
        """Count terms, keeping those that occur in at least `min_documents` rows of a language.

        A null `text`, `lang` or `source` is treated as empty. Other columns are ignored, so
        duplicate rows count as separate documents. Groups with no terms are retained, and empty
        input produces empty reports.
        """
        docs = docs.select(
            *[null_to_empty(name).alias(name) for name in (*_GROUP, "text")]
        )
        sizes = materialize_as_parquet(
            docs.groupBy(_GROUP).agg(F.sum(F.octet_length("text")).alias("n_bytes"))
        )
        n_bytes, n_groups = sizes.agg(F.sum("n_bytes"), F.count("*")).first()
        counts = materialize_as_parquet(
            term_counts(docs, n_bytes or 0, min_documents, shard_bytes)
        )

        spectra = counts.groupBy(*_GROUP, "count").agg(
            F.count("*").alias("n_terms"), F.count_if("is_first").alias("n_first")
        )
        spectra = materialize_as_parquet(spectra)
        totals = spectra.groupBy(_GROUP).agg(
            F.sum(F.col("count") * F.col("n_terms")).alias("n_tokens"),
            F.sum("n_first").alias("n_first"),
        )
        groups = sizes.select(_GROUP).join(totals, _GROUP, "left").fillna(0)
        lang_aggs = [
            F.sum("n_tokens").alias("lang_tokens"),
            F.sum("n_first").alias("n_kept"),
        ]
        groups = groups.join(aggregate_per_key(groups, ["lang"], *lang_aggs), "lang")
        groups = groups.withColumn("absent", _term_weight(F.lit(0), "n_tokens")).drop(
            "n_first"
        )
        return cls(
            counts, spectra.drop("n_first"), materialize_as_parquet(groups), n_groups
        )

    def telling_terms(self, max_rank: int = 200) -> DataFrame:
        """Return `(lang, source, term, value, rank)` for each group's overrepresented terms.

        `value` is the chi-square contribution of the group's weight relative to the language's.
        Ranks start at 1 in each group, ordered by descending value and then by the term's bytes.
        """
        p = _term_weight(F.col("count"), "n_tokens")
        q = _term_weight(F.col("lang_count"), "lang_tokens")
        overrepresented = self._with_group(self.counts).filter(p > q)
        overrepresented = overrepresented.select(
            *_GROUP, "term", _chi_square_term(p, q).alias("value")
        )
        return top_per_key(
            overrepresented, _GROUP, [F.desc("value"), "term"], max_rank, "rank"
        )

    def divergences(self) -> DataFrame:
        """Return `(lang, source, other, value, rank)` for each ordered source pair in a language.

        `value` sums the chi-square contributions of the group's weights relative to the other
        source's, over all terms in the language. Ranks are assigned as in `telling_terms`.
        """
        contributions = self._as_if_disjoint().unionByName(self._corrections())
        totals = contributions.groupBy(*_GROUP, "other").agg(
            F.sum("value").alias("value")
        )
        rank_window = Window.partitionBy(_GROUP).orderBy(F.desc("value"), "other")
        return totals.withColumn("rank", F.row_number().over(rank_window))

    def _with_group(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast_within_limit(self.groups, self.n_groups), _GROUP)

    def _as_if_disjoint(self) -> DataFrame:
        """Compute divergence contributions in both directions, assuming disjoint vocabularies."""
        zero_counts = self.groups.select(
            *_GROUP, F.lit(0).alias("count"), F.lit(0).alias("n_terms")
        )
        spectra = self._with_group(self.spectra.unionByName(zero_counts))
        spectra = spectra.withColumn("p", _term_weight(F.col("count"), "n_tokens"))
        other_sources = self.groups.select(
            "lang",
            F.col("source").alias("other"),
            F.col("absent").alias("other_absent"),
        )
        if fits_broadcast(self.n_groups):
            pairs = _spread(spectra, *_GROUP, "count").join(
                F.broadcast(other_sources), "lang"
            )
        else:
            pairs = tiled_join(spectra, other_sources, ["lang"])

        p, absent, other_absent, n_terms = map(
            F.col, ("p", "absent", "other_absent", "n_terms")
        )
        both_absent = _chi_square_term(absent, other_absent)
        forward = F.when(F.col("count") == 0, F.col("n_kept") * both_absent).otherwise(
            n_terms * (_chi_square_term(p, other_absent) - both_absent)
        )
        reverse = n_terms * (
            _chi_square_term(other_absent, p) - _chi_square_term(other_absent, absent)
        )
        both_directions = F.stack(
            F.lit(2), "source", "other", forward, "other", "source", reverse
        )
        return pairs.filter("source != other").select(
            "lang", both_directions.alias("source", "other", "value")
        )

    def _corrections(self) -> DataFrame:
        tile_keys = ["lang", "bucket", "low", "high"]
        tiles = _spread(self._in_tiles(), *tile_keys).groupBy(tile_keys)
        return tiles.applyInArrow(
            _compute_shared_term_adjustments,
            "lang string, source string, other string, value bigint",
        )

    def _in_tiles(self) -> DataFrame:
        """Replicate shared-term weights to every tile `(low, high)` that includes their `block`."""
        p = _term_weight(F.col("count"), "n_tokens").alias("p")
        n_blocks = F.ceil(F.col("n_sources") / _SOURCES_PER_BLOCK).cast("int")
        low = F.least("block", "partner")
        high = F.greatest("block", "partner")
        return (
            self._with_group(self.counts.filter("n_sources > 1"))
            .withColumn("block", F.pmod(F.hash("source"), n_blocks))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .withColumns({"low": low, "high": high})
            .select(*_GROUP, "bucket", "number", p, "absent", "block", "low", "high")
        )


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition explicitly: AQE sizes partitions by input, but the pair output is far larger."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def _term_weight(occurrences: Column, n_tokens: str) -> Column:
    """Compute the smoothed weight in decimals, as ten billion occurrences overflow 64 bits."""
    scaled = (occurrences + 1).cast("decimal(19,0)") * _RESOLUTION
    smoothed_total = F.greatest(F.col(n_tokens) + F.col("n_kept"), F.lit(1))
    return 1 + F.call_function("div", scaled, smoothed_total)


def _chi_square_term(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compute_shared_term_adjustments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield divergence adjustments for the terms that pairs of sources share within one tile."""
    tile = pa.concat_batches(list(batches)).sort_by("number")
    term_ids, p, absent = (tile[name].to_numpy() for name in ("number", "p", "absent"))
    blocks = tile["block"].to_numpy()
    has_two_blocks = tile["low"][0] != tile["high"][0]
    sources = tile["source"].dictionary_encode()
    source_ids = sources.indices.to_numpy().astype(np.int64)
    n_sources = len(sources.dictionary)

    def chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def compute_adjustments(left: np.ndarray, right: np.ndarray) -> pa.Table:
        left_p = p[left]
        left_absent = absent[left]
        right_p = p[right]
        right_absent = absent[right]
        value = chi_square_term(left_p, right_p) - chi_square_term(left_p, right_absent)
        value -= chi_square_term(left_absent, right_p) - chi_square_term(
            left_absent, right_absent
        )
        return pa.table(
            {"pair": source_ids[left] * n_sources + source_ids[right], "value": value}
        )

    # Rows for a term are contiguous. Pair them one offset at a time to bound memory usage.
    indices = np.arange(len(term_ids))
    for offset in count(1):
        indices = indices[indices + offset < len(term_ids)]
        indices = indices[term_ids[indices + offset] == term_ids[indices]]
        if not len(indices):
            return
        matched = indices[
            (blocks[indices] != blocks[indices + offset]) == has_two_blocks
        ]
        adjustments = [
            compute_adjustments(matched, matched + offset),
            compute_adjustments(matched + offset, matched),
        ]
        pairs = pa.concat_tables(adjustments).group_by("pair", use_threads=False)
        sums = pairs.aggregate([("value", "sum")]).combine_chunks()
        left_ids, right_ids = np.divmod(sums["pair"].to_numpy(), n_sources)
        yield pa.record_batch(
            {
                "lang": pa.repeat(tile["lang"][0], len(left_ids)),
                "source": sources.dictionary.take(left_ids),
                "other": sources.dictionary.take(right_ids),
                "value": sums["value_sum"].to_numpy(),
            }
        )
