"""Soft classification of texts into domains.

A naive Bayes classifier over hashed words scores each passage of a text. Domain membership is the
average of the passage posteriors weighted by word count, so a half-French page scores 0.5 French.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.llm.arrays import concat_ranges
from oddslens.llm.batches import iter_balanced_batches
from oddslens.llm.words import LOWER_CASE, TokenizedTexts

# These two limits cap the model at 16 MB, since every task holds a copy.
MAX_DOMAINS = 64
_WORD_HASH_BITS = 16

_PASSAGE_WORDS = 32
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with sorted domains, word-share priors and per-word log-likelihoods."""

    domains: list[str]
    priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, label: str = "domain") -> DomainClassifier:
        """Fit the model from word counts grouped by the `label` column, ignoring null labels."""
        labelled = labelled.select(F.col(label).cast("string").alias("domain"), "text")
        labelled = labelled.dropna(subset="domain")
        domain_rows = (
            labelled.select("domain").distinct().limit(MAX_DOMAINS + 1).collect()
        )
        if len(domain_rows) > MAX_DOMAINS:
            raise ValueError(
                f"{label} has over {MAX_DOMAINS} values; group them into domains"
            )
        domains = sorted(row.domain for row in domain_rows)
        n_cells = len(domains) << _WORD_HASH_BITS

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_cells, np.int64)
            for batch in batches:
                remaining_ids = batch["place"].to_numpy()
                for texts in iter_balanced_batches(batch["text"]):
                    domain_ids, remaining_ids = np.split(remaining_ids, [len(texts)])
                    words = TokenizedTexts(texts, LOWER_CASE)
                    np.add.at(
                        counts,
                        np.repeat(domain_ids << _WORD_HASH_BITS, words.counts)
                        + _hash_buckets(words),
                        1,
                    )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        domain_id = (
            F.array_position(F.lit(domains).cast("array<string>"), F.col("domain")) - 1
        )
        totals = (
            labelled.select(domain_id.alias("place"), "text")
            .mapInArrow(count_words, "cell bigint, n bigint")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(domains), 1 << _WORD_HASH_BITS))
        counts.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
        domain_sizes = counts.sum(axis=1) + 1
        priors = domain_sizes / domain_sizes.sum()
        # Smooth in proportion to domain size so that unseen words do not favour small domains.
        counts += _PSEUDO_COUNT * priors[:, None]
        likelihoods = counts / counts.sum(axis=1, keepdims=True)
        return cls(domains, priors, np.log(likelihoods).astype(np.float32))

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and domain posteriors, or the priors if it has no words."""
        words = TokenizedTexts(texts, LOWER_CASE)
        n_passages = -(-words.counts // _PASSAGE_WORDS)
        text_ids = np.repeat(np.arange(len(texts)), n_passages)
        passage_starts = (
            words.offsets[text_ids] + concat_ranges(0, n_passages) * _PASSAGE_WORDS
        )
        buckets = _hash_buckets(words)
        scores = np.tile(np.log(self.priors), (len(passage_starts), 1))
        for domain_scores, log_likelihoods in zip(scores.T, self.log_likelihoods):
            domain_scores += np.add.reduceat(log_likelihoods[buckets], passage_starts)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        passage_weights = (
            np.diff(passage_starts, append=len(words)) / words.counts[text_ids]
        )
        posteriors = np.outer(words.counts == 0, self.priors)
        np.add.at(
            posteriors,
            text_ids,
            passage_weights[:, None] * odds / odds.sum(axis=1, keepdims=True),
        )
        return words.counts, posteriors


def _hash_buckets(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - _WORD_HASH_BITS)).view(np.int64)
