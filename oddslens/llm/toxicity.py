"""Toxic span detection with a conditional random field, and document-level toxicity scoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.concurrency import run_concurrently
from oddslens.llm.arrays import (
    range_coverage_mask,
    list_lengths,
    to_list_array,
    run_start_mask,
)
from oddslens.llm.batches import records, make_text_udf
from oddslens.llm.chain_crf import ChainCrf, iter_word_batches
from oddslens.llm.columns import with_struct_fields
from oddslens.llm.cue_words import infer_word_tags
from oddslens.llm.labelled import labelled_sample, majority_labels
from oddslens.llm.words import NO_PUNCTUATION, TokenizedTexts

MIN_TOXIC_SCORE = 0.5

_TOXICITY_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, peak: double>>"
)
# Prior weights: before fitting, the score depends only on the highest word marginal.
_INITIAL_POOLING_WEIGHTS = np.array([-4.0, 8.0, 0.0, 0.0])
_POOLING_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the logistic weights that pool its marginals into a document score."""

    tagger: ChainCrf
    pooling: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, tags: np.ndarray, is_toxic: np.ndarray, max_steps: int
    ) -> ToxicityModel:
        """Fit the model on randomly ordered texts, their word tags and their document labels.

        A tagger is overconfident on its own training data, so the pooling weights are fitted on
        out-of-fold predictions from a two-fold split.
        """
        word_counts = np.concatenate(
            [words.counts for words in iter_word_batches(texts)]
        )
        features = np.empty((len(texts), len(_INITIAL_POOLING_WEIGHTS)))
        for fold in range(2):
            is_train = np.arange(len(texts)) % 2 == fold
            tagger = ChainCrf.fit(
                texts.filter(is_train),
                tags[np.repeat(is_train, word_counts)],
                max_steps // 2,
            )
            held_out = iter_word_batches(texts.filter(~is_train))
            features[~is_train] = np.vstack(
                [_pooling_features(w, tagger.marginals(w)) for w in held_out]
            )
        # Logistic regression with a unit Gaussian prior. The Hessian bound keeps every step stable.
        hessian_bound = features.T @ features / 4 + np.eye(
            len(_INITIAL_POOLING_WEIGHTS)
        )
        weights = _INITIAL_POOLING_WEIGHTS
        for _ in range(_POOLING_STEPS):
            gradient = (is_toxic - _logistic(features @ weights)) @ features
            weights = weights + np.linalg.solve(
                hessian_bound, gradient + _INITIAL_POOLING_WEIGHTS - weights
            )
        return cls(ChainCrf.fit(texts, tags, max_steps), weights)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the toxicity `score` and toxic `spans` of non-null texts."""
        words = TokenizedTexts(texts, NO_PUNCTUATION)
        marginals = self.tagger.marginals(words)
        score = _logistic(_pooling_features(words, marginals) @ self.pooling)
        return records(score=score, spans=_extract_spans(words, marginals))


def fit_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 8 << 20,
    max_steps: int = 800,
) -> ToxicityModel:
    """Train on `(doc_id, toxic)` labels, 0 or 1, from which `cue_words` infers word tags.

    Toxic documents are usually rare, so each class is sampled separately, taking whole texts up to
    `max_documents` and `max_bytes`. The text is the only feature. Labels that are null, invalid or
    match no document are ignored, and multiple labels are resolved by majority vote. Unless both
    classes are present, the model finds no spans.
    """
    doc_labels = majority_labels(labels, "toxic")
    sample_tasks = [
        partial(
            labelled_sample,
            docs,
            doc_labels.filter(condition),
            max_documents,
            max_bytes,
        )
        for condition in ("label", "NOT label")
    ]
    sample = pa.concat_tables(run_concurrently(docs.sparkSession, *sample_tasks))
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    return ToxicityModel.fit(
        texts, infer_word_tags(texts, is_toxic), is_toxic, max_steps
    )


def fit_from_spans(
    docs: DataFrame,
    annotations: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 16 << 20,
    max_steps: int = 800,
) -> ToxicityModel:
    """Train on `(doc_id, spans)` rows, with spans in the format returned by `with_toxicity`.

    A word is toxic if it starts within a span. An empty list marks a non-toxic document, and a null
    list is ignored. Whole texts are sampled, up to `max_documents` and `max_bytes`.
    """
    span_labels = annotations.select("doc_id", F.col("spans").alias("label")).dropna()
    sample = labelled_sample(docs, span_labels, max_documents, max_bytes)
    texts, spans = (sample[name].combine_chunks() for name in ("text", "label"))
    words = TokenizedTexts(texts, NO_PUNCTUATION)
    text_offsets, word_starts = (
        _to_code_point_offsets(words, pos) for pos in (words.text_starts, words.starts)
    )
    text_indices = np.repeat(np.arange(len(texts)), list_lengths(spans))
    starts, ends = (
        text_offsets[text_indices]
        + np.clip(spans.flatten().field(name), 0, np.diff(text_offsets)[text_indices])
        for name in ("start", "end")
    )
    tags = range_coverage_mask(
        word_starts.searchsorted(starts), word_starts.searchsorted(ends), len(words)
    )
    return ToxicityModel.fit(
        texts, tags.astype(np.int8), list_lengths(spans) > 0, max_steps
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and the toxic `spans`.

    A span is a run of words that each have a toxicity probability of at least 0.5. It covers
    `text[start:end]` in code points, and `peak` is its highest word probability. A null or empty
    text has no spans and scores as non-toxic. Rows are scored independently, so duplicates get the
    same score.
    """
    return with_struct_fields(
        docs, make_text_udf(model.judge, _TOXICITY_SCHEMA)("text")
    )


def _pooling_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return per text: intercept, max marginal, and log1p expected toxic word count and percent."""
    n_texts = len(words.counts)
    peaks = np.zeros(n_texts)
    expected_count = np.bincount(words.owners, marginals, n_texts)
    np.maximum.at(peaks, words.owners, marginals)
    percent = 100 * expected_count / np.maximum(words.counts, 1)
    return np.column_stack(
        [np.ones(n_texts), peaks, np.log1p(expected_count), np.log1p(percent)]
    )


def _extract_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.ListArray:
    toxic_words = np.flatnonzero(marginals >= 0.5)
    text_indices = words.owners[toxic_words]
    first_indices = np.flatnonzero(
        run_start_mask(toxic_words - np.arange(len(toxic_words)))
        | run_start_mask(text_indices)
    )
    last_indices = first_indices + np.diff(first_indices, append=len(toxic_words)) - 1
    span_bounds = (
        words.starts[toxic_words[first_indices]],
        words.ends[toxic_words[last_indices]],
    )
    byte_offsets = np.array(
        [words.text_starts[text_indices[first_indices]], *span_bounds]
    )
    text_starts, starts, ends = _to_code_point_offsets(words, byte_offsets).astype(
        np.int32
    )
    peaks = np.maximum.reduceat(marginals[toxic_words], first_indices)
    spans = records(start=starts - text_starts, end=ends - text_starts, peak=peaks)
    return to_list_array(
        spans, text_indices[first_indices].searchsorted(np.arange(len(words.offsets)))
    )


def _to_code_point_offsets(
    words: TokenizedTexts, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert UTF-8 byte offsets into `words.data` to code point offsets."""
    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    return byte_offsets - continuation_bytes.searchsorted(byte_offsets)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
