"""A hashed maximum-entropy model of word sequences, with a class-factored softmax.

A word is predicted by a series of small softmax decisions (Goodman, 2001): first its class, then
successively narrower subclasses, down to the word itself. At each node, the logits are the unigram
log-priors plus one weight row per context feature. Features are hashed into a fixed-size table
(Mikolov et al., 2011), so the number of weights does not grow with the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from oddslens.llm.batches import iter_balanced_batches, to_utf8_buffer
from oddslens.llm.word_tree import N_SYMBOLS, WIDTH, WordTree
from oddslens.session import SHUFFLE_CLEANUP_SETTINGS, unless_chosen

# Lookback distances for each feature. N-grams are used in every decision. The other features are
# used only for class decisions, where they occur often enough to be learned.
NGRAMS = ((1,), (1, 2))
SKIPS = ((2,), (3,))
FEATURES = NGRAMS + SKIPS
# Symbol-level features, which remain informative after a rare or out-of-vocabulary word.
SYMBOL_FEATURES = ((1,),)
_N_FEATURES = len(FEATURES) + len(SYMBOL_FEATURES)

# Log2 of the number of weight rows per feature (4 MB per feature).
_ROW_BITS = 17
_N_ROWS = _N_FEATURES << _ROW_BITS
_ROWS_PER_BLOCK = 4096
_WORDS_AT_ONCE = 16_384
_ROW_STARTS = WIDTH * np.arange(_WORDS_AT_ONCE)
# Maximum number of partial sums merged per group. Larger jobs use tree aggregation.
_FAN_IN = 256
# Pseudo-count added to the curvature to damp updates, so that rare features do not overfit.
_DAMPING = 1.0


@dataclass(frozen=True)
class MaxEntModel:
    """Language model over sequences encoded as binary values, with one `tree.dtype` ID per word."""

    tree: WordTree
    weights: np.ndarray

    @classmethod
    def untrained(cls, tree: WordTree) -> MaxEntModel:
        """Create a zero-weight model, which is equivalent to a unigram model."""
        return cls(tree, np.zeros((_N_ROWS, WIDTH), np.float32))

    @classmethod
    def from_frequencies(cls, frequencies: np.ndarray) -> MaxEntModel:
        """Create an untrained model for a vocabulary with one word per symbol."""
        return cls.untrained(
            WordTree.of(np.arange(N_SYMBOLS), frequencies, np.full(N_SYMBOLS, 1))
        )

    def __reduce__(self) -> tuple:
        """Pickle the weights as compressed float16, since every step sends them to all executors."""
        return _deserialize_model, (
            self.tree,
            zlib.compress(self.weights.astype(np.float16), level=1),
        )

    def log10_probabilities(self, sequences: pa.Array) -> np.ndarray:
        """Return the log10 probability of each sequence."""
        totals = np.zeros(len(sequences))
        for sequence_idx, _, odds, outcomes in self._decisions(sequences):
            probs = odds.take(_ROW_STARTS[: len(odds)] + outcomes) / _row_sums(odds)
            totals += np.bincount(
                sequence_idx, np.log10(probs, dtype=float), len(totals)
            )
        return totals

    def count_into(
        self, observed: np.ndarray, expected: np.ndarray, sequences: pa.Array
    ) -> None:
        """Accumulate the observed and expected outcome counts for each weight, in place."""
        for _, rows, odds, outcomes in self._decisions(sequences):
            odds /= np.repeat(_row_sums(odds), WIDTH).reshape(odds.shape)
            for feature_rows in rows:
                np.add.at(observed, feature_rows * WIDTH + outcomes, np.float32(1))
                _scatter_add_rows(expected.reshape(-1, WIDTH), feature_rows, odds)

    def _decisions(self, sequences: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the softmax decisions for every word, in chunks.

        Each tuple holds the sequence indices, the weight row indices per feature, the unnormalized
        probabilities of all outcomes, and the observed outcomes.
        """
        data, offsets = to_utf8_buffer(sequences)
        words = np.frombuffer(data, self.tree.dtype)
        offsets = offsets // self.tree.dtype.itemsize
        lengths = np.diff(offsets)
        sequence_idx = np.repeat(np.arange(len(lengths)), lengths)
        max_lookback = max(map(max, FEATURES + SYMBOL_FEATURES))
        positions = concat_ranges(
            offsets[:-1] + max_lookback * np.arange(1, len(lengths) + 1), lengths
        )
        runs = self.tree.runs_of(words)
        # Left-pad each sequence with a reserved word ID and symbol that occur nowhere else.
        padded = np.full(len(words) + max_lookback * len(lengths), self.tree.n_words)
        symbols = np.full(len(padded), N_SYMBOLS)
        padded[positions], symbols[positions] = words, self.tree.symbols[runs]

        for start in range(0, len(words), _WORDS_AT_ONCE):
            chunk = slice(start, start + _WORDS_AT_ONCE)
            context_hashes = np.array(
                [
                    _hash_context(padded, positions[chunk], distances)
                    for distances in FEATURES
                ]
                + [
                    _hash_context(symbols, positions[chunk], distances)
                    for distances in SYMBOL_FEATURES
                ]
            )
            for nodes, priors, outcomes in self.tree.class_decisions(
                symbols[positions[chunk]]
            ):
                rows = _hash_feature_rows(context_hashes + nodes)
                yield sequence_idx[chunk], rows, self._odds(priors, rows), outcomes
            word_decisions = self.tree.word_decisions(
                padded[positions[chunk]], runs[chunk]
            )
            for word_idx, nodes, priors, outcomes in word_decisions:
                rows = _hash_feature_rows(
                    context_hashes[: len(NGRAMS)].take(word_idx, axis=1) + nodes
                )
                yield sequence_idx[chunk][word_idx], rows, self._odds(
                    priors, rows
                ), outcomes

    def _odds(self, priors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        odds = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            odds += self.weights.take(feature_rows, axis=0)
        # Each gradient step changes a logit by at most 2, so no overflow guard is needed.
        np.exp(odds, out=odds)
        odds *= priors
        return odds


def gradient_step(
    model: MaxEntModel, sequences: DataFrame, n_tasks: int
) -> MaxEntModel:
    """Return the model after one gradient step on the `words` column, read by at most `n_tasks` tasks.

    The log-likelihood gradient is the observed minus the expected counts. Their mean estimates the
    curvature, which scales each weight's update. Executors aggregate both per block of weights.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _N_ROWS * WIDTH))
        for batch in batches:
            # float32 is faster, and precise enough for a single batch.
            counts = np.zeros(totals.shape, np.float32)
            for chunk in iter_balanced_batches(batch["words"]):
                model.count_into(*counts, chunk)
            totals += counts
        for block, (observed, expected) in enumerate(
            np.hsplit(totals, _N_ROWS // _ROWS_PER_BLOCK)
        ):
            if expected.any():
                sums = _pack_bfloat16([observed - expected, (observed + expected) / 2])
                yield pa.record_batch({"block": [block], "sums": [sums]})

    def merge_partial_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, task = ([part.as_py()] for part in key)
        yield pa.record_batch(
            {
                "block": block,
                "sums": [_pack_bfloat16(_sum_packed_batches(batches))],
                "task": task,
            }
        )

    def compute_update(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        gradient, curvature = _sum_packed_batches(batches)
        update = np.float16(gradient / (_N_FEATURES * (curvature + _DAMPING)))
        yield pa.record_batch({"block": [key[0].as_py()], "change": [update.tobytes()]})

    coalesced = sequences.select("words").coalesce(n_tasks)
    sums = coalesced.mapInArrow(compute_partial_sums, "block bigint, sums binary")
    sums = sums.withColumn("task", F.spark_partition_id().cast("bigint"))
    while n_tasks > _FAN_IN:
        rekeyed_sums = sums.withColumn("task", F.floor(F.col("task") / _FAN_IN))
        sums = rekeyed_sums.groupBy("block", "task").applyInArrow(
            merge_partial_sums, sums.schema
        )
        n_tasks = math.ceil(n_tasks / _FAN_IN)
    weights = model.weights.copy()
    # A collected query reads this setting when it is built, not when it is executed.
    with unless_chosen(sequences.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        updates = sums.groupBy("block").applyInArrow(
            compute_update, "block bigint, change binary"
        )
        for block, update in updates.collect():
            weights.reshape(-1, _ROWS_PER_BLOCK * WIDTH)[block] += np.frombuffer(
                update, np.float16
            )
    return replace(model, weights=weights)


def _pack_bfloat16(sums: np.ndarray | list[np.ndarray]) -> bytes:
    """Round and serialize to bfloat16, which has the range of float32 in half the bytes."""
    return np.uint16((np.float32(sums).view(np.uint32) + 0x8000) >> 16).tobytes()


def _sum_packed_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    parts = (
        np.frombuffer(part.as_buffer(), np.uint16)
        for b in batches
        for part in b["sums"]
    )
    unpacked = (
        (part.astype(np.uint32) << 16).view(np.float32).astype(float) for part in parts
    )
    return sum(unpacked).reshape(2, -1)


def _deserialize_model(tree: WordTree, packed: bytes) -> MaxEntModel:
    weights = np.frombuffer(zlib.decompress(packed), np.float16)
    # `np.add.at` is many times slower on arrays whose dtype object was unpickled.
    return MaxEntModel(tree, weights.astype(np.float32).reshape(-1, WIDTH))


def _row_sums(table: np.ndarray) -> np.ndarray:
    """Sum each row by pairwise addition, which is much faster than reducing along a short axis."""
    sums = table.ravel()
    while len(sums) > len(table):
        sums = sums[::2] + sums[1::2]
    return sums


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply `np.add.at` column by column for speed, using a complex view to add two at a time."""
    for table_col, values_col in zip(
        table.view(np.complex64).T, values.view(np.complex64).T
    ):
        np.add.at(table_col, rows, values_col)


def _hash_context(
    padded: np.ndarray, positions: np.ndarray, distances: tuple[int, ...]
) -> np.ndarray:
    """Hash the tokens at the given lookback distances from each position."""
    context_hash = np.uint64(0)
    for distance in distances:
        context_hash = mix64(
            context_hash + padded[positions - distance].view(np.uint64)
        )
    return context_hash


def _hash_feature_rows(keys: np.ndarray) -> np.ndarray:
    """Hash each feature's keys to row indices in that feature's slice of the weight table."""
    slots = keys * np.uint64(GOLDEN_RATIO_64)
    slots >>= np.uint64(64 - _ROW_BITS)
    for feature, feature_slots in enumerate(slots):
        feature_slots += np.uint64(feature << _ROW_BITS)
    return slots.view(np.int64)
