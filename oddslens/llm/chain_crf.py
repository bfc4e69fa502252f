"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with two tags.

Each word is tagged as inside or outside a span. A tag sequence is scored by its transition weights
plus the hashed feature weights of the words inside spans: the word, its stems and its neighbours.
Training supports partial labels by marginalising over unknown tags (Tsuboi et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oddslens.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from oddslens.llm.batches import iter_balanced_batches
from oddslens.llm.words import NO_PUNCTUATION, TokenizedTexts

OUTSIDE, INSIDE, UNKNOWN = 0, 1, -1
# Prefix lengths, in bytes, used as stems to match other inflections of a word.
STEM_BYTES = (4, 5, 6, 7)
N_WORD_FORMS = 1 + 2 * len(STEM_BYTES)

# 2^20 weights in total (4 MB).
_FEATURE_HASH_BITS = 20
_STEP_BYTES = 1 << 16
_MAX_EPOCHS = 30
_LEARNING_RATE = 1.0
# Initial AdaGrad accumulator value, so that a single small gradient cannot cause a large update.
_DAMPING = 0.1
# Prior before training: about one word in 400 starts a span.
_INITIAL_TRANSITIONS = ((0.0, -6.0), (0.0, -6.0))
_MAX_LOG_ODDS = 40.0
# Words with a gradient below this threshold are already tagged well enough to skip the update.
_TOLERANCE = 1e-4


def iter_word_batches(texts: pa.Array) -> Iterator[TokenizedTexts]:
    """Tokenize the texts in batches, yielding the words to tag."""
    return (
        TokenizedTexts(batch, NO_PUNCTUATION) for batch in iter_balanced_batches(texts)
    )


def hash_word_forms(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield the word hashes, then the hashes of each stem without and with the word length."""
    yield words.hashes
    lengths = words.ends - words.starts
    prefixes = np.ndarray(len(words.data), "<u8", words.data + bytes(8), strides=(1,))[
        words.starts
    ]
    for n_bytes in STEM_BYTES:
        stems = mix64(
            prefixes << (64 - 8 * np.minimum(lengths, n_bytes)).view(np.uint64)
        )
        yield stems
        yield stems ^ lengths.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)


def get_neighbour_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return the previous and next word hashes as two rows, with 0 at text boundaries."""
    neighbours = np.array([np.roll(words.hashes, 1), np.roll(words.hashes, -1)])
    has_words = words.counts > 0
    neighbours[0, words.offsets[:-1][has_words]] = neighbours[
        1, words.offsets[1:][has_words] - 1
    ] = 0
    return neighbours


def compute_feature_indices(words: TokenizedTexts) -> np.ndarray:
    """Return indices into the weight vector, with one row per feature and one column per word."""
    keys = np.array([*hash_word_forms(words), *get_neighbour_hashes(words)])
    keys += np.arange(len(keys), dtype=np.uint64)[:, None]
    keys *= np.uint64(GOLDEN_RATIO_64)
    return (keys >> np.uint64(64 - _FEATURE_HASH_BITS)).view(np.int64)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF model with hashed feature weights and transition weights indexed as `[from, to]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls) -> ChainCrf:
        """Return the initial model, which predicts no spans."""
        return cls(
            np.zeros(1 << _FEATURE_HASH_BITS, np.float32),
            np.array(_INITIAL_TRANSITIONS),
        )

    @classmethod
    def fit(cls, texts: pa.Array, tags: np.ndarray, max_steps: int) -> ChainCrf:
        """Maximise the likelihood of the word tags with AdaGrad, in mini-batches of about 64 kB.

        The texts should be shuffled beforehand. Training runs for multiple epochs.
        """
        model = cls.untrained()
        batches = list(iter_balanced_batches(texts, _STEP_BYTES))
        offsets = lengths_to_offsets(
            [len(TokenizedTexts(batch, NO_PUNCTUATION)) for batch in batches]
        )
        weight_grad_sq = np.full(len(model.weights), _DAMPING)
        transition_grad_sq = np.full((2, 2), _DAMPING)
        grad_sums = np.zeros(len(model.weights))
        for step in range(
            min(max_steps, _MAX_EPOCHS * len(batches)) if len(tags) else 0
        ):
            batch_idx = step % len(batches)
            words = TokenizedTexts(batches[batch_idx], NO_PUNCTUATION)
            features = compute_feature_indices(words)
            word_grad, transition_grad = model.gradient(
                words, features, tags[offsets[batch_idx] : offsets[batch_idx + 1]]
            )
            active_words = np.flatnonzero(np.abs(word_grad) > _TOLERANCE)
            features = features[:, active_words]
            np.add.at(
                grad_sums,
                features.ravel(),
                np.tile(word_grad[active_words], len(features)),
            )
            # Duplicate feature indices are safe: each occurrence writes the same new value.
            weight_grad = grad_sums[features]
            weight_grad_sq[features] += weight_grad**2
            model.weights[features] += (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[features])
            )
            grad_sums[features] = 0
            transition_grad_sq += transition_grad**2
            model.transitions[:] += (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )
        return model

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its full text."""
        emissions = self._odds(compute_feature_indices(words))
        return forward_backward(emissions, np.exp(self.transitions), words.offsets)[0]

    def gradient(
        self, words: TokenizedTexts, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to word scores and transitions."""
        emissions = self._odds(features)
        transitions = np.exp(self.transitions)
        expected = forward_backward(emissions, transitions, words.offsets)
        allowed = np.array([tags != INSIDE, tags != OUTSIDE])
        observed = forward_backward(emissions * allowed, transitions, words.offsets)
        return observed[0] - expected[0], observed[1] - expected[1]

    def _odds(self, features: np.ndarray) -> np.ndarray:
        scores = (
            self.weights[features]
            .sum(axis=0, dtype=float)
            .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        return np.array([np.ones_like(scores), np.exp(scores)])


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's probability of being inside a span, and the expected transition counts.

    `emissions[tag, word]` and `transitions[from, to]` are the potentials. Every text starts and
    ends in the outside state, so separating the texts with an outside-only position lets them be
    processed as a single chain while remaining independent.
    """
    is_word = np.insert(np.ones(emissions.shape[1], bool), offsets, False)
    chain = np.array([np.ones(len(is_word)), np.zeros(len(is_word))])
    for chain_row, emission_row in zip(chain, emissions):
        chain_row[is_word] = emission_row
    forward = _compute_messages(transitions[:, :, None] * chain)
    backward = _compute_messages(transitions.T[:, :, None] * chain[:, ::-1])[:, ::-1]
    pair_marginals = forward[:, None, :-1] * transitions[:, :, None] * backward[:, 1:]
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    return pair_marginals[:, INSIDE].sum(axis=0)[is_word[1:]], pair_marginals.sum(
        axis=2
    )


def _compute_messages(steps: np.ndarray) -> np.ndarray:
    """Return the tag distribution after each matrix in `steps[from, to, position]`.

    This is a parallel prefix scan: adjacent matrices are multiplied in pairs, and recursing on the
    half-length chain gives every second message. The number of array operations is therefore
    logarithmic in the text length.
    """
    n_positions = steps.shape[2]
    messages = np.empty((2, n_positions))
    messages[:, 0] = steps[:, :, 0].sum(axis=0)
    if n_positions > 1:
        first = steps[:, :, : n_positions - 1 : 2]
        second = steps[:, :, 1::2]
        products = first[:, :1] * second[0] + first[:, 1:] * second[1]
        messages[:, 1::2] = _compute_messages(products / products.sum(axis=(0, 1)))
        prev_messages = messages[:, 1 : n_positions - 1 : 2]
        even_steps = steps[:, :, 2::2]
        messages[:, 2::2] = (
            prev_messages[0] * even_steps[0] + prev_messages[1] * even_steps[1]
        )
    return messages / messages.sum(axis=0)
