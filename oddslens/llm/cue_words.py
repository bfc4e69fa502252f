"""Infer word-level tags from document-level labels (weak supervision).

Every word of an unflagged document is tagged outside, while a flagged document contains a span
somewhere. In flagged documents, cue words are tagged inside: words and stems significantly
associated with the flag. Words that are also common in unflagged documents are tagged outside, and
the rest are left unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oddslens.llm.arrays import distinct, lookup_indices
from oddslens.llm.chain_crf import (
    INSIDE,
    N_WORD_FORMS,
    OUTSIDE,
    UNKNOWN,
    get_neighbour_hashes,
    hash_word_forms,
    iter_word_batches,
)

# Minimum ratio of a cue's frequency in flagged text to its frequency in unflagged text.
_MIN_LIFT = 20
# Word forms with fewer occurrences cannot reach significance, so they are not tested.
_MIN_OCCURRENCES = 3


def infer_word_tags(texts: pa.Array, flagged: np.ndarray) -> np.ndarray:
    """Infer a tag for every word in `texts`, given a boolean mask of the flagged texts."""
    word_counts = np.concatenate([words.counts for words in iter_word_batches(texts)])
    in_flagged_text = np.repeat(flagged, word_counts)
    tags = np.where(in_flagged_text, np.int8(UNKNOWN), np.int8(OUTSIDE))
    if in_flagged_text.all() or not in_flagged_text.any():
        return tags

    flagged_words, unflagged_words = (
        _WordSample.of(texts.filter(mask), word_counts[mask])
        for mask in (flagged, ~flagged)
    )
    results = [
        _evaluate_candidates(flagged_words, unflagged_words, form_idx)
        for form_idx in range(N_WORD_FORMS)
    ]
    is_cue = np.any([is_cue for _, is_cue in results], axis=0)
    has_high_lift = results[0][0]
    tags[in_flagged_text] = np.select(
        [~has_high_lift, is_cue], [OUTSIDE, INSIDE], UNKNOWN
    )
    return tags


@dataclass(frozen=True)
class _WordSample:
    """Per-word form hashes (`keys`) and context (`surroundings`: neighbour hashes, text index)."""

    keys: np.ndarray
    surroundings: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_counts: np.ndarray) -> _WordSample:
        """Build a sample from texts and their word counts."""
        features = np.empty((N_WORD_FORMS + 3, word_counts.sum()), np.uint32)
        offset = 0
        for words in iter_word_batches(texts):
            features[:-1, offset : offset + len(words)] = np.array(
                [*hash_word_forms(words), *get_neighbour_hashes(words)]
            )
            offset += len(words)
        features[-1] = np.repeat(np.arange(len(texts), dtype=np.uint32), word_counts)
        return cls(features[:N_WORD_FORMS], features[N_WORD_FORMS:])

    def __len__(self) -> int:
        return self.keys.shape[1]

    def sightings(self, codes: np.ndarray, n_codes: int) -> np.ndarray:
        """Count the independent occurrences of each code, skipping words with a negative code.

        Duplicated passages repeat the same neighbours, and a text tends to repeat its topic words.
        The count is therefore the number of distinct neighbours, capped at the square of the number
        of distinct texts.
        """
        is_valid = codes >= 0
        shifted_codes = codes[is_valid].astype(np.int64) << 32
        *n_neighbours, n_texts = (
            np.bincount(
                distinct(shifted_codes | context[is_valid]) >> 32, minlength=n_codes
            )
            for context in self.surroundings
        )
        return np.minimum.reduce([n_texts**2, *n_neighbours])


def _evaluate_candidates(
    flagged_words: _WordSample, unflagged_words: _WordSample, form_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    """Test one form of each flagged word, returning masks for high lift and significant cues."""
    encoded = pa.array(flagged_words.keys[form_idx]).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    n_flagged = flagged_words.sightings(codes, len(keys))
    n_unflagged = unflagged_words.sightings(
        lookup_indices(keys, unflagged_words.keys[form_idx]), len(keys)
    )
    has_high_lift = n_flagged * len(unflagged_words) >= _MIN_LIFT * n_unflagged * len(
        flagged_words
    )

    # By the Chernoff bound, fewer than one false positive is expected to reach the threshold.
    base_rate = len(flagged_words) / (len(flagged_words) + len(unflagged_words))
    n_total = n_flagged + n_unflagged
    log_likelihood_ratio = n_flagged * np.log(n_flagged / n_total / base_rate)
    log_likelihood_ratio += n_unflagged * np.log(
        np.maximum(n_unflagged, 1) / n_total / (1 - base_rate)
    )
    is_tested = n_total >= _MIN_OCCURRENCES
    is_cue = (
        has_high_lift
        & is_tested
        & (log_likelihood_ratio > np.log(max(is_tested.sum(), 1)))
    )
    return has_high_lift[codes], is_cue[codes]
