"""Vectorized word tokenization and hashing, without allocating a string per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from oddslens.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, rolling_hashes
from oddslens.llm.batches import extract_substrings, to_utf8_buffer

_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordRule:
    """A word is a run of bytes that match `letter`, after lowercasing A-Z if `lower` is set."""

    letter: bytes
    lower: bool

    @cached_property
    def letter_flags(self) -> bytes:
        """Lookup table mapping each byte value to 1 for a word character or 0 for a delimiter."""
        return bytes(
            bool(re.match(self.letter, bytes([value]))) for value in range(256)
        )


VERBATIM = WordRule(rb"[^\x20\x09-\x0D]", lower=False)
LOWER_CASE = WordRule(rb"[^\x20\x09-\x0D]", lower=True)
NO_PUNCTUATION = WordRule(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True)


class TokenizedTexts:
    """The words of a batch of non-null texts, indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains the words in
    `[offsets[t], offsets[t + 1])`.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        data, self.text_starts = to_utf8_buffer(texts)
        self.data = data.lower() if rule.lower else data
        is_letter = np.frombuffer(
            b"\0" + self.data.translate(rule.letter_flags) + b"\0", bool
        )
        letter_before = is_letter[:-1]
        letter_after = is_letter[1:]
        is_boundary = letter_before != letter_after
        is_boundary[self.text_starts] = True
        self.starts = np.flatnonzero(is_boundary & letter_after)
        self.ends = np.flatnonzero(is_boundary & letter_before)
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(self._read(self.starts, lengths)) + lengths.view(
            np.uint64
        ) * np.uint64(GOLDEN_RATIO_64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self._read(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        np.add.at(hashes, word_indices, mix64(chunks ^ mix64(chunk_offsets)))
        return hashes

    @cached_property
    def beginnings(self) -> np.ndarray:
        """The two-byte prefix of each word, as an integer that preserves lexicographic order."""
        lengths = np.minimum(self.ends - self.starts, 2)
        return self._read(self.starts, lengths).astype(np.uint16).byteswap()

    def shingle_starts(self, width: int) -> np.ndarray:
        """Return the start index of each shingle (`width` consecutive words within one text)."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle."""
        starts = self.shingle_starts(width)
        return starts, rolling_hashes(self.hashes, width)[starts]

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as strings."""
        return extract_substrings(self.data, self.starts, self.ends, indices)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return uint64_windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
