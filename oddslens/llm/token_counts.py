"""Token counting with a public tokenizer. Tasks return only counts, never token ids.

Texts are split at boundaries that no token crosses, so a long text uses no more memory than many
short ones. The pieces are deduplicated and passed to the tokenizer's batch encoder in evenly sized
batches, then their token counts are summed per text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.llm.arrays import lengths_to_offsets
from oddslens.llm.batches import (
    iter_balanced_batches,
    extract_substrings,
    to_utf8_buffer,
)

_SPLIT_BYTES = 8 << 20
_ENCODE_BYTES = 16 << 10
_PART_CHARS = 8 << 10
# Longer than any special token.
_CONTEXT_CHARS = 64
_WORD_END = re.compile(r"[^\W_](?=\W)|\S(?=\s)")

# Vocabularies represent a space literally, or with the byte-level BPE or SentencePiece marker.
_TOKEN_ACROSS_SPACE = re.compile("[^ Ġ▁][ Ġ▁]")
_PROBE = "One of the 2 cafés, isn't it? In the end: ( a b ) 10 000 д ж <s> x\n\n y  z ."


@dataclass(frozen=True)
class _Encoder:
    """A loaded tokenizer. `adds_space` is True if it prepends a space to every text."""

    lengths: Callable[[list[str]], list[int]]
    ids: Callable[[str], list[int]]
    vocabulary: Callable[[], list[str]]
    adds_space: bool


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`; a null text has no tokens.

    The tokenizer is a `.json` file from the tokenizers library or a SentencePiece `.model`. It is
    read on the driver and shipped to the executors. No special tokens, truncation or padding are
    applied, and special tokens within a text follow the library's default handling. Texts are not
    split if the tokenizer's tokens can span a space. Rows are counted independently, so duplicates
    get the same count and empty input gives empty output.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _LOADERS:
        raise ValueError(f"a tokenizer is a .json or a .model file, not {path.name}")
    loader = _LOADERS[path.suffix]
    definition = path.read_bytes()
    count_fn = (
        _count_by_pieces if _can_split_on_spaces(loader(definition)) else _count_whole
    )

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = loader(definition)
        for texts in batches:
            counts = [
                count_fn(encoder, chunk)
                for chunk in iter_balanced_batches(texts, _SPLIT_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", F.arrow_udf(count_tokens, "bigint")("text"))


def _load_json(definition: bytes) -> _Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return _Encoder(
        count_tokens, encode, lambda: list(tokenizer.get_vocab()), adds_space=False
    )


def _load_sentencepiece(definition: bytes) -> _Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return _Encoder(
        lambda texts: list(map(len, model.encode(texts, num_threads=1))),
        model.encode,
        lambda: model.id_to_piece(list(range(len(model)))),
        adds_space=True,
    )


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}


def _can_split_on_spaces(encoder: _Encoder) -> bool:
    """Return True if no token spans a space and splitting preserves the probe text's count."""
    probe = pa.array([_PROBE])
    spans_space = any(map(_TOKEN_ACROSS_SPACE.search, encoder.vocabulary()))
    return (
        not spans_space
        and _count_by_pieces(encoder, probe)[0] == _count_whole(encoder, probe)[0]
    )


def _count_whole(encoder: _Encoder, texts: pa.Array) -> np.ndarray:
    batches = iter_balanced_batches(texts, _ENCODE_BYTES)
    return np.array(
        [n for batch in batches for n in encoder.lengths(batch.to_pylist())], np.int64
    )


def _count_by_pieces(encoder: _Encoder, texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    split_points = _find_safe_split_points(np.frombuffer(data, np.uint8), offsets)
    first_split = np.searchsorted(split_points, offsets)
    starts = np.insert(
        split_points + encoder.adds_space, first_split[:-1], offsets[:-1]
    )
    ends = np.insert(split_points, first_split[1:], offsets[1:])
    pieces = extract_substrings(
        data, starts, ends, np.arange(len(starts))
    ).dictionary_encode()
    is_long = pc.binary_length(pieces.dictionary).to_numpy() > _ENCODE_BYTES
    token_counts = np.empty(len(is_long), np.int64)
    token_counts[~is_long] = _count_whole(encoder, pieces.dictionary.filter(~is_long))
    for index in np.flatnonzero(is_long):
        token_counts[index] = _count_long_text(
            encoder, pieces.dictionary[index].as_py()
        )
    ends = lengths_to_offsets(token_counts[pieces.indices.to_numpy()])
    return np.diff(ends[first_split + np.arange(len(offsets))])


def _count_long_text(encoder: _Encoder, text: str) -> int:
    """Count the tokens of a long text without spaces, splitting at line breaks or punctuation.

    A split is made only where the following text changes no preceding token. Each chunk is encoded
    with the end of the previous chunk as left context, whose tokens are then subtracted, so that
    the tokenizer adds no prefix to the chunk. A single very long word has no split point and is
    encoded whole.
    """
    n_tokens = 0
    start = 0
    n_context_tokens = 0
    pos = _PART_CHARS
    while boundary := _WORD_END.search(text, pos):
        pos = boundary.end()
        context_start = max(0, pos - _CONTEXT_CHARS)
        context_ids = encoder.ids(text[context_start:pos])
        if (
            encoder.ids(text[context_start : pos + _CONTEXT_CHARS])[: len(context_ids)]
            == context_ids
        ):
            n_tokens += encoder.lengths([text[start:pos]])[0] - n_context_tokens
            start = context_start
            n_context_tokens = len(context_ids)
            pos = pos + _PART_CHARS
    return n_tokens + encoder.lengths([text[start:]])[0] - n_context_tokens


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of single spaces between known non-whitespace characters of one text."""
    is_non_space = (data > 0x20) & (data != 0x7F)
    # All non-ASCII whitespace starts with one of these bytes, as does SentencePiece's space marker.
    for lead_bytes, n_bytes in (([0xC2], 2), ([0xE1, 0xE2, 0xE3, 0xEF], 3)):
        possible_spaces = np.flatnonzero(np.isin(data, lead_bytes, kind="sort"))
        is_non_space.put(
            possible_spaces[:, None] + np.arange(n_bytes), False, mode="clip"
        )
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-2] = (data[1:-1] == 0x20) & is_non_space[:-2] & is_non_space[2:]
    is_safe[offsets] = is_safe[offsets - 1] = False
    return np.flatnonzero(is_safe)
