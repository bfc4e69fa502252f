"""Deduplicate long passages that occur in an earlier document, using fixed-block anchors.

1. Split each document into blocks of half a window and index them. Every window, regardless of
   alignment, contains one complete block.
2. Probe the index with the rolling hash at every word. A matched block becomes an anchor.
3. Extend each hit, and each matched block, left and right into the surrounding windows. Extensions
   are matched by fingerprint rather than pairwise, so the cost is linear, not quadratic, in the
   number of documents that share a passage.
4. Merge overlapping extensions that also occur in an earlier document into maximal repeats.

Anchor collisions are harmless, since a false positive yields no matching window. Windows are
compared by 64-bit fingerprint within a shard or bucket, with an error rate of about 1 in 10^13.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.llm.arrays import (
    range_coverage_mask,
    to_list_array,
    lengths_to_offsets,
    lookup_indices,
    run_start_mask,
)
from oddslens.llm.batches import iter_balanced_batches, records
from oddslens.llm.shards import SHARD_BYTES, Entries, Shards, hash_to_bucket
from oddslens.llm.words import VERBATIM, TokenizedTexts

WINDOW_WORDS = 50

_NULL_DOC_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = """
    n_words bigint, n_removed bigint, kept_text string,
    repeats array<struct<first_word: bigint, n_words: bigint, source_id: bigint>>
"""


def with_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the words in any window that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the
    original input, and repeats within a single document are ignored. Adds these columns:

    - `n_words` and `n_removed`;
    - `kept_text`: the text without the repeated words and their trailing whitespace;
    - `repeats`: the maximal runs of repeated words, zero-indexed, each with the earliest document
      that contains its first window.

    A null text has no words and an empty `kept_text`. Rows with the same id are not deduplicated
    against each other. Rows with a null id are ordered last.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    shards = Shards(docs, shard_bytes)
    block_words = (window_words + 1) // 2
    probes = shards.ask(
        partial(_build_probes, block_words, shards.count),
        "key int, indexed boolean, twice boolean",
    )
    anchors = shards.answer(probes, _match_repeated_blocks, "key int")
    extensions = shards.ask(
        partial(_extend_matches, block_words, window_words, shards.count),
        "fingerprint bigint, doc_id bigint, twice boolean",
        known=anchors,
    )
    sources = shards.answer(
        extensions, _find_first_occurrences, "fingerprint bigint, doc_id bigint"
    )
    return shards.annotate(
        partial(_remove_shard_repeats, window_words), _RESULT_SCHEMA, known=sources
    )


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages from `text`, and drop documents that consist only of repeats.

    Texts without repeats, including null and empty ones, and all other columns are unchanged.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    is_unchanged = F.col("n_removed") == 0
    retained = with_repeats(packed, window_words).filter(
        is_unchanged | F.expr("n_removed < n_words")
    )
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    return retained.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _tokenize_batches(docs: pa.Table) -> Iterator[TokenizedTexts]:
    return (
        TokenizedTexts(texts, VERBATIM)
        for texts in iter_balanced_batches(docs["text"].combine_chunks())
    )


def _compute_rolling_hashes(docs: pa.Table, *widths: int) -> list[np.ndarray]:
    """Return the per-document word counts, followed by the shingle hashes for each width."""
    batches = [
        [words.counts, *(words.shingles(width)[1] for width in widths)]
        for words in _tokenize_batches(docs)
    ]
    return [np.concatenate(column) for column in zip(*batches)]


def _get_doc_ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].cast(pa.int64()).fill_null(_NULL_DOC_ID).to_numpy()


def _pack_bucket_keys(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack a bucket and a hash's low 32 bits into one key; only those bits need to be shuffled."""
    return buckets.astype(np.int64) << 32 | hashes.astype(np.uint32)


def _build_probes(block_words: int, n_buckets: int, docs: pa.Table) -> Entries:
    """Return a shard's distinct rolling hashes, flagging those that are indexed blocks."""
    tagged_keys = []
    for words in _tokenize_batches(docs):
        starts, hashes = words.shingles(block_words)
        is_unaligned = (starts - words.offsets[words.owners[starts]]) % block_words != 0
        tagged_keys.append(
            _pack_bucket_keys(hash_to_bucket(hashes, n_buckets), hashes) << 1
            | is_unaligned
        )
    # The tag bit sorts an indexed block before any probes with the same key.
    tagged_keys = np.sort(np.concatenate(tagged_keys))
    run_starts = np.flatnonzero(run_start_mask(tagged_keys >> 1))
    distinct_keys = tagged_keys[run_starts]
    return {
        "bucket": (distinct_keys >> 33).astype(np.int32),
        "key": (distinct_keys >> 1).astype(np.int32),
        "indexed": distinct_keys & 1 == 0,
        "twice": np.diff(run_starts, append=len(tagged_keys)) > 1,
    }


def _match_repeated_blocks(probes: Entries) -> Entries:
    """Return the probes that match an indexed block occurring more than once."""
    block_idx = lookup_indices(probes["key"][probes["indexed"]], probes["key"])
    hits = np.flatnonzero(block_idx >= 0)
    n_occurrences = np.bincount(block_idx[hits], 1 + probes["twice"][hits])
    hits = hits[n_occurrences[block_idx[hits]] > 1]
    return {"shard": probes["shard"][hits], "key": probes["key"][hits]}


def _extend_matches(
    block_words: int,
    window_words: int,
    n_buckets: int,
    docs: pa.Table,
    anchors: Entries,
) -> Entries:
    """Extend a shard's hits to distinct windows, each with its smallest `doc_id` in the shard."""
    n_words, probes, windows = _compute_rolling_hashes(docs, block_words, window_words)
    anchor_keys = _pack_bucket_keys(anchors["bucket"], anchors["key"])
    hits = np.flatnonzero(
        lookup_indices(
            anchor_keys, _pack_bucket_keys(hash_to_bucket(probes, n_buckets), probes)
        )
        >= 0
    )

    probe_offsets = lengths_to_offsets(np.maximum(n_words - block_words + 1, 0))
    n_windows = np.maximum(n_words - window_words + 1, 0)
    doc_idx = np.searchsorted(probe_offsets, hits, side="right") - 1
    # A window starts less than one block before the first complete block it contains.
    start_bounds = hits - probe_offsets[doc_idx] + np.array([[1 - block_words], [1]])
    starts, ends = lengths_to_offsets(n_windows)[doc_idx] + np.clip(
        start_bounds, 0, n_windows[doc_idx]
    )
    is_candidate = range_coverage_mask(starts, ends, len(windows))

    fingerprints = windows[is_candidate]
    doc_ids = np.repeat(_get_doc_ids(docs), n_windows)[is_candidate]
    order = np.argsort(fingerprints)
    run_starts = np.flatnonzero(run_start_mask(fingerprints[order]))
    fingerprints = fingerprints[order[run_starts]]
    return {
        "bucket": hash_to_bucket(fingerprints, n_buckets),
        "fingerprint": fingerprints.view(np.int64),
        "doc_id": np.minimum.reduceat(doc_ids[order], run_starts),
        "twice": np.diff(run_starts, append=len(order)) > 1,
    }


def _find_first_occurrences(extensions: Entries) -> Entries:
    """Return each window's earliest document, for the shards that may contain a later copy."""
    fingerprints = extensions["fingerprint"]
    doc_ids = extensions["doc_id"]
    window_idx = lookup_indices(fingerprints, fingerprints)
    min_doc_ids = np.full(len(doc_ids), _NULL_DOC_ID)
    np.minimum.at(min_doc_ids, window_idx, doc_ids)
    may_repeat = (min_doc_ids[window_idx] < doc_ids) | extensions["twice"]
    return {
        "shard": extensions["shard"][may_repeat],
        "fingerprint": fingerprints[may_repeat],
        "doc_id": min_doc_ids[window_idx[may_repeat]],
    }


def _remove_shard_repeats(
    window_words: int, docs: pa.Table, sources: Entries
) -> pa.Table:
    """Merge a shard's repeated windows into maximal repeats and remove them from the text."""
    _, windows = _compute_rolling_hashes(docs, window_words)
    source_idx = lookup_indices(sources["fingerprint"], windows.view(np.int64))
    source_ids = np.append(sources["doc_id"], _NULL_DOC_ID)[source_idx]
    doc_ids = _get_doc_ids(docs)
    results = []
    for words in _tokenize_batches(docs):
        starts = words.shingle_starts(window_words)
        batch_source_ids, source_ids = np.split(source_ids, [len(starts)])
        batch_doc_ids, doc_ids = np.split(doc_ids, [len(words.counts)])
        is_repeat = batch_source_ids < batch_doc_ids[words.owners[starts]]
        results.append(
            _remove_repeated_windows(
                words, starts[is_repeat], batch_source_ids[is_repeat], window_words
            )
        )
    return pa.concat_tables(results)


def _remove_repeated_windows(
    words: TokenizedTexts,
    window_starts: np.ndarray,
    source_ids: np.ndarray,
    window_words: int,
) -> pa.Table:
    """Build the result columns for a batch from the start indices of its repeated windows."""
    is_run_start = run_start_mask(words.owners[window_starts])
    is_run_start[1:] |= np.diff(window_starts) > window_words
    starts = window_starts[is_run_start]
    ends = window_starts[np.roll(is_run_start, -1)] + window_words
    text_idx = words.owners[starts]
    repeats = records(
        first_word=starts - words.offsets[text_idx],
        n_words=ends - starts,
        source_id=source_ids[is_run_start],
    )
    repeat_offsets = np.searchsorted(starts, words.offsets)

    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.text_starts[text_idx + 1])
    kept_bytes = b"".join(
        words.data[a:b] for a, b in zip([0, *byte_ends], [*byte_starts, None])
    )
    text_offsets = (
        words.text_starts - lengths_to_offsets(byte_ends - byte_starts)[repeat_offsets]
    )
    buffers = [
        None,
        pa.py_buffer(text_offsets.astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    return pa.table(
        {
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[repeat_offsets]),
            "kept_text": pa.Array.from_buffers(pa.string(), len(words.counts), buffers),
            "repeats": to_list_array(repeats, repeat_offsets),
        }
    )
