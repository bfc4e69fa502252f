"""Exact term counts by language and source, with document frequencies.

No text is shuffled. Each task processes its documents one shard at a time and sorts pointers to
their words (see `pointer_sort`). Within a run of equal words the pointers stay ordered by source
and document, so both counts can be derived from the run. Each shard emits one row of arrays per
term bucket, and each bucket merges those rows incrementally. The most frequent word therefore costs
one entry per shard and source, and a bucket needs little more memory than its own vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddslens.llm.arrays import (
    flat,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from oddslens.llm.batches import iter_balanced_batches
from oddslens.llm.pointer_sort import argsort_words
from oddslens.llm.shards import SHARD_BYTES, hash_to_bucket
from oddslens.llm.words import WordRule, TokenizedTexts

# A term is a run of lowercased ASCII letters and non-ASCII characters.
TERMS = WordRule(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]", lower=True)

_SHARD_COUNTS_SCHEMA = """
    lang string, bucket int, terms array<string>, n_documents array<int>, n_sources array<int>,
    sources array<string>, source_codes array<int>, counts array<int>
"""
_BUCKET_COUNTS_SCHEMA = """
    lang string, bucket int, number int, term string, n_documents bigint, lang_count bigint,
    n_sources bigint, is_first boolean, source string, count bigint
"""
_SHARDS_PER_BUCKET = 2
# A bucket merges its input in chunks of about this many bytes.
_MERGE_BYTES = 16 << 20


def term_counts(
    docs: DataFrame,
    total_bytes: int,
    min_documents: int = 1,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the `count` per `lang`, `term` and `source`. The input columns must be non-null.

    `lang_count`, `n_documents` and `n_sources` are the term's totals across the language; terms in
    fewer than `min_documents` documents are dropped. Within a language, `bucket` and `number` also
    identify a term, and `is_first` flags one row per term. `total_bytes` should approximate the
    size of all texts so that each bucket fits in one task.
    """
    n_buckets = max(1, math.ceil(total_bytes / (_SHARDS_PER_BUCKET * shard_bytes)))

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sorting packs each source into fewer shards, so its terms are emitted less often.
            batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
            for texts in iter_balanced_batches(batch["text"], shard_bytes):
                yield _count_shard_terms(batch[: len(texts)], n_buckets)
                batch = batch[len(texts) :]

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_bucket_counts(batches, min_documents).to_batches()

    shard_counts = docs.select("lang", "source", "text").mapInArrow(
        count_shards, _SHARD_COUNTS_SCHEMA
    )
    return shard_counts.groupBy("lang", "bucket").applyInArrow(
        merge_bucket, _BUCKET_COUNTS_SCHEMA
    )


def _count_shard_terms(docs: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Return `_SHARD_COUNTS_SCHEMA` rows for documents sorted by language and source."""
    words = TokenizedTexts(docs["text"], TERMS)
    langs, sources = (docs[name].dictionary_encode() for name in ("lang", "source"))
    lang_ids = langs.indices.to_numpy()
    source_ids = sources.indices.to_numpy()
    lang_offsets = np.append(words.offsets[:-1][run_start_mask(lang_ids)], len(words))
    order, is_term_start = argsort_words(words, lang_offsets)

    doc_indices = words.owners[order]
    term_starts = np.flatnonzero(is_term_start)
    entry_starts = np.flatnonzero(
        is_term_start | run_start_mask(source_ids[doc_indices])
    )
    doc_starts = np.flatnonzero(is_term_start | run_start_mask(doc_indices))
    first_entries = entry_starts.searchsorted(term_starts)
    n_sources = np.diff(first_entries, append=len(entry_starts))
    n_documents = np.diff(doc_starts.searchsorted(term_starts), append=len(doc_starts))
    terms = words.spelled(order[term_starts])

    buckets = hash_to_bucket(TokenizedTexts(terms, TERMS).hashes, n_buckets)
    group_keys = lang_ids[doc_indices[term_starts]] * np.int64(n_buckets) + buckets
    key_order = np.argsort(group_keys, kind="stable")
    term_offsets = np.append(
        np.flatnonzero(run_start_mask(group_keys[key_order])), len(terms)
    )
    entries = concat_ranges(first_entries[key_order], n_sources[key_order])
    entry_offsets = lengths_to_offsets(n_sources[key_order])[term_offsets]
    row_langs, row_buckets = np.divmod(
        group_keys[key_order[term_offsets[:-1]]], n_buckets
    )
    row_sources, source_offsets, codes = _dictionary_encode_rows(
        source_ids[doc_indices[entry_starts[entries]]], entry_offsets
    )
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(row_langs),
            "bucket": row_buckets.astype(np.int32),
            "terms": to_list_array(terms.take(key_order), term_offsets),
            "n_documents": to_list_array(
                n_documents[key_order].astype(np.int32), term_offsets
            ),
            "n_sources": to_list_array(
                n_sources[key_order].astype(np.int32), term_offsets
            ),
            "sources": to_list_array(
                sources.dictionary.take(row_sources), source_offsets
            ),
            "source_codes": to_list_array(codes, entry_offsets),
            "counts": to_list_array(
                np.diff(entry_starts, append=len(words))[entries].astype(np.int32),
                entry_offsets,
            ),
        }
    )


def _dictionary_encode_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's distinct values, their offsets, and each value's code within its row."""
    row_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # Codes are assigned in order of first appearance, so each row gets consecutive codes.
    encoded = pa.array(row_ids << 32 | values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    dict_offsets = (distinct >> 32).searchsorted(np.arange(len(offsets)))
    return (
        distinct & 0xFFFFFFFF,
        dict_offsets,
        (encoded.indices.to_numpy() - dict_offsets[row_ids]).astype(np.int32),
    )


def _merge_bucket_counts(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> pa.Table:
    """Merge the shard counts of one language and bucket into `_BUCKET_COUNTS_SCHEMA` rows."""
    merged = []
    for batch in batches:
        n_rows = max(1, len(batch) * _MERGE_BYTES // batch.nbytes)
        for start in range(0, len(batch), n_rows):
            entries = pa.concat_tables(
                [*merged, _flatten_shard_counts(batch[start : start + n_rows])]
            )
            merged = [
                _sum_by_keys(entries, ["term", "source"], ["n_documents", "count"])
            ]
    (entries,) = merged
    term_ids = entries["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    n_documents, lang_counts = np.zeros((2, len(term_ids)), np.int64)
    np.add.at(n_documents, term_ids, entries["n_documents"].to_numpy())
    np.add.at(lang_counts, term_ids, entries["count"].to_numpy())
    selected = np.flatnonzero(n_documents[term_ids] >= min_documents)
    selected = selected[np.argsort(term_ids[selected], kind="stable")]
    return pa.table(
        {
            **{
                name: pa.repeat(batch[name][0], len(selected))
                for name in ("lang", "bucket")
            },
            "number": term_ids[selected],
            "term": entries["term"].take(selected),
            "n_documents": n_documents[term_ids[selected]],
            "lang_count": lang_counts[term_ids[selected]],
            "n_sources": np.bincount(term_ids)[term_ids[selected]],
            "is_first": run_start_mask(term_ids[selected]),
            "source": entries["source"].take(selected),
            "count": entries["count"].take(selected),
        }
    )


def _flatten_shard_counts(batch: pa.RecordBatch) -> pa.Table:
    """Flatten to one row per term and source. A term's first row holds its full `n_documents`."""
    n_sources = flat(batch["n_sources"])
    n_documents = np.zeros(n_sources.sum(), np.int64)
    n_documents[lengths_to_offsets(n_sources)[:-1]] = flat(batch["n_documents"])
    source_offsets = lengths_to_offsets(list_lengths(batch["sources"]))[:-1]
    source_indices = flat(batch["source_codes"]) + np.repeat(
        source_offsets, list_lengths(batch["counts"])
    )
    return pa.table(
        {
            "term": batch["terms"]
            .flatten()
            .take(np.repeat(np.arange(len(n_sources)), n_sources)),
            "source": batch["sources"].flatten().take(source_indices),
            "n_documents": n_documents,
            "count": flat(batch["counts"]).astype(np.int64),
        }
    )


def _sum_by_keys(table: pa.Table, keys: list[str], value_cols: list[str]) -> pa.Table:
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_cols})
