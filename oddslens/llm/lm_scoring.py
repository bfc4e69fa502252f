"""Score documents with a maximum-entropy language model trained on the corpus itself.

The vocabulary is unbounded and stays on the executors. Every word seen in training gets a unique
ID, used both as the prediction target and in context features. Each word also maps to a symbol in
the word tree: frequent words have their own, while rare words are grouped by prefix. Each group
reserves one extra ID for out-of-vocabulary words, so every text has a well-defined probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.llm.arrays import flat, lengths_to_offsets, lookup_indices
from oddslens.llm.batches import iter_balanced_batches, make_text_udf
from oddslens.llm.maxent import MaxEntModel, gradient_step
from oddslens.llm.shards import SHARD_BYTES, Entries, Shards, hash_to_bucket
from oddslens.llm.word_tree import N_SYMBOLS, WordTree
from oddslens.llm.words import LOWER_CASE, TokenizedTexts
from oddslens.sources.storage import materialize_as_parquet

MAX_STEPS = 32

_N_SYMBOL_GROUPS = N_SYMBOLS // 4
# Used as both the hash and the prefix of the end-of-sequence (EOS) token.
_EOS_TOKEN = 0
# A training task emits up to 21 MB of partial sums, which should not greatly exceed its input size.
_TOKENS_PER_TASK = 1_750_000

_COUNTS_SCHEMA = "word bigint, beginning int, count bigint"
_WORD_IDS_SCHEMA = "word bigint, number bigint"
_ENCODED_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, words binary"
# A run key packs the symbol into the high bits and the word count into this many low bits.
_COUNT_BITS = 63 - (N_SYMBOLS - 1).bit_length()


def score_documents(
    docs: DataFrame, held_out: Column, n_steps: int = 6, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score every row.

    Texts are tokenized into words, with A-Z lowercased, followed by an EOS token. Training runs for
    one epoch, split into `n_steps` mini-batches with one gradient step each. The output columns are:

    - `doc_id` and `held_out`;
    - `n_tokens`, `n_known` (those seen in training) and `train_tokens` (the training set size);
    - `base_score` and `score`: log10 probabilities under add-one unigram counts and the model.

    Null text is treated as empty and contains only the EOS token. Duplicate rows are each counted,
    and IDs may be null. If the training set is empty, both scores are 0.
    """
    if not 0 <= n_steps <= MAX_STEPS:
        raise ValueError(f"the number of steps must be from 0 to {MAX_STEPS}")
    flagged_docs = docs.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    shards = Shards(flagged_docs, shard_bytes)
    shard_counts = materialize_as_parquet(
        shards.ask(partial(_count_shard_tokens, shards.count), _COUNTS_SCHEMA)
    )
    by_bucket = shard_counts.groupBy("bucket")
    counts = materialize_as_parquet(
        by_bucket.applyInArrow(_merge_token_counts, f"bucket int, {_COUNTS_SCHEMA}")
    )
    symbols = _SymbolTable.of(counts.drop("bucket"))
    word_runs = counts.mapInArrow(symbols.with_runs, "bucket int, run bigint")
    run_sizes = materialize_as_parquet(
        word_runs.groupBy("run", "bucket").agg(F.count("*").alias("size"))
    )
    vocabulary = _Vocabulary.of(symbols, run_sizes)

    # Within a run, each bucket assigns word IDs starting after those of the preceding buckets.
    cumulative_size = F.sum("size").over(Window.partitionBy("run").orderBy("bucket"))
    run_offsets = run_sizes.select(
        "bucket", "run", (cumulative_size - F.col("size")).alias("start")
    )
    word_ids = shards.answer_from(
        run_offsets, shard_counts, vocabulary.number, _WORD_IDS_SCHEMA
    )
    encoded = shards.annotate(
        vocabulary.encode, _ENCODED_SCHEMA, materialize_as_parquet(word_ids)
    ).drop("text")
    assigned_step = F.pmod(F.xxhash64("doc_id", "n_tokens"), max(n_steps, 1))
    encoded = encoded.withColumn(
        "step", F.when(F.col("held_out"), -1).otherwise(assigned_step)
    )
    encoded = materialize_as_parquet(encoded, partition_by="step")

    model = MaxEntModel.untrained(vocabulary.tree)
    for step in range(n_steps):
        n_tasks = 1 + vocabulary.n_tokens // (n_steps * _TOKENS_PER_TASK)
        model = gradient_step(model, encoded.filter(F.col("step") == step), n_tasks)

    score_udf = make_text_udf(
        lambda batch: pa.array(model.log10_probabilities(batch)), "double"
    )
    return encoded.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        score_udf("words").alias("score"),
    )


@dataclass(frozen=True)
class _SymbolTable:
    """Mapping from words to their symbols in the word tree.

    Symbols are numbered alphabetically, so words with a common prefix share a class.
    """

    frequent_words: np.ndarray
    word_symbols: np.ndarray
    group_beginnings: np.ndarray
    group_symbols: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> _SymbolTable:
        """Build from `(word, beginning, count)`, collecting the top words and up to 65,536 prefix totals."""
        top_words = (
            vocabulary.orderBy(F.desc("count"), "word")
            .limit(N_SYMBOLS - _N_SYMBOL_GROUPS)
            .toArrow()
        )
        words, word_prefixes, word_counts = (
            column.to_numpy() for column in top_words.columns
        )
        prefix_totals = (
            vocabulary.groupBy("beginning").agg(F.sum("count"), F.count("*")).toArrow()
        )
        prefixes, n_tokens, n_distinct = (
            column.to_numpy() for column in prefix_totals.columns
        )

        rare_counts = np.zeros(1 << 16, np.int64)
        rare_counts[prefixes] = n_tokens + n_distinct
        np.subtract.at(rare_counts, word_prefixes, word_counts + 1)
        top_prefixes = np.argsort(-rare_counts, kind="stable")[: _N_SYMBOL_GROUPS - 1]
        group_prefixes = np.union1d(top_prefixes[rare_counts[top_prefixes] > 0], [0])

        symbols = (
            np.concatenate([word_prefixes, group_prefixes])
            .argsort(stable=True)
            .argsort()
        )
        word_symbols, group_symbols = np.split(symbols.astype(np.uint16), [len(words)])
        return cls(words, word_symbols, group_prefixes, group_symbols)

    def runs(
        self, words: np.ndarray, prefixes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each word's run key. A run is the set of words with the same symbol and count."""
        group_idx = np.searchsorted(self.group_beginnings, prefixes, side="right") - 1
        symbols = self.group_symbols[group_idx]
        frequent_idx = lookup_indices(self.frequent_words, words)
        symbols[frequent_idx >= 0] = self.word_symbols[frequent_idx[frequent_idx >= 0]]
        return symbols.astype(np.int64) << _COUNT_BITS | counts

    def with_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = self.runs(
                *(batch[name].to_numpy() for name in ("word", "beginning", "count"))
            )
            yield pa.record_batch({"bucket": batch["bucket"], "run": runs})


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted run keys, the per-word count of each run, and the word tree built from them."""

    symbols: _SymbolTable
    runs: np.ndarray
    counts: np.ndarray
    tree: WordTree
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, symbols: _SymbolTable, run_sizes: DataFrame) -> _Vocabulary:
        """Build from `(run, size)` rows, collecting one total per run to the driver."""
        totals = run_sizes.groupBy("run").agg(F.sum("size")).toArrow()
        seen_runs, seen_sizes = (column.to_numpy() for column in totals.columns)
        oov_runs = symbols.group_symbols.astype(np.int64) << _COUNT_BITS
        runs = np.append(seen_runs, oov_runs)
        sizes = np.append(seen_sizes, np.ones_like(oov_runs))
        runs, sizes = np.sort(runs), sizes[runs.argsort()]
        run_symbols, counts = np.divmod(runs, 1 << _COUNT_BITS)
        tree = WordTree.of(run_symbols.astype(np.uint16), counts + 1, sizes)
        return cls(
            symbols, runs, counts, tree, int(counts @ sizes), int(seen_sizes.sum())
        )

    def number(self, asked: Entries, run_offsets: pa.Table) -> Entries:
        """Assign IDs to a bucket's words, given the bucket's start offset within each run."""
        words, first_idx, inverse, counts = _sum_counts_by_word(
            asked["word"], asked["count"]
        )
        runs = self.symbols.runs(words, asked["beginning"][first_idx], counts)
        word_ids = self.tree.borders[np.searchsorted(self.runs, runs)]
        seen = np.flatnonzero(counts)
        seen = seen[np.argsort(runs[seen], kind="stable")]
        offsets = run_offsets["start"].to_numpy()[
            lookup_indices(run_offsets["run"].to_numpy(), runs[seen])
        ]
        word_ids[seen] += (
            offsets + np.arange(len(seen)) - np.searchsorted(runs[seen], runs[seen])
        )
        return {
            "shard": asked["shard"],
            "word": asked["word"],
            "number": word_ids[inverse],
        }

    def encode(self, docs: pa.Table, word_ids: Entries) -> pa.Table:
        """Encode each document as word IDs and compute its token counts and unigram score."""
        counts = self.counts[self.tree.runs_of(word_ids["number"])]
        n_tokens, words, _ = _tokenize(docs)
        word_idx = lookup_indices(word_ids["word"], words)
        offsets = lengths_to_offsets(n_tokens)

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[word_idx], offsets[:-1])

        token_ids = word_ids["number"].astype(self.tree.dtype)[word_idx]
        buffers = [
            None,
            pa.py_buffer(np.int32(token_ids.itemsize * offsets)),
            pa.py_buffer(token_ids),
        ]
        return pa.table(
            {
                "n_tokens": n_tokens,
                "n_known": sum_per_doc(np.sign(counts)),
                "base_score": sum_per_doc(
                    np.log10((counts + 1) / (self.n_tokens + self.n_distinct + 1))
                ),
                "words": pa.Array.from_buffers(pa.binary(), len(n_tokens), buffers),
            }
        )


def _tokenize(docs: pa.Table) -> list[np.ndarray]:
    """Return the token count per document, plus the hash and prefix of every token."""
    parts = []
    for texts in iter_balanced_batches(docs["text"].combine_chunks()):
        words = TokenizedTexts(texts, LOWER_CASE)
        columns = words.hashes.view(np.int64), words.beginnings.astype(np.int32)
        parts.append(
            [
                words.counts + 1,
                *(np.insert(c, words.offsets[1:], _EOS_TOKEN) for c in columns),
            ]
        )
    return [np.concatenate(column) for column in zip(*parts)]


def _count_shard_tokens(n_buckets: int, docs: pa.Table) -> Entries:
    """Return every distinct token in a shard with its count in the shard's training documents."""
    n_tokens, words, prefixes = _tokenize(docs)
    first_occurrence = lookup_indices(words, words)
    train_mask = np.repeat(~docs["held_out"].to_numpy(), n_tokens)
    unique_idx = np.flatnonzero(first_occurrence == np.arange(len(words)))
    return {
        "bucket": hash_to_bucket(words[unique_idx].view(np.uint64), n_buckets),
        "word": words[unique_idx],
        "beginning": prefixes[unique_idx],
        "count": np.bincount(first_occurrence[train_mask], minlength=len(words))[
            unique_idx
        ],
    }


def _merge_token_counts(asked: pa.Table) -> pa.Table:
    """Sum a bucket's word counts across shards, keeping only the words seen in training."""
    words, first_idx, _, counts = _sum_counts_by_word(
        flat(asked["word"]), flat(asked["count"])
    )
    bucket = pa.repeat(asked["bucket"][0], len(words))
    columns = [bucket, words, flat(asked["beginning"])[first_idx], counts]
    return pa.table(columns, ["bucket", "word", "beginning", "count"]).filter(
        counts > 0
    )


def _sum_counts_by_word(
    words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted unique words, their first indices, the inverse indices and per-word totals."""
    unique_words, first_idx, inverse = np.unique(
        words, return_index=True, return_inverse=True
    )
    totals = np.zeros(len(unique_words), np.int64)
    np.add.at(totals, inverse, counts)
    return unique_words, first_idx, inverse, totals
