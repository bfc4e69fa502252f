"""Group near-duplicate documents using b-bit MinHash and a multi-index Hamming join.

Documents with identical shingle sets collapse into one node, so exact duplicates are never paired.
Each node is then compared with the leaders of its index buckets, which connects a large cluster
with about one edge per member. A final pass compares nodes that share a bucket but not a group, so
no pair within the Hamming radius is missed. Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.llm.arrays import (
    distinct,
    odd_multipliers,
    rolling_hashes,
    matrix_to_list_array,
)
from oddslens.llm.batches import iter_balanced_batches, records, make_text_udf
from oddslens.llm.columns import unique_column_name, row_key
from oddslens.llm.hamming_join import (
    CHUNK_SYMBOLS,
    HammingIndex,
    build_leader_pairs,
    find_cross_group_buckets,
    find_remaining_pairs,
    drop_singleton_buckets,
)
from oddslens.llm.words import LOWER_CASE, TokenizedTexts
from oddslens.operators.graphs import connected_components
from oddslens.operators.joins import aggregate_per_key
from oddslens.operators.selection import top_per_key
from oddslens.session import estimate_num_partitions
from oddslens.sources.storage import materialize_as_parquet

_BITMAP_BITS = 1024
_SHINGLES_AT_ONCE = 2048
_NODES_PER_TASK = 5_000
# Maximum number of leader pairs verified per group in each pass.
_TRIALS = 3
_SKETCH = (
    "n_shingles bigint, digest binary, signature array<bigint>, bitmap array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative rate for near-duplicate detection.

    A document's shingles are its distinct `shingle_words`-word n-grams, with A-Z lowercased; a
    shorter document is a single shingle. Two documents match if their Jaccard similarity is at least
    `min_percent` percent. A pair exactly at the threshold falls outside the Hamming radius with
    probability below `miss_rate`; five percentage points higher, it is a thousandth of that.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_chunks: int = 24
    miss_rate: float = 3e-4

    @cached_property
    def index(self) -> HammingIndex:
        """The Hamming index with the smallest radius that satisfies `miss_rate`."""
        n = self.n_chunks * CHUNK_SYMBOLS
        p_match = self.min_percent / 100
        cdf = accumulate(
            math.comb(n, k) * (1 - p_match) ** k * p_match ** (n - k) for k in range(n)
        )
        return HammingIndex(
            self.n_chunks, sum(prob < 1 - self.miss_rate for prob in cdf)
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each group, and deduplicate repeated rows."""
    join_key = unique_column_name(docs, "row")
    kept_keys = (
        find_duplicate_groups(docs, likeness)
        .filter("kept")
        .select(F.col("row").alias(join_key))
    )
    deduplicated = docs.withColumn(join_key, row_key()).dropDuplicates([join_key])
    return deduplicated.join(kept_keys, join_key, "left_semi").drop(join_key)


def find_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 500,
) -> DataFrame:
    """Return `(row, doc_id, n_shingles, component_id, kept)` for each row; `row` is its `row_key`.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` flags the
    rows with that ID. Null or wordless texts match nothing. Duplicate rows get the same result. Rows
    with a null ID are matched normally, but are kept only if every ID in their group is null.
    Buckets with more than `tile_rows` nodes are split across tasks for comparison.
    """
    sketch = make_text_udf(partial(_compute_sketches, likeness), _SKETCH)("text").alias(
        "sketch"
    )
    sketches = docs.select(row_key().alias("row"), sketch).select("row", "sketch.*")
    sketches = materialize_as_parquet(
        sketches.withColumn("serial", F.monotonically_increasing_id())
    )

    non_empty = sketches.filter("n_shingles > 0")
    digest_nodes = materialize_as_parquet(
        non_empty.groupBy("digest").agg(F.min("serial").alias("node"))
    )
    nodes = non_empty.withColumnRenamed("serial", "node").join(
        digest_nodes, "node", "left_semi"
    )
    groups = _find_linked_groups(docs, nodes, digest_nodes.count(), likeness, tile_rows)

    digest_groups = digest_nodes.join(groups, "node", "left")
    members = materialize_as_parquet(
        sketches.join(digest_groups, "digest", "left").select(
            "row",
            "row.doc_id",
            "n_shingles",
            F.coalesce("group", "node", "serial").alias("group"),
        )
    )
    component_ids = aggregate_per_key(
        members, ["group"], F.min("doc_id").alias("component_id")
    )
    labelled = members.join(component_ids, "group").drop("group")
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _find_linked_groups(
    docs: DataFrame,
    nodes: DataFrame,
    n_nodes: int,
    likeness: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    """Return `(node, group)` for every node with at least one verified edge."""
    # Each node expands to over a hundred index keys, so input size is a poor estimate of the work.
    n_tasks = estimate_num_partitions(docs.sparkSession, n_nodes, _NODES_PER_TASK)
    entries = materialize_as_parquet(
        drop_singleton_buckets(likeness.index.entries(nodes.repartition(n_tasks)))
    )
    candidates = materialize_as_parquet(
        nodes.join(entries.select("node").distinct(), "node", "left_semi")
        .join(docs.select(row_key().alias("row"), "text"), "row")
        .select(
            "node",
            F.struct("n_shingles", "signature", "bitmap").alias("sketch"),
            "text",
        )
        .dropDuplicates(["node"])
    )
    sketches = candidates.select("node", "sketch")
    texts = candidates.select("node", "text")
    is_candidate = _is_candidate_pair(likeness)

    entries = find_cross_group_buckets(entries.withColumn("group", F.col("node")))
    edges, pair_hash = None, F.xxhash64("a", "b")
    for seed in count(1):
        pairs = _join_pair_values(build_leader_pairs(entries), sketches).filter(
            is_candidate
        )
        sampled_pairs = top_per_key(
            pairs.select("a", "b", "group"), ["group"], [pair_hash], _TRIALS, "trial"
        )
        new_edges = materialize_as_parquet(_confirmed(sampled_pairs, texts, likeness))
        edges = new_edges if edges is None else edges.union(new_edges)
        groups = materialize_as_parquet(
            connected_components(edges).toDF("node", "group")
        )
        entries = materialize_as_parquet(
            find_cross_group_buckets(_with_group_labels(entries, groups), seed)
        )
        # Leader passes only pay off while large clusters are merging; the final pass finds the rest.
        if new_edges.count() <= _TRIALS * tile_rows:
            break

    pairs = find_remaining_pairs(
        likeness.index, entries, sketches, is_candidate, tile_rows
    )
    new_edges = materialize_as_parquet(_confirmed(pairs, texts, likeness))
    if new_edges.isEmpty():
        return groups
    return connected_components(edges.union(new_edges)).toDF("node", "group")


def _with_group_labels(entries: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = entries.select("key", "node").join(groups, "node", "left")
    return labelled.withColumn("group", F.coalesce("group", "node"))


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a `(node, <name>)` table to both sides of `(a, b)` pairs, as `<name>_a` and `<name>_b`."""
    value_col = values.columns[1]
    return pairs.join(values.toDF("b", f"{value_col}_b"), "b").join(
        values.toDF("a", f"{value_col}_a"), "a"
    )


def _is_candidate_pair(likeness: SimilarityConfig) -> Column:
    """Check that `sketch_a` and `sketch_b` are within the Hamming radius and pass two exact filters.

    The size difference and the bitmap distance are both lower bounds on the symmetric difference.
    """
    size_a = F.col("sketch_a.n_shingles")
    size_b = F.col("sketch_b.n_shingles")
    max_difference = (
        (size_a + size_b) * (100 - likeness.min_percent) / (100 + likeness.min_percent)
    )
    bitmap_distance_sql = " + ".join(
        f"bit_count(sketch_a.bitmap[{i}] ^ sketch_b.bitmap[{i}])"
        for i in range(_BITMAP_BITS // 64)
    )
    return (
        (F.abs(size_a - size_b) <= max_difference)
        & (F.expr(bitmap_distance_sql) <= max_difference)
        & likeness.index.close("sketch_a.signature", "sketch_b.signature")
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the `(a, b)` pairs whose full shingle sets meet the Jaccard similarity threshold."""

    def iter_shingle_sets(column: pa.Array):
        for batch in iter_balanced_batches(column):
            yield from _shingle_sets(batch, likeness.shingle_words)

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_shared >= likeness.min_percent * (
            len(left) + len(right) - n_shared
        )

    def verify_pairs(batches):
        for batch in batches:
            mask = map(
                is_similar,
                iter_shingle_sets(batch["text_a"]),
                iter_shingle_sets(batch["text_b"]),
            )
            yield batch.select(["a", "b"]).filter(np.fromiter(mask, bool))

    return _join_pair_values(pairs.select("a", "b"), texts).mapInArrow(
        verify_pairs, "a bigint, b bigint"
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(texts, LOWER_CASE)
    shingle_hashes = rolling_hashes(words.hashes, width)
    return [
        (
            distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else rolling_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def _compute_sketches(likeness: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    """Compute the size, digest, MinHash signature and parity bitmap of each text's shingle set."""
    shingle_sets = _shingle_sets(texts, likeness.shingle_words)
    multipliers = odd_multipliers(likeness.index.n_symbols)[:, None]
    minhashes = np.full(
        (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    bitmaps = np.empty((len(shingle_sets), _BITMAP_BITS // 8), np.uint8)
    for shingles, minhash, bitmap in zip(shingle_sets, minhashes, bitmaps):
        for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
            chunk = shingles[start : start + _SHINGLES_AT_ONCE].astype(np.uint32)
            np.minimum(minhash, (multipliers * chunk).min(axis=1), out=minhash)
        bit_positions = (shingles.view(np.int64) >> 32) % _BITMAP_BITS
        bitmap[:] = np.packbits(np.bincount(bit_positions, minlength=_BITMAP_BITS) & 1)
    return records(
        n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        signature=matrix_to_list_array(likeness.index.pack(minhashes)),
        bitmap=matrix_to_list_array(bitmaps.view(np.int64)),
    )
