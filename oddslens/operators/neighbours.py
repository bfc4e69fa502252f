"""Approximate nearest neighbours by cosine similarity, for sparse vectors with positive weights.

Two such vectors are similar only if they have large weights in the same dimensions. Each vector is
therefore added to an inverted index under its highest-weight shared dimensions (probes), until the
remaining norm is negligible. Each posting list is sorted to group similar vectors and split into
blocks, and every block is searched by brute force, on full vectors, with one matrix product. If any
posting list was split, NN-descent then searches neighbours of neighbours until convergence (Dong,
Charikar and Li, 2011). Cost is linear in the number of vectors, and the reported cosines are exact.

Vectors are indexed in the sort order of the posting lists. Blocks from different lists thus contain
mostly the same vectors where their index ranges overlap, and are shuffled together as one bundle.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.functions.numbers import or_zero
from oddslens.operators.block_search import (
    ENTRIES_PER_BUNDLE,
    build_bundles,
    estimate_bundle_count,
    block_id_for_bundle,
    search_bundles,
)
from oddslens.operators.graphs import symmetrize_edges
from oddslens.operators.joins import broadcast_if_small
from oddslens.operators.running import OrderedRows, row_number
from oddslens.operators.selection import top_per_key
from oddslens.session import estimate_num_partitions
from oddslens.sources.storage import materialize_as_parquet

# Refinement stops when an iteration significantly improves at most this fraction of the vectors.
_SETTLED_SHARE = 0.01
# A bundle of similar vectors takes at most about 128 MB: an index range plus a margin on each side.
_MARGIN_ENTRIES = 3 * ENTRIES_PER_BUNDLE // 2
_MAX_ENTRIES = ENTRIES_PER_BUNDLE + 2 * _MARGIN_ENTRIES


def nearest_neighbours(
    entries: DataFrame, limit: int, tolerance: float = 0.05, block_size: int = 1024
) -> DataFrame:
    """Return `(a, b, cosine)` for up to `limit` neighbours `b` of each vector `a`.

    `entries` are `(id, dimension, weight)` rows. `tolerance` is the acceptable cosine difference:
    the dimensions that a vector is not indexed under contribute at most that much.
    """
    vectors = materialize_as_parquet(
        _assign_vector_indices(
            _normalize_vectors(entries.toDF("id", "dimension", "weight"), tolerance)
        )
    )
    size_aggs = [F.count("*"), F.sum(F.size("dimension")), F.sum("n_probes")]
    n_vectors, n_entries, n_postings = vectors.agg(*map(or_zero, size_aggs)).first()
    n_partitions = estimate_num_partitions(
        entries.sparkSession, n_postings, rows_per_task=5_000
    )
    # Every extra bundle replicates more vectors, so cap the minimum at the number of cores.
    min_bundles = min(
        n_partitions, entries.sparkSession.sparkContext.defaultParallelism
    )
    n_candidates = 2 * limit
    vectors_by_id = (
        vectors.select("id", "dimension", "weight")
        .repartition(n_partitions, "id")
        .persist()
    )

    def search_blocks(blocks: DataFrame, n_bundles: int) -> DataFrame:
        bundles = build_bundles(
            blocks.repartition(n_partitions, "id").distinct(), vectors_by_id, n_bundles
        )
        # With this many partitions, two bundles rarely hash to the same one.
        return search_bundles(bundles, n_candidates, 4 * n_bundles, per_bundle=True)

    def materialize_top_k(pairs: DataFrame) -> DataFrame:
        return materialize_as_parquet(
            _top_k_neighbours(pairs.repartition("a"), n_candidates)
        )

    def refine_neighbours(top_k: DataFrame) -> DataFrame:
        n_bundles = estimate_bundle_count(
            vectors_by_id, F.lit(2 * n_candidates), min_bundles, _MAX_ENTRIES
        )
        neighbourhoods = None
        for salt in count():
            previous = neighbourhoods
            neighbourhoods = materialize_as_parquet(
                _build_neighbourhoods(top_k, 2 * n_candidates)
            )
            changed = (
                neighbourhoods
                if previous is None
                else materialize_as_parquet(
                    _filter_changed_neighbourhoods(neighbourhoods, previous)
                )
            )
            # Full blocks shuffle no extra data and compare more new candidate pairs.
            n_blocks = max(
                1, math.ceil(changed.count() * 2 * n_candidates / block_size)
            )
            blocks = _assign_neighbourhood_blocks(
                changed, n_vectors, n_blocks, n_bundles, salt
            )
            previous_top_k = top_k
            top_k = materialize_top_k(
                search_blocks(blocks, n_bundles).union(top_k.drop("place"))
            )
            if (
                _count_improved(previous_top_k, top_k, limit, tolerance / 2)
                <= _SETTLED_SHARE * n_vectors
            ):
                return top_k

    try:
        posting_lists = materialize_as_parquet(
            _build_posting_lists(vectors, n_postings, block_size)
        )
        top_k = materialize_top_k(
            search_blocks(
                *_assign_posting_blocks(
                    posting_lists, vectors_by_id, n_vectors, n_entries, min_bundles
                )
            )
        )
        has_no_splits = posting_lists.filter("part > 0").isEmpty()
        return _restore_vector_ids(
            top_k if has_no_splits else refine_neighbours(top_k), vectors, limit
        )
    finally:
        vectors_by_id.unpersist()


def _normalize_vectors(entries: DataFrame, tolerance: float) -> DataFrame:
    """Return L2-normalized `(id, dimension, weight, n_probes)`, with arrays by descending weight.

    A dimension unique to one vector affects its norm but no dot product, so it is then dropped.
    """
    vector_window = Window.partitionBy("id")
    squared_weight = F.pow("weight", 2)
    ascending_window = vector_window.orderBy("weight", "dimension")
    is_probe = F.sum(squared_weight).over(ascending_window) > tolerance**2 * F.sum(
        squared_weight
    ).over(vector_window)
    entry = F.struct("weight", F.xxhash64("dimension").alias("dimension"))
    # Storing a vector's entries contiguously compresses its id to little more than one copy.
    entries = materialize_as_parquet(
        entries.dropna(subset="dimension").repartition("id").sortWithinPartitions("id")
    )
    unshared_dimensions = broadcast_if_small(
        entries.groupBy("dimension").count().filter("count = 1")
    )
    return (
        entries.join(unshared_dimensions, "dimension", "left")
        .withColumn(
            "weight",
            F.col("weight") / F.sqrt(F.sum(squared_weight).over(vector_window)),
        )
        .filter(F.isnull("count"))
        .withColumn("is_probe", is_probe)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(entry), asc=False).alias("sorted"),
            F.count_if("is_probe").cast("int").alias("n_probes"),
        )
        .select("id", "sorted.dimension", "sorted.weight", "n_probes")
    )


def _assign_vector_indices(vectors: DataFrame) -> DataFrame:
    """Move each id to `name` and assign zero-based indices that keep similar vectors adjacent."""
    sort_key = F.struct(F.slice("dimension", 1, 4), F.slice("weight", 1, 4))
    sorted_vectors = (
        materialize_as_parquet(vectors)
        .withColumnRenamed("id", "name")
        .orderBy(sort_key, "name")
    )
    position_columns = {
        "task": F.spark_partition_id(),
        "id": F.monotonically_increasing_id(),
    }
    indexed = materialize_as_parquet(sorted_vectors.withColumns(position_columns))
    # One row per partition.
    partition_stats = indexed.groupBy("task").agg(
        F.count("*").alias("n"), F.max("id").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("task")) - 1 - F.col("last")
    with_offsets = indexed.join(
        F.broadcast(partition_stats.select("task", offset.alias("shift"))), "task"
    )
    return with_offsets.withColumn("id", F.col("id") + F.col("shift")).drop(
        "task", "shift"
    )


def _build_posting_lists(
    vectors: DataFrame, n_postings: int, block_size: int
) -> DataFrame:
    """Return `(probe, part, members)`: each probe's posting list, split into blocks."""
    postings = vectors.select(
        "id", F.explode(F.slice("dimension", 1, "n_probes")).alias("probe")
    )
    numbered = (
        OrderedRows.of_scan(postings, ["probe"], ["id"], n_postings)
        .running(line=row_number())
        .rows
    )
    block_index = F.floor((F.col("line") - 1) / block_size).alias("part")
    return numbered.groupBy("probe", block_index).agg(
        F.sort_array(F.collect_list("id")).alias("members")
    )


def _range_index(number: Column, n_vectors: int, n_ranges: int) -> Column:
    return F.floor(number * n_ranges / max(n_vectors, 1))


def _assign_posting_blocks(
    posting_lists: DataFrame,
    vectors: DataFrame,
    n_vectors: int,
    n_entries: int,
    at_least: int,
) -> tuple[DataFrame, int]:
    """Return `(id, block)` for the posting lists, and the number of bundles for those blocks.

    A block is assigned to an index range that, with its margins, covers all the block's members.
    Blocks that span too wide a range are hash-partitioned into additional bundles.
    """
    n_ranges = max(at_least, math.ceil(n_entries / ENTRIES_PER_BUNDLE))
    margin = n_vectors * _MARGIN_ENTRIES // max(n_entries, 1)
    min_anchor = F.array_max("members") - margin
    max_anchor = F.array_min("members") + margin
    is_compact = min_anchor <= max_anchor
    block_hash = F.xxhash64("probe", "part")
    member = F.explode("members").alias("id")
    wide_block_counts = (
        posting_lists.filter(~is_compact).select(member).groupBy("id").count()
    )
    wide_block_vectors = vectors.select("id", "dimension").join(wide_block_counts, "id")
    n_hash_bundles = estimate_bundle_count(wide_block_vectors, F.col("count"), at_least)
    sampled_member = F.get("members", F.pmod(block_hash, F.size("members")).cast("int"))
    anchor = F.least(F.greatest(sampled_member, min_anchor), max_anchor)
    hash_bundle = n_ranges + F.pmod(block_hash, F.lit(n_hash_bundles))
    bundle = F.when(is_compact, _range_index(anchor, n_vectors, n_ranges)).otherwise(
        hash_bundle
    )
    n_bundles = n_ranges + n_hash_bundles
    blocks = posting_lists.select(
        "members", block_id_for_bundle(block_hash, bundle, n_bundles).alias("block")
    )
    return blocks.select(member, "block"), n_bundles


def _top_k_neighbours(pairs: DataFrame, limit: int) -> DataFrame:
    deduplicated = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return top_per_key(deduplicated, ["a"], [F.desc("cosine"), "b"], limit, "place")


def _build_neighbourhoods(top_k: DataFrame, size: int) -> DataFrame:
    """Return `(a, members)`: each vector's nearest neighbours, including reverse neighbours."""
    # Cast to single precision so that a pair found in both directions gets a single rank.
    pairs = symmetrize_edges(top_k.select("a", "b", F.col("cosine").cast("float")))
    rank = F.dense_rank().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    nearest = pairs.withColumn("rank", rank).filter(F.col("rank") <= size)
    return nearest.groupBy("a").agg(F.collect_set("b").alias("members"))


def _filter_changed_neighbourhoods(
    neighbourhoods: DataFrame, previous: DataFrame
) -> DataFrame:
    """Keep neighbourhoods with a new member. All pairs in the others were already compared."""
    joined = neighbourhoods.join(
        previous.withColumnRenamed("members", "known"), "a", "left"
    )
    has_new_member = F.isnull("known") | (
        F.size(F.array_except("members", "known")) > 0
    )
    return joined.filter(has_new_member).drop("known")


def _assign_neighbourhood_blocks(
    neighbourhoods: DataFrame, n_vectors: int, n_blocks: int, n_bundles: int, salt: int
) -> DataFrame:
    """Return `(id, block)`, keeping each neighbourhood in one block.

    The neighbourhoods of similar vectors are assigned to the same bundle.
    """
    bundle = _range_index(F.col("a"), n_vectors, n_bundles)
    bucket = F.pmod(F.xxhash64("a", F.lit(salt)), math.ceil(n_blocks / n_bundles))
    block = block_id_for_bundle(F.xxhash64(bundle, bucket), bundle, n_bundles).alias(
        "block"
    )
    return neighbourhoods.select(F.explode("members").alias("id"), block).distinct()


def _restore_vector_ids(top_k: DataFrame, vectors: DataFrame, limit: int) -> DataFrame:
    """Return each vector's `limit` nearest neighbours by original id, breaking ties on that id."""
    rank = F.rank().over(Window.partitionBy("a").orderBy(F.desc("cosine")))
    candidates = top_k.select("a", "b", "cosine", rank.alias("rank")).filter(
        F.col("rank") <= limit
    )
    with_neighbour_ids = candidates.join(
        vectors.selectExpr("id AS b", "name AS other"), "b"
    )
    nearest = top_per_key(
        with_neighbour_ids, ["a"], [F.desc("cosine"), "other"], limit, "place"
    )
    with_original_ids = nearest.join(vectors.selectExpr("id AS a", "name"), "a")
    return with_original_ids.select(
        "name", "other", F.least("cosine", F.lit(1.0))
    ).toDF("a", "b", "cosine")


def _count_improved(
    before: DataFrame, after: DataFrame, place: int, margin: float
) -> int:
    """Count the vectors whose cosine at rank `place` increased by more than `margin`."""
    old_df, new_df = (df.filter(F.col("place") == place) for df in (before, after))
    joined = new_df.join(old_df.selectExpr("a", "cosine AS old"), "a", "left").fillna(
        {"old": 0.0}
    )
    return joined.filter(F.col("cosine") > F.col("old") + margin).count()
