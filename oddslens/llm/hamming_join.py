"""Hamming-distance similarity join using multi-index hashing (Norouzi et al., 2012).

A signature is an array of chunks, each holding five 12-bit symbols. If two signatures of `m` chunks
differ in at most `r` symbols, then by the pigeonhole principle some chunk differs in at most
`r // m`. One index key is generated for each way of masking that many symbols in a chunk, so the
two signatures are guaranteed to share a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.operators.joins import aggregate_per_key
from oddslens.session import get_shuffle_partitions

SYMBOL_BITS = 12
CHUNK_SYMBOLS = 5

_SYMBOL_MASKS = [
    (1 << SYMBOL_BITS) - 1 << SYMBOL_BITS * pos for pos in range(CHUNK_SYMBOLS)
]
_HIGH_BITS_MASK = sum(1 << SYMBOL_BITS * (pos + 1) - 1 for pos in range(CHUNK_SYMBOLS))
_LOW_BITS_MASK = sum(_SYMBOL_MASKS) - _HIGH_BITS_MASK


@dataclass(frozen=True)
class HammingIndex:
    """Index over signatures of `n_chunks` chunks, with a maximum distance of `radius` symbols."""

    n_chunks: int
    radius: int

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * CHUNK_SYMBOLS

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's `n_symbols` values into a signature."""
        symbols = values.reshape(-1, self.n_chunks, CHUNK_SYMBOLS) & _SYMBOL_MASKS[0]
        return (symbols.astype(np.int64) << SYMBOL_BITS * np.arange(CHUNK_SYMBOLS)).sum(
            axis=2
        )

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Explode each `(node, signature)` row into one `(key, node)` row per index key."""
        return (
            signatures.select("node", F.posexplode("signature").alias("place", "chunk"))
            .withColumn("mask", F.explode(self._masks()))
            .select(_key(*map(F.col, ("place", "mask", "chunk"))).alias("key"), "node")
        )

    def first_shared_key(self, left: str, right: str) -> Column:
        """Return the first index key that two signature columns have in common."""

        def get_shared_keys(chunk: Column, pos: Column) -> Column:
            diff_bits = chunk.bitwiseXOR(F.get(right, pos))
            masks = F.filter(
                self._masks(), lambda mask: diff_bits.bitwiseAND(mask) == 0
            )
            return F.transform(masks, lambda mask: _key(pos, mask, chunk))

        return F.get(F.flatten(F.transform(left, get_shared_keys)), 0)

    def close(self, left: str, right: str) -> Column:
        """Return true where two signature columns differ in at most `radius` symbols."""

        def count_mismatches(left_chunk: Column, right_chunk: Column) -> Column:
            # Adding all ones to a symbol's lower bits carries into its top bit unless all are 0.
            diff_bits = left_chunk.bitwiseXOR(right_chunk)
            carried = diff_bits.bitwiseAND(_LOW_BITS_MASK) + _LOW_BITS_MASK
            return F.bit_count(carried.bitwiseOR(diff_bits).bitwiseAND(_HIGH_BITS_MASK))

        chunk_distances = F.zip_with(left, right, count_mismatches)
        return (
            F.aggregate(chunk_distances, F.lit(0), lambda acc, x: acc + x)
            <= self.radius
        )

    def _masks(self) -> Column:
        """Return all masks that clear as many symbols as may differ in a match's closest chunk."""
        n_errors = min(self.radius // self.n_chunks, CHUNK_SYMBOLS)
        masks = [~sum(cleared) for cleared in combinations(_SYMBOL_MASKS, n_errors)]
        return F.lit(masks).cast("array<bigint>")


def _key(pos: Column, mask: Column, chunk: Column) -> Column:
    return F.xxhash64(pos, mask, chunk.bitwiseAND(mask))


def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep the `(key, node)` entries whose key has multiple nodes. Nearly all keys have one."""
    bucket_sizes = aggregate_per_key(entries, ["key"], F.count("*").alias("n_nodes"))
    return entries.join(
        bucket_sizes.filter("n_nodes > 1").hint("shuffle_hash"), "key", "left_semi"
    )


def find_cross_group_buckets(entries: DataFrame, seed: int = 0) -> DataFrame:
    """Return the `(key, node, group)` entries whose bucket spans more than one group.

    Adds the bucket's `leader`, chosen by a seeded hash, and its `leader_group`.
    """
    node_hash = F.xxhash64("node", F.lit(seed))
    buckets = aggregate_per_key(
        entries,
        ["key"],
        (F.min("group") < F.max("group")).alias("mixed"),
        F.min_by("node", node_hash).alias("leader"),
        F.min_by("group", node_hash).alias("leader_group"),
    )
    return entries.join(buckets.filter("mixed").drop("mixed"), "key")


def build_leader_pairs(entries: DataFrame) -> DataFrame:
    """Pair each node from `find_cross_group_buckets` with its bucket leaders in other groups.

    Returns distinct `(a, b, group)` rows: the node, the leader and the node's group.
    """
    cross_group = entries.filter("group != leader_group")
    return cross_group.selectExpr("node AS a", "leader AS b", "group").distinct()


def find_remaining_pairs(
    index: HammingIndex,
    entries: DataFrame,
    sketches: DataFrame,
    match_condition: Column,
    tile_rows: int,
) -> DataFrame:
    """Return all cross-group node pairs `(a, b)` that share a bucket and have matching sketches.

    `sketches` has `(node, sketch)`, where `sketch` is a struct containing the `signature`.
    `match_condition` compares `sketch_a` with `sketch_b` inside the join. To avoid duplicates, a
    pair is emitted only from its first shared bucket. Members of a bucket's largest group are never
    compared with each other, so a large, already grouped cluster has only linear cost. Large
    buckets are compared in tiles of `tile_rows` by `tile_rows`.
    """
    n_tiles = {
        "n_columns": F.ceil(F.sum("count") / tile_rows),
        "n_rows": F.ceil((F.sum("count") - F.max("count")) / tile_rows),
    }
    buckets = aggregate_per_key(
        entries.groupBy("key", "group").count(),
        ["key"],
        F.max(F.struct("count", "group"))["group"].alias("crowd"),
        *[count.alias(name) for name, count in n_tiles.items()],
    )
    members = entries.join(buckets, "key").join(sketches, "node")
    tile_keys = ["key", "row", "column"]

    def build_join_side(
        df: DataFrame, side: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "key",
            F.pmod(F.xxhash64("node"), f"n_{hash_axis}s").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
            F.col("node").alias(side),
            F.col("sketch").alias(f"sketch_{side}"),
            F.nullif("group", "crowd").alias(f"group_{side}"),
        ).repartition(get_shuffle_partitions(entries.sparkSession), *tile_keys)

    minority_members = build_join_side(
        members.filter("group != crowd"), "a", "row", "column"
    )
    pairs = minority_members.join(
        build_join_side(members, "b", "column", "row"), tile_keys
    )
    pairs = pairs.filter("group_b IS NULL OR group_a < group_b").filter(match_condition)
    first_key = index.first_shared_key("sketch_a.signature", "sketch_b.signature")
    return pairs.filter(F.col("key") == first_key).select("a", "b")
