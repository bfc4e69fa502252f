"""Join helpers that are robust to skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.session import get_shuffle_partitions
from oddslens.sources.storage import materialize_with_count

# A few tens of megabytes for the narrow rows of IDs and counts that are broadcast here.
MAX_BROADCAST_ROWS = 200_000

_TILES = 16
# Maximum number of Bloom filter blocks (rows of two longs); effective up to 20 million keys.
_SIEVE_ROWS = 1 << 21


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and count `rows`, and add a broadcast hint if they are within the limit.

    Adaptive execution would also switch to a broadcast, but only after shuffling the other side.
    """
    return broadcast_within_limit(*materialize_with_count(rows))


def broadcast_within_limit(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the precomputed row count is within the limit."""
    return F.broadcast(rows) if fits_broadcast(n_rows) else rows


def fits_broadcast(n_rows: int) -> bool:
    """Return whether `n_rows` narrow rows are within the broadcast limit."""
    return n_rows <= MAX_BROADCAST_ROWS


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key so that the result can be joined back to rows with skewed keys.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle. A
    plain `groupBy` on the join keys would share its shuffle with the join, which prevents that.
    """
    aggregated = rows.groupBy(F.struct(*keys).alias("_key")).agg(*aggregates)
    return aggregated.select("_key.*", *aggregated.columns[1:])


def with_key_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, dropping rows with a null key.

    Unlike a window function, this does not require all rows of a key to be in one partition.
    """
    return rows.join(aggregate_per_key(rows, keys, *aggregates), list(keys))


def without_keys(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `known`, using a null-safe anti join."""
    return _null_safe_join(rows, known, keys, "left_anti")


def with_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `wanted`, using a null-safe semi join."""
    return _null_safe_join(rows, wanted, keys, "left_semi")


def build_bloom_filter(
    wanted: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps all rows whose keys occur in `wanted`, plus a few false positives.

    This is a blocked Bloom filter, whose size is bounded regardless of the number of keys. It can
    always be broadcast, so a large table can be prefiltered without a shuffle.
    """
    key_hash = F.xxhash64(*keys)
    block = F.pmod(key_hash, _SIEVE_ROWS)
    bitmask = F.lit(0)
    for shift in (32, 40, 48):
        bit_index = F.pmod(F.shiftright(key_hash, shift), 64).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    blocks = wanted.groupBy(block.alias("_block")).agg(F.bit_or(bitmask).alias("_bits"))
    might_contain = (block == F.col("_block")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return lambda rows: rows.join(F.broadcast(blocks), might_contain, "left_semi")


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*keys).toDF(*[f"_other_{key}" for key in keys])
    return rows.join(
        other_keys, [F.expr(f"`{key}` <=> `_other_{key}`") for key in keys], how
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with both sides salted, spreading each key's output over a grid of tasks.

    Use it when the output is much larger than the input, a skew adaptive execution cannot detect.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_TILES - 1)))
    salt_cols = ["_tile_row", "_tile_column"]
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salts(rows: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        salted = rows.withColumn(hash_col, F.pmod(F.hash(*rows.columns), _TILES))
        return salted.withColumn(replica_col, all_salts).repartition(
            n_partitions, *keys, *salt_cols
        )

    right = right.join(left.select(*keys).distinct(), list(keys), "left_semi")
    return (
        add_salts(left, *salt_cols)
        .join(add_salts(right, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )
