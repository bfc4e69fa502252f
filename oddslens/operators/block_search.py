"""Exhaustive cosine search within blocks of sparse unit vectors.

A wide vector, such as a market maker's, lies in about as many blocks as it has dimensions. Sending
and reading it whole for each would cost the square of its width. So blocks travel in *bundles*,
which hold each vector once. A block then looks up only those dimensions of a wide vector that its
narrow ones have, and the cosines among wide vectors are worked out once per bundle.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An entry is a dimension and its weight, so a bundle takes about 32 MB.
ENTRIES_PER_BUNDLE = 1 << 21
MAX_NARROW_WIDTH = 2048

_DIMENSION_BATCH_SIZE = 4096
_BLOCK_BATCH_SIZE = 256


def estimate_bundle_count(
    vectors: DataFrame,
    n_blocks: Column,
    at_least: int,
    max_entries: int = ENTRIES_PER_BUNDLE,
) -> int:
    """Enough bundles to hold `max_entries` each on average, if a vector lies in its `n_blocks`."""
    width = F.size("dimension").cast("double")
    by_magnitude = vectors.groupBy(F.ceil(F.log2(n_blocks + 1)))
    totals = by_magnitude.agg(F.sum(width), F.sum(width * n_blocks)).collect()
    n_bundles = at_least
    while (
        sum(min(once, in_all / n_bundles) for _, once, in_all in totals) > max_entries
    ):
        n_bundles *= 2
    return n_bundles


def build_bundles(blocks: DataFrame, vectors: DataFrame, n_bundles: int) -> DataFrame:
    """`(id, bundle, blocks, dimension, weight)` from distinct `(id, block)` and their vectors."""
    bundle = F.pmod("block", F.lit(n_bundles)).alias("bundle")
    placed = blocks.groupBy("id", bundle).agg(F.collect_list("block").alias("blocks"))
    return placed.join(vectors.select("id", "dimension", "weight"), "id")


def block_id_for_bundle(digest: Column, bundle: Column, n_bundles: int) -> Column:
    """A number for the block with this 64-bit hash, such that `bundled` puts it in `bundle`."""
    half = F.shiftright(digest, 1)
    return half - F.pmod(half, F.lit(n_bundles)) + bundle


def search_bundles(
    bundles: DataFrame,
    limit: int,
    n_tasks: int,
    max_narrow_width: int = MAX_NARROW_WIDTH,
    per_bundle: bool = False,
) -> DataFrame:
    """`(a, b, cosine)`: in each block, each vector's `limit` closest others, if above 0.

    With `per_bundle`, only a vector's `limit` closest in all blocks of a bundle leave the task.
    """
    search = _make_bundle_search(limit, max_narrow_width, per_bundle)
    by_bundle = bundles.repartition(n_tasks, "bundle").groupBy("bundle")
    id_type = bundles.schema["id"].dataType.simpleString()
    return by_bundle.applyInArrow(search, f"a {id_type}, b {id_type}, cosine double")


def _make_bundle_search(
    limit: int, max_narrow_width: int, per_bundle: bool
) -> Callable[[pa.Table], pa.Table]:
    # These are closures so that they travel with the task. A vector is (dimensions, weights).
    def products(vectors: list[tuple]) -> np.ndarray:
        size = len(vectors)
        rows = np.repeat(
            np.arange(size), [len(dimensions) for dimensions, _ in vectors]
        )
        dimensions, weights = map(np.concatenate, zip(*vectors))
        codes = pa.array(dimensions).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]
        cosines = np.zeros((size, size))
        n_columns = is_shared.sum()
        for first in range(0, n_columns, _DIMENSION_BATCH_SIZE):
            matrix = np.zeros((size, min(n_columns - first, _DIMENSION_BATCH_SIZE)))
            inside = (columns >= first) & (columns < first + _DIMENSION_BATCH_SIZE)
            matrix[rows[inside], columns[inside] - first] = weights[inside]
            cosines += matrix @ matrix.T
        return cosines

    def restricted(vector: tuple, order: np.ndarray, wanted: np.ndarray) -> tuple:
        dimensions, weights = vector
        places = order.take(dimensions.searchsorted(wanted, sorter=order), mode="clip")
        places = places[dimensions[places] == wanted]
        return dimensions[places], weights[places]

    def closest(members: np.ndarray, cosines: np.ndarray) -> tuple:
        np.fill_diagonal(cosines, 0.0)
        n_best = min(limit, len(members))
        a = np.repeat(np.arange(len(members)), n_best)
        b = np.argpartition(cosines, -n_best, axis=1)[:, -n_best:].ravel()
        return members[a], members[b], cosines[a, b]

    def closest_of_all(found: list[tuple], n_rows: int) -> tuple:
        a, b, cosine = map(np.concatenate, zip(*found))
        _, once = np.unique(a * n_rows + b, return_index=True)
        ranked = once[np.lexsort((-cosine[once], a[once]))]
        kept = ranked[
            np.arange(len(ranked)) - a[ranked].searchsorted(a[ranked]) < limit
        ]
        return a[kept], b[kept], cosine[kept]

    def arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        return np.split(pc.list_flatten(lists).to_numpy(), ends[:-1])

    def search(bundle: pa.Table) -> pa.Table:
        vectors = list(zip(arrays(bundle["dimension"]), arrays(bundle["weight"])))
        is_wide = (
            pc.list_value_length(bundle["dimension"]).to_numpy() > max_narrow_width
        )
        wide = np.flatnonzero(is_wide)
        orders = {row: vectors[row][0].argsort() for row in wide}
        among_wide = products([vectors[row] for row in wide]) if orders else None

        def cosines_of(members: np.ndarray) -> np.ndarray:
            block = [vectors[row] for row in members]
            places = np.flatnonzero(is_wide[members])
            if not len(places):
                return products(block)
            narrow = [vectors[row][0] for row in members[~is_wide[members]]]
            wanted = np.unique(np.concatenate([np.empty(0, np.int64), *narrow]))
            for place in places:
                block[place] = restricted(block[place], orders[members[place]], wanted)
            cosines = products(block)
            known = wide.searchsorted(members[places])
            cosines[np.ix_(places, places)] = among_wide[np.ix_(known, known)]
            return cosines

        blocks = bundle["blocks"].combine_chunks()
        filed = pa.table(
            {"block": blocks.flatten(), "row": pc.list_parent_indices(blocks)}
        )
        rosters = arrays(
            filed.group_by("block").aggregate([("row", "list")])["row_list"]
        )
        found = []
        for some in batched(rosters, _BLOCK_BATCH_SIZE):
            found += [closest(members, cosines_of(members)) for members in some]
            if per_bundle:
                found = [closest_of_all(found, len(vectors))]
        a, b, cosine = map(np.concatenate, zip(*found))
        ids = bundle["id"]
        return pa.table({"a": ids.take(a), "b": ids.take(b), "cosine": cosine}).filter(
            cosine > 0
        )

    return search
