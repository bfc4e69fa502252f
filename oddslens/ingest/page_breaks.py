"""Find page breaks: the positions where a duplicate transaction truncates a wallet's page.

A record whose hash was already kept is discarded with the rest of its page, and the discarded
records do not mark their hashes as seen. A page's result can therefore depend on every earlier
page, which a window function cannot express. Histories within the API's offset cap are small, so
they are folded in a single expression. Other histories are filtered to the few break candidates
and processed in parallel slices, iterating until the results converge.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.ingest.paging import PagingRules
from oddslens.operators.joins import (
    broadcast_if_small,
    aggregate_per_key,
    with_key_aggregates,
)
from oddslens.operators.slicing import CUT_BEFORE_COLUMN, SLICE_COLUMN, SliceBoundaries
from oddslens.session import get_shuffle_partitions
from oddslens.sources.storage import materialize_with_count, materialize_as_parquet

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# After this many passes without convergence, adjacent slices are merged into ever larger parts.
_NARROW_PASSES = 2
# Merging always leaves the largest wallet split into at least this many parts.
_FEWEST_PARTS = 6


def with_break_pos(trades: DataFrame, rules: PagingRules) -> DataFrame:
    """Add `break_pos`, the position where a duplicate hash truncates the row's page, or null."""
    records = trades.select("trader", "page_offset", "pos", "transaction_hash")
    if not rules.bounds_trades:
        discarded = resolve_break_candidates(find_break_candidates(records)).filter(
            "NOT kept"
        )
        breaks = discarded.groupBy("trader", "page_offset").agg(
            F.min("pos").alias("break_pos")
        )
        return trades.join(
            broadcast_if_small(breaks), ["trader", "page_offset"], "left"
        )
    # Capped histories are written by wallet, so joining on the wallet alone can reuse that shuffle.
    joined = trades.join(_compute_breaks_by_fold(records), "trader", "left")
    return joined.withColumn("break_pos", F.col("_breaks")[F.col("page_offset")]).drop(
        "_breaks"
    )


def find_break_candidates(records: DataFrame) -> DataFrame:
    """Return the records whose hash can cause a page break, with an `on_last_page` flag.

    A unique hash cannot cause a break. Neither can a hash that always has the same predecessor:
    whenever it has been seen, so has the predecessor, which breaks the page first. Where a page
    overlaps the previous one, only the first overlapping record is therefore a candidate.
    """
    page_window = Window.partitionBy("trader", "page_offset").orderBy("pos")
    keyed = records.withColumn("key", F.struct("trader", "transaction_hash"))
    has_same_predecessor = (F.count("before") == F.count("*")) & (
        F.min("before") == F.max("before")
    )
    hash_stats = aggregate_per_key(
        keyed.withColumn(
            "before", F.lag(F.xxhash64("transaction_hash")).over(page_window)
        ),
        ["key"],
        ((F.count("*") > 1) & ~has_same_predecessor).alias("is_contested"),
        F.max("page_offset").alias("last_page"),
    )
    on_last_page = (F.col("page_offset") == F.col("last_page")).alias("on_last_page")
    return keyed.join(hash_stats.filter("is_contested"), "key").select(
        *records.columns, on_last_page
    )


def resolve_break_candidates(contested: DataFrame) -> DataFrame:
    """Add `kept` to the output of `find_break_candidates`, splitting large wallets across tasks.

    Uses fixed-point iteration: each slice of a wallet is processed with an estimate of which hashes
    the earlier slices keep, and the result becomes the next estimate. At convergence, the result
    matches a sequential scan. This usually takes two or three passes, and every pass finalizes at
    least one more slice.
    """
    contested, n_rows = materialize_with_count(
        contested.withColumn("kept", F.lit(True))
    )
    boundaries = SliceBoundaries.find(
        contested, ["trader"], [F.col("page_offset")], n_rows
    )
    if not boundaries:
        return _read_parts(contested, F.lit(0), F.lit(False))

    assigned = boundaries.assign(contested).drop(CUT_BEFORE_COLUMN)
    unsliced = _read_parts(
        assigned.filter(F.isnull(SLICE_COLUMN)), F.lit(0), F.lit(False)
    )
    sliced = _with_first_kept_slice(assigned.filter(F.isnotnull(SLICE_COLUMN)))
    max_slices_per_part = max(1, (boundaries.longest + 1) // _FEWEST_PARTS)
    for n_passes in count(1):
        slices_per_part = min(
            4 ** max(0, n_passes - _NARROW_PASSES), max_slices_per_part
        )
        part = F.floor(F.col(SLICE_COLUMN) / slices_per_part)
        seen_earlier = F.coalesce(
            F.col("first_keeper") < part * slices_per_part, F.lit(False)
        )
        sliced = _with_first_kept_slice(
            materialize_as_parquet(_read_parts(sliced, part, seen_earlier))
        )
        if sliced.filter(F.col("seen_earlier") != seen_earlier).isEmpty():
            return unsliced.unionByName(sliced.drop("first_keeper"))


def _with_first_kept_slice(candidates: DataFrame) -> DataFrame:
    """Add `first_keeper`, the first slice in which each record's hash is kept."""
    keyed = candidates.drop("first_keeper").withColumn(
        "key", F.struct("trader", "transaction_hash")
    )
    first_kept_slice = F.min(F.when(F.col("kept"), F.col(SLICE_COLUMN))).alias(
        "first_keeper"
    )
    return materialize_as_parquet(
        with_key_aggregates(keyed, ["key"], first_kept_slice).drop("key")
    )


def _read_parts(contested: DataFrame, part: Column, seen_earlier: Column) -> DataFrame:
    """Compute `kept` independently per wallet part, given the hashes kept by earlier parts."""
    df = contested.withColumns({"part": part, "seen_earlier": seen_earlier})
    n_partitions = get_shuffle_partitions(df.sparkSession)
    # Assign a wallet's parts round-robin; hash partitioning could put several in one partition.
    partition_id = F.pmod(
        F.hash("trader").cast("long") + F.col("part"), n_partitions
    ).cast("int")
    partitioned = df.repartitionById(n_partitions, partition_id)
    sorted_df = partitioned.sortWithinPartitions("trader", "part", "page_offset", "pos")
    return sorted_df.mapInArrow(_mark_kept_records, df.schema)


def _mark_kept_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set `kept` in one streaming pass, evicting each hash from memory after its last page."""
    input_cols = [
        "trader",
        "part",
        "page_offset",
        "transaction_hash",
        "seen_earlier",
        "on_last_page",
    ]
    current_page_key = [None] * 3
    for batch in batches:
        kept = []
        columns = batch.select(input_cols).to_pydict().values()
        for *page_key, tx_hash, seen_earlier, on_last_page in zip(*columns):
            if page_key[:2] != current_page_key[:2]:
                seen_in_part = set()
            if page_key != current_page_key:
                current_page_key = page_key
                seen_in_page = set()
                is_kept = True
            is_kept = is_kept and not (
                seen_earlier or tx_hash in seen_in_part or tx_hash in seen_in_page
            )
            if on_last_page:
                seen_in_part.discard(tx_hash)
            if is_kept:
                (seen_in_page if on_last_page else seen_in_part).add(tx_hash)
            kept.append(is_kept)
        yield batch.set_column(
            batch.schema.get_field_index("kept"), "kept", pa.array(kept, "bool")
        )


def _compute_breaks_by_fold(records: DataFrame) -> DataFrame:
    """Return `(trader, _breaks)` for capped histories, mapping page offset to `break_pos`."""
    hash_count = F.count("*").over(Window.partitionBy("trader", "transaction_hash"))
    page_candidates = F.sort_array(F.collect_list(F.struct("pos", "transaction_hash")))
    wallet_pages = (
        records.repartition("trader")
        .withColumn("copies", hash_count)
        .filter(F.col("copies") > 1)
        .groupBy("trader", "page_offset")
        .agg(page_candidates.alias("contested"))
        .groupBy("trader")
        .agg(
            F.sort_array(F.collect_list(F.struct("page_offset", "contested"))).alias(
                "pages"
            )
        )
    )
    initial_state = F.struct(
        F.array().cast("array<string>").alias("seen"),
        F.array()
        .cast("array<struct<page_offset:bigint,break_pos:int>>")
        .alias("breaks"),
    )
    page_results = F.aggregate("pages", initial_state, _fold_page)["breaks"]
    breaks = F.filter(page_results, lambda page: F.isnotnull(page["break_pos"]))
    return wallet_pages.select("trader", F.map_from_entries(breaks).alias("_breaks"))


def _fold_page(state: Column, page: Column) -> Column:
    hashes = page["contested"]["transaction_hash"]
    # array_except drops seen and duplicate hashes, so the first mismatch is the break position.
    matches = F.zip_with(
        F.transform(hashes, lambda value: F.array(value)),
        F.transform(
            F.array_except(hashes, state["seen"]), lambda value: F.array(value)
        ),
        F.equal_null,
    )
    n_kept = (F.array_position(F.array_append(matches, False), False) - 1).cast("int")
    page_result = F.struct(
        page["page_offset"].alias("page_offset"),
        F.get(page["contested"], n_kept)["pos"].alias("break_pos"),
    )
    return F.struct(
        F.concat(state["seen"], F.slice(hashes, 1, n_kept)).alias("seen"),
        F.array_append(state["breaks"], page_result).alias("breaks"),
    )
