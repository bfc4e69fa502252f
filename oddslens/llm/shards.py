"""Corpus-wide lookups for workloads with roughly one key per word.

Shuffling one row per word would cost several times the corpus size. Instead, documents are
hash-partitioned into evenly sized shards. Each shard pre-aggregates its keys and sends one row of
arrays per key bucket, and buckets respond in the same format. A hot key therefore costs one entry
per shard, and every group that a task processes is about the size of a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from oddslens.llm.arrays import flat, list_lengths, to_list_array, run_start_mask
from oddslens.llm.columns import unique_column_name

# A columnar batch of keys and their attributes: equal-length arrays by column name.
Entries = dict[str, np.ndarray]

SHARD_BYTES = 8 << 20
# Per-document overhead in a shard, excluding the text.
_ROW_BYTES = 64
_SMALLEST_SHARD_BYTES = 1 << 20
# Writing to more buckets than this would leave too few keys in each of a shard's rows.
_MAX_FAN_OUT = 8192
_ADDRESSES = ("shard", "bucket")


class Shards:
    """Documents partitioned into shards of about `shard_bytes` of text, with as many key buckets.

    Partitioning hashes both id and text, so duplicate texts are spread across shards. Within one
    query, Spark shuffles the documents only once, regardless of how many passes read them.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        doc_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        n_bytes = docs.agg(F.sum(doc_bytes)).first()[0] or 1
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(n_bytes / shard_bytes),
            min(4 * n_cores, n_bytes // _SMALLEST_SHARD_BYTES),
        )
        self._stride = 1 if self.count <= _MAX_FAN_OUT else math.isqrt(self.count)
        self._name = unique_column_name(docs, "shard")
        shard = F.pmod(F.xxhash64("doc_id", "text"), self.count).cast("int")
        self._docs = docs.withColumn(self._name, shard)

    def ask(
        self,
        request_fn: Callable[..., Entries],
        fields: str,
        known: DataFrame | None = None,
    ) -> DataFrame:
        """Run `request_fn(docs)` on each shard and route the resulting entries by `bucket`.

        If `known` holds responses from an earlier round, call `request_fn(docs, responses)`.
        """
        shard_col = self._name
        route = _ShuffleRoute("shard", "bucket", self._stride)

        def build_requests(key: tuple, docs: pa.Table, responses: pa.Table) -> pa.Table:
            extra_args = [] if responses is None else [_unpack_entries(responses)]
            return route.packed(
                request_fn(docs.drop_columns(shard_col), *extra_args), key[0].as_py()
            )

        shards = self._docs.groupBy(shard_col)
        schema = route.schema(fields)
        if known is None:
            requests = shards.applyInArrow(
                lambda key, docs: build_requests(key, docs, None), schema
            )
        else:
            requests = shards.cogroup(known.groupBy("shard")).applyInArrow(
                build_requests, schema
            )
        return route.delivered(requests)

    def answer(
        self,
        requests: DataFrame,
        response_fn: Callable[[Entries], Entries],
        fields: str,
    ) -> DataFrame:
        """Run `response_fn(entries)` on each bucket and route the results back by `shard`."""
        route = _ShuffleRoute("bucket", "shard", self._stride)

        def build_responses(key: tuple, bucket_requests: pa.Table) -> pa.Table:
            return route.packed(
                response_fn(_unpack_entries(bucket_requests)), key[0].as_py()
            )

        return route.delivered(
            requests.groupBy("bucket").applyInArrow(
                build_responses, route.schema(fields)
            )
        )

    def answer_from(
        self,
        known: DataFrame,
        requests: DataFrame,
        response_fn: Callable[[Entries, pa.Table], Entries],
        fields: str,
    ) -> DataFrame:
        """Like `answer`, but call `response_fn(entries, rows)` with the bucket's `known` rows."""
        route = _ShuffleRoute("bucket", "shard", self._stride)

        def build_responses(
            key: tuple, bucket_requests: pa.Table, rows: pa.Table
        ) -> pa.Table:
            return route.packed(
                response_fn(_unpack_entries(bucket_requests), rows), key[0].as_py()
            )

        buckets = requests.groupBy("bucket").cogroup(known.groupBy("bucket"))
        return route.delivered(
            buckets.applyInArrow(build_responses, route.schema(fields))
        )

    def annotate(
        self,
        annotate_fn: Callable[[pa.Table, Entries], pa.Table],
        fields: str,
        known: DataFrame,
    ) -> DataFrame:
        """Add the columns of `annotate_fn(docs, responses)` to the documents, aligned by row."""
        added_schema = StructType.fromDDL(fields)
        base_schema = self._docs.drop(self._name, *added_schema.names).schema

        def append_columns(docs: pa.Table, responses: pa.Table) -> pa.Table:
            annotations = annotate_fn(docs, _unpack_entries(responses)).select(
                added_schema.names
            )
            columns = docs.select(base_schema.names).columns + annotations.columns
            return pa.table(columns, base_schema.names + added_schema.names)

        shards = self._docs.groupBy(self._name).cogroup(known.groupBy("shard"))
        return shards.applyInArrow(
            append_columns, StructType([*base_schema, *added_schema])
        )


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket, using only its high 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int32
    )


@dataclass(frozen=True)
class _ShuffleRoute:
    """Routes entries from each `origin` to their `target`.

    Very large corpora use a two-stage shuffle to keep many entries in each row. Entries are first
    sent to groups of `stride` targets, each carrying its own shard and bucket ids, then repacked.
    """

    origin: str
    target: str
    stride: int

    def schema(self, fields: str) -> StructType:
        routing_fields = ", each_shard int, each_bucket int" if self.stride > 1 else ""
        schema = StructType.fromDDL("shard int, bucket int")
        for field in StructType.fromDDL(fields + routing_fields):
            schema.add(field.name, ArrayType(field.dataType))
        return schema

    def packed(self, entries: Entries, origin: int) -> pa.Table:
        """Pack the entries from one origin into shuffle rows."""
        targets = entries.pop(self.target)
        if self.stride == 1:
            return self._rows(entries, origin, targets)
        entries[f"each_{self.origin}"] = np.full_like(targets, origin)
        entries[f"each_{self.target}"] = targets
        return self._rows(entries, origin % self.stride, targets // self.stride)

    def delivered(self, packed_df: DataFrame) -> DataFrame:
        """Run the second shuffle stage, if needed, so that each row has a single target."""

        def repack(rows: pa.Table) -> pa.Table:
            entries = {name: flat(rows[name]) for name in rows.column_names[2:]}
            return self._rows(entries, 0, entries[f"each_{self.target}"])

        if self.stride == 1:
            return packed_df
        return packed_df.groupBy(*_ADDRESSES).applyInArrow(repack, packed_df.schema)

    def _rows(self, entries: Entries, origin: int, targets: np.ndarray) -> pa.Table:
        order = np.argsort(targets, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(targets[order]))
        offsets = np.append(run_starts, len(order))
        row_targets = targets[order[run_starts]]
        arrays = {
            name: to_list_array(values[order], offsets)
            for name, values in entries.items()
        }
        return pa.table(
            {
                self.origin: np.full_like(row_targets, origin),
                self.target: row_targets,
                **arrays,
            }
        )


def _unpack_entries(rows: pa.Table) -> Entries:
    entries = {name: flat(rows[name]) for name in rows.column_names[2:]}
    for name in _ADDRESSES:
        row_addresses = np.repeat(rows[name].to_numpy(), list_lengths(rows[2]))
        entries[name] = entries.pop(f"each_{name}", row_addresses)
    return entries
