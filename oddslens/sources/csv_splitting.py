"""Parallel parsing of large CSV files whose quoted fields contain line breaks.

Spark's built-in reader assigns a multiline file to a single task, because a task starting mid-file
cannot tell whether it is inside quotes. This module splits the file as plain text and makes two
passes:

1. For both possible initial quote states, each split reports whether it ends inside quotes. A
   running parity over these results, one row per split, gives each split's actual initial state.
2. Each split joins its lines into records, which `from_csv` parses locally. Only the first record
   and any incomplete trailing record are shuffled, to be reassembled across split boundaries.

As in other CSV readers, a quote that is not at the start of a field is a literal character. An
unclosed opening quote would turn the rest of the file into one record, so fragment sizes are summed
before reassembly and the read fails if a record exceeds the limit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslens.operators.joins import fits_broadcast
from oddslens.sources.storage import (
    materialize,
    materialize_with_count,
    materialize_as_parquet,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum size of a record reassembled from multiple splits.
MAX_RECORD_BYTES = 256 << 20

_INSIDE = r'(?:[^"]|"")*'
_BARE = r'(?:[^",][^,]*)?'
_UP_TO_OPEN_FIELD = rf'(?:(?:"{_INSIDE}")?{_BARE},)*"{_INSIDE}'
# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_OPENS = rf"^{_UP_TO_OPEN_FIELD}$"
_STAYS_OPEN = rf'^{_INSIDE}(?:"{_BARE},{_UP_TO_OPEN_FIELD})?$'

_SPLIT = ["file", "start"]
# `from_csv` treats U+FFFF as a line ending and would leak the remainder into the next record.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


def read_in_splits(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    dialect: Mapping[str, object],
    line_end: str = "\n",
) -> DataFrame:
    """Parse the CSV files under `path` into string columns `names`, materialized in shared storage.

    `line_end` is either CR or LF; LF also handles CRLF. Every file must start with a header, and
    the read fails if the headers differ.
    """
    lines_df = spark.read.text(path, lineSep=line_end).select(
        _file_key().alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"),
    )
    fragments_df = _with_split_quote_state(lines_df).mapInArrow(
        partial(_pieces, line_end),
        "file bigint, start bigint, text binary, closes boolean",
    )
    is_complete = F.isnull("closes")
    text = F.col("text").cast("string")
    fields = _fields(text, len(names), dialect)
    boundary = F.struct(*_SPLIT, text.alias("text"), "closes")
    parsed_df = fragments_df.select(
        F.when(is_complete, fields).alias("fields"),
        F.when(~is_complete, boundary).alias("border"),
    )
    parsed_df = materialize_as_parquet(parsed_df)

    boundary_df = parsed_df.filter(F.isnotnull("border")).select("border.*")
    numbered_df = materialize(_number_boundary_records(boundary_df))
    _check_record_sizes(numbered_df, path)
    reassembled_df = _reassemble_records(
        boundary_df.join(numbered_df, [*_SPLIT, "closes"]), line_end
    )
    reassembled_df = materialize_as_parquet(
        reassembled_df.select(
            (F.col("number") == 0).alias("is_header"), fields.alias("fields")
        )
    )
    headers = (
        reassembled_df.filter("is_header")
        .select(F.lower(F.to_json("fields")))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(f"a CSV header does not conform to the others in {path}")
    records_df = parsed_df.filter(F.isnull("border")).select("fields.*")
    records_df = records_df.union(
        reassembled_df.filter("NOT is_header").select("fields.*")
    )
    return records_df.select(*map(_unescape_field, records_df.columns)).toDF(*names)


def _file_key() -> Column:
    return F.xxhash64("_metadata.file_path")


def _with_split_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add `begins_open`, true if the line's split starts inside quotes. Preserves line order."""
    states_df = lines_df.mapInArrow(
        _scan_quote_states, "file bigint, start bigint, opens int, stays_open int"
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A split whose final state does not depend on its initial state resets the running parity.
    flips_at_reset = F.max(
        F.when(F.col("opens") == F.col("stays_open"), F.col("flips"))
    ).over(preceding_window)
    begins_open = (F.col("flips") - F.coalesce(flips_at_reset, F.lit(0))) % 2 == 1
    open_splits_df, n_open_splits = materialize_with_count(
        states_df.withColumn("flips", F.sum("opens").over(preceding_window))
        .select(*_SPLIT, begins_open.alias("begins_open"))
        .filter("begins_open")
    )
    if fits_broadcast(n_open_splits):
        return lines_df.join(F.broadcast(open_splits_df), _SPLIT, "left")
    numbered_df = lines_df.withColumn("number", F.monotonically_increasing_id())
    joined_df = numbered_df.join(open_splits_df, _SPLIT, "left")
    return joined_df.repartition(*_SPLIT).sortWithinPartitions(*_SPLIT, "number")


def _fields(record: Column, n_fields: int, dialect: Mapping[str, object]) -> Column:
    without_cr = F.substr(record, F.lit(1), F.length(record) - 1)
    sanitized = F.when(record.endswith("\r"), without_cr).otherwise(record)
    for character, escaped in _ESCAPES:
        sanitized = F.replace(sanitized, F.lit(character), F.lit(escaped))
    schema = ", ".join(f"field_{i} string" for i in range(n_fields))
    return F.from_csv(
        sanitized, schema, {name: str(value) for name, value in dialect.items()}
    )


def _unescape_field(name: str) -> Column:
    field = F.col(name)
    for character, escaped in reversed(_ESCAPES):
        field = F.replace(field, F.lit(escaped), F.lit(character))
    return field


def _number_boundary_records(boundary_df: DataFrame) -> DataFrame:
    """Return each boundary fragment's `n_bytes` and record `number` (zero-based per file)."""
    file_window = Window.partitionBy("file").orderBy("start", F.desc("closes"))
    n_closed = F.count_if("closes").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes_df = boundary_df.select(
        *_SPLIT, "closes", F.octet_length("text").alias("n_bytes")
    )
    return sizes_df.withColumn("number", n_closed)


def _check_record_sizes(numbered_df: DataFrame, path: str) -> None:
    sizes_df = numbered_df.groupBy("file", "number").agg(
        F.min("start").alias("start"), F.sum("n_bytes").alias("n_bytes")
    )
    if (
        oversized := sizes_df.filter(F.col("n_bytes") > MAX_RECORD_BYTES)
        .orderBy(_SPLIT)
        .first()
    ):
        files_df = numbered_df.sparkSession.read.format("binaryFile").load(path)
        (file_path,) = (
            files_df.filter(_file_key() == oversized.file).select("path").first()
        )
        raise ValueError(
            f"a record of {oversized.n_bytes} bytes begins in the split at byte {oversized.start} of "
            f"{file_path}; a closing quote may be missing there"
        )


def _reassemble_records(fragments_df: DataFrame, line_end: str) -> DataFrame:
    """Concatenate numbered fragments into the full `text` of each record."""
    sorted_texts = F.sort_array(F.collect_list(F.struct("start", "text")))["text"]
    return fragments_df.groupBy("file", "number").agg(
        F.array_join(sorted_texts, line_end).alias("text")
    )


def _scan_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield whether each split ends inside quotes, for both possible initial quote states."""
    for (file, start), split_batches in _group_by_split(batches):
        end_states = np.array([[0], [1]])
        for batch in split_batches:
            end_states = _ends_inside_quotes(batch["line"], end_states)[:, -1:]
        opens, stays_open = end_states.astype(np.int32)
        yield pa.record_batch(
            {"file": [file], "start": [start], "opens": opens, "stays_open": stays_open}
        )


def _pieces(
    line_end: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records and boundary fragments of each split, skipping blank lines.

    `closes` is true for a split's first record, which may have started in an earlier split, false
    for a trailing fragment that continues in a later split, and null otherwise.
    """

    def build_batch(texts: pa.Array, closes: bool | None) -> pa.RecordBatch:
        constants = [
            pa.repeat(value, len(texts))
            for value in (*split_key, pa.scalar(closes, pa.bool_()))
        ]
        return pa.record_batch(
            [*constants[:2], texts, constants[2]], [*_SPLIT, "text", "closes"]
        )

    for split_key, split_batches in _group_by_split(batches):
        buffered = []
        in_quotes = None
        emitted_first = False
        for batch in split_batches:
            in_quotes = (
                bool(batch["begins_open"][0].as_py())
                if in_quotes is None
                else in_quotes
            )
            end_states = _ends_inside_quotes(batch["line"], int(in_quotes))
            ends = np.flatnonzero(end_states == 0) + 1 + sum(map(len, buffered))
            buffered.append(batch["line"])
            in_quotes = end_states[-1]
            if len(ends):
                lines = pa.concat_arrays(buffered)
                records = _join_lines(lines, ends, line_end)
                buffered = [lines[ends[-1] :]]
                records = records.filter(
                    pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
                )
                if len(records) and not emitted_first:
                    yield build_batch(records[:1], True)
                    records, emitted_first = records[1:], True
                yield build_batch(records, None)
        if n_lines := sum(map(len, buffered)):
            yield build_batch(
                _join_lines(pa.concat_arrays(buffered), np.array([n_lines]), line_end),
                False,
            )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Yield each split's `(file, start)` key with an iterator over its batches of lines."""

    def slice_batches() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            split_keys = np.column_stack([batch[name] for name in _SPLIT])
            boundaries = (
                np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(split_keys[start].tolist()), batch[start:end]

    for split_key, group in groupby(slice_batches(), itemgetter(0)):
        yield split_key, map(itemgetter(1), group)


def _ends_inside_quotes(lines: pa.Array, initial_state: int | np.ndarray) -> np.ndarray:
    """For consecutive lines, return 1 where a line ends inside quotes and 0 otherwise."""
    opens, stays_open = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (_OPENS, _STAYS_OPEN)
    )
    flips = np.cumsum(opens)
    flips_at_reset = np.where(opens == stays_open, flips - opens, -initial_state)
    return (flips - np.maximum.accumulate(flips_at_reset, axis=-1)) % 2


def _join_lines(lines: pa.Array, ends: np.ndarray, line_end: str) -> pa.Array:
    """Join lines into records, using `ends` as the exclusive end offset of each record."""
    records = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), lines)
    return pc.binary_join(records, pa.scalar(line_end.encode(), lines.type))
