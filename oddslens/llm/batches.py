"""Batch texts by byte size for vectorized processing, regardless of individual text length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from oddslens.llm.arrays import lengths_to_offsets, run_start_mask

# Small enough that the arrays derived from one batch fit in the CPU cache.
BATCH_BYTES = 1 << 18


def iter_balanced_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield batches of consecutive texts, replacing nulls with empty strings.

    A batch exceeds `batch_bytes` by at most one text.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // batch_bytes)
    )
    for start, end in pairwise([0, *batch_starts[1:], len(texts)]):
        yield texts[start:end].fill_null("")


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `batch_fn` to each balanced batch of a text column.

    Spark broadcasts the state that `batch_fn` captures, such as a model, once it exceeds 1 MB.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch) for batch in iter_balanced_batches(texts)]
        )

    return F.arrow_udf(apply, return_type)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.record_batch(fields).to_struct_array()


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and boundary offsets of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def extract_substrings(
    data: bytes, starts: np.ndarray, ends: np.ndarray, indices: np.ndarray
) -> pa.Array:
    """Return the spans `data[start:end]` selected by `indices` as Arrow strings.

    The spans must be sorted and non-overlapping.
    """
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    spans_and_gaps = pa.Array.from_buffers(pa.large_string(), 2 * len(starts), buffers)
    return spans_and_gaps.take(2 * indices).cast(pa.string())
