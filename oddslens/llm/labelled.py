"""Size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddslens.llm.columns import null_to_empty


def majority_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return a boolean `(doc_id, label)` per document by majority vote over its 0/1 labels.

    Nulls and other values are ignored, and documents with a tied vote are dropped.
    """
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("share"))
        .filter("share != 0.5")
        .select("doc_id", (F.col("share") > 0.5).alias("label"))
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect the full `text` and `label` for a sample of documents with a `(doc_id, label)` row.

    Documents are sampled by a hash of `doc_id`, up to `max_documents` and `max_bytes` of text.
    Repeated rows are deduplicated.
    """
    sampled_labels = labels.select(
        "doc_id", F.xxhash64("doc_id").alias("draw"), "label"
    )
    sampled_labels = sampled_labels.orderBy("draw").limit(max_documents)
    # Select the sample using only text sizes, so no task holds more than `max_bytes` of text.
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sort_keys = ["draw", "text_hash"]
    selected = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", *sort_keys, "label", F.octet_length("text").alias("n_bytes"))
        .filter(F.col("n_bytes") <= max_bytes)
        .distinct()
        .orderBy(sort_keys)
        .limit(max_documents)
        .withColumn("n_bytes", F.sum("n_bytes").over(Window.orderBy(sort_keys)))
        .filter(F.col("n_bytes") <= max_bytes)
    )
    sample = texts.join(F.broadcast(selected), ["doc_id", "text_hash"])
    sample = sample.select(*sort_keys, "label", "text").distinct().toArrow()
    return sample.sort_by([(name, "ascending") for name in sort_keys]).select(
        ["text", "label"]
    )
