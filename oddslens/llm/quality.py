"""Document quality scoring with a byte-level network trained on labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from oddslens.llm.batches import make_text_udf
from oddslens.llm.byte_network import ByteNetwork
from oddslens.llm.labelled import labelled_sample, majority_labels

MIN_SCORE = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
    n_steps: int = 800,
) -> ByteNetwork:
    """Train a binary `quality` classifier on the full text of a sample of labelled documents.

    Documents are sampled by a hash of `doc_id`, up to `max_documents` and `max_bytes` of text.
    The text is the only feature. Labels that are null, are not 0 or 1, or match no document are
    ignored. Multiple labels for a document are resolved by majority vote, and ties are dropped.
    With no training data, every text scores 0.5.
    """
    sample = labelled_sample(
        docs, majority_labels(labels, "quality"), max_documents, max_bytes
    )
    return ByteNetwork.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), n_steps
    )


def quality_score(model: ByteNetwork) -> Column:
    """Return the probability that the full `text` is high quality. Null is treated as empty."""
    return make_text_udf(lambda texts: pa.array(model.probabilities(texts)), "double")(
        "text"
    )


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    return docs.filter(quality_score(model) >= min_score)
