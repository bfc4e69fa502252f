"""Test the quality classifier's gradient, held-out accuracy and training data selection."""

from dataclasses import asdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddslens.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    OVERLAP_BYTES,
    ByteNetwork,
)
from oddslens.llm.quality import drop_low_quality, fit_quality_model, quality_score
from oddslens.llm.queries import build_quality_model, quality_scores
from oddslens.llm.tables import read_table
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_words,
    join_words,
    with_clashing_columns,
)


def junk(seed, n_words):
    """Generate deliberately garbled prose."""
    return "$$$ ".join(generate_words(seed, n_words))


@pytest.fixture(scope="module")
def network():
    texts = [
        make_text(i, 5 + i)
        for i in range(40)
        for make_text in (junk, lambda *args: join_words(generate_words(*args)))
    ]
    return ByteNetwork.fit(pa.array(texts), np.arange(80) % 2 == 1, n_steps=60)


def capture_training_examples(train_fn):
    """Return the sorted (text, label) pairs that `train_fn` passes to `ByteNetwork.fit`."""
    with patch.object(ByteNetwork, "fit") as mock_fit:
        train_fn()
    texts, labels, _ = mock_fit.call_args.args
    return sorted(zip(texts.to_pylist(), labels.tolist()))


def test_gradient_matches_finite_differences():
    texts = pa.array([junk(1, 60), join_words(generate_words(2, 50)), "ab", ""])
    labels = np.arange(4) % 2 == 1
    weights = asdict(ByteNetwork.fit(texts, labels, n_steps=3))
    weights = {name: values.astype(float) for name, values in weights.items()}

    def loss(name, delta):
        probs = ByteNetwork(**weights | {name: weights[name] + delta}).probabilities(
            texts
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in asdict(
        ByteNetwork(**weights).gradient(texts, labels)
    ).items():
        delta = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        central_diff = (loss(name, delta) - loss(name, -delta)) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_score_uses_full_text_and_is_independent_of_batch(network):
    prefix = join_words(generate_words("start", 500))
    texts = [prefix, prefix + junk("end", 5000), "", junk("other", 9)]
    scores = network.probabilities(pa.array(texts))
    assert scores[0] > 0.7 > 0.3 > scores[1]
    assert scores == pytest.approx(
        [network.probabilities(pa.array([text]))[0] for text in texts]
    )


def test_scores_and_filters_edge_case_rows(spark, network):
    docs = documents(spark, [*edge_case_rows(), (1, junk(1, 90))])
    scores = dict(docs.select("text", quality_score(network)).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    filtered_df = drop_low_quality(docs, network)
    assert filtered_df.columns == docs.columns
    assert {row.text for row in filtered_df.collect()} == {
        t for t, s in scores.items() if s >= 0.7
    }
    assert scores[junk(1, 90)] < 0.7


def test_duplicate_labels_use_majority_vote_and_invalid_labels_are_ignored(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (5, 1),
        (None, 1),
    ]
    labels = with_clashing_columns(frame(spark, "doc_id bigint, quality int", votes))
    assert capture_training_examples(lambda: fit_quality_model(docs, labels)) == [
        ("", False),
        ("a", True),
    ]
    assert fit_quality_model(docs, labels.limit(0)).probabilities(pa.array(["a"])) == [
        0.5
    ]


def test_training_sample_respects_document_and_byte_limits(spark):
    docs = documents(spark, [(i, f"{i:10}") for i in range(100)])
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert (
        len(
            capture_training_examples(
                lambda: fit_quality_model(docs, labels, max_documents=7)
            )
        )
        == 7
    )
    assert (
        len(
            capture_training_examples(
                lambda: fit_quality_model(docs, labels, max_bytes=59)
            )
        )
        == 5
    )


def test_held_out_documents_are_excluded_from_training_and_classified_accurately(
    spark, small
):
    docs = read_table(spark, small, "documents")
    scored_df = quality_scores(spark, small).join(
        read_table(spark, small, "labels"), "doc_id"
    )
    held_out = to_sorted_rows(
        scored_df.filter("held_out"), "doc_id", "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for _, true_label, predicted in held_out
                    if true_label == label
                ]
            )
            >= 0.9
        )

    id_as_text_df = docs.withColumn("text", F.col("doc_id").cast("string"))
    train_ids = {
        int(text)
        for text, _ in capture_training_examples(
            lambda: build_quality_model(spark, id_as_text_df, small)
        )
    }
    assert train_ids and not train_ids & {doc_id for doc_id, _, _ in held_out}


def test_forward_pass_matches_reference_implementation():
    texts = ["", "é", "la " * 90, join_words(generate_words(0, 70)), junk(1, 25)]
    model = ByteNetwork.fit(
        pa.array(texts), np.array([False, True, False, True, False]), 20
    )

    def reference_forward(data):
        def is_repeated_ngram(i):
            ngram = data[i : i + 8]
            return len(ngram) == 8 and any(
                data[j : j + 8] == ngram for j in range(i)[-20:]
            )

        symbols = [257 if is_repeated_ngram(i) else byte for i, byte in enumerate(data)]
        symbols += [256] * (CHUNK_BYTES - len(symbols))
        last_start = len(symbols) - CHUNK_BYTES
        chunk_logits = []
        for start in [*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start]:
            activations = [
                sum(
                    model.filters[k, symbols[position + k]] for k in range(FILTER_BYTES)
                )
                for position in range(start, start + CHUNK_BYTES - FILTER_BYTES + 1)
            ]
            hidden = np.tanh(
                np.max(activations, axis=0) @ model.hidden + model.hidden_bias
            )
            chunk_logits.append(hidden @ model.output)
        return 1 / (1 + np.exp(-np.mean(chunk_logits) - model.output_bias[0]))

    expected = [reference_forward(text.encode()) for text in texts]
    assert model.probabilities(pa.array(texts)) == pytest.approx(expected, rel=1e-4)
