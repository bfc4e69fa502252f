"""Test the CRF tagger against brute-force enumeration and on detecting insults (all synthetic)."""

import math
import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from oddslens.llm.chain_crf import (
    INSIDE,
    OUTSIDE,
    UNKNOWN,
    ChainCrf,
    compute_feature_indices,
)
from oddslens.llm.cue_words import infer_word_tags
from oddslens.llm.queries import toxicity_scores
from oddslens.llm.toxicity import fit_from_documents, fit_from_spans, with_toxicity
from oddslens.llm.words import NO_PUNCTUATION, TokenizedTexts
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, generate_words, join_words

VOCABULARY = generate_words("harmless", 200)
INSULTS = ["gromble", "grombles", "grombling", "snärf"]
TEXTS = ["one two three four five six seven", "", "alone", "?!", "a b a b"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture
def tagger():
    model = ChainCrf.untrained()
    rng = np.random.default_rng(0)
    return ChainCrf(rng.normal(size=len(model.weights)) / 2, rng.normal(size=(2, 2)))


def enumerate_taggings(tagger, text):
    """Yield every possible tag sequence for a text with its potential (unnormalized probability)."""
    scores = tagger.weights[
        compute_feature_indices(TokenizedTexts(pa.array([text]), NO_PUNCTUATION))
    ].sum(axis=0)
    for tags in product([OUTSIDE, INSIDE], repeat=len(scores)):
        transition_score = sum(
            tagger.transitions[pair] for pair in pairwise([OUTSIDE, *tags, OUTSIDE])
        )
        yield np.array(tags), math.exp(transition_score + scores @ tags)


def test_marginals_match_brute_force_enumeration(tagger):
    expected = []
    for text in TEXTS:
        tags, potentials = map(np.array, zip(*enumerate_taggings(tagger, text)))
        expected.extend(potentials @ tags / potentials.sum())
    assert tagger.marginals(
        TokenizedTexts(pa.array(TEXTS), NO_PUNCTUATION)
    ) == pytest.approx(expected)


def test_log_likelihood_gradient_matches_finite_differences_with_partial_labels(tagger):
    observed_tags = np.array(
        [OUTSIDE, INSIDE, INSIDE, UNKNOWN, OUTSIDE, UNKNOWN, INSIDE]
    )

    def log_likelihood():
        tags, potentials = map(np.array, zip(*enumerate_taggings(tagger, TEXTS[0])))
        is_consistent = ((tags == observed_tags) | (observed_tags == UNKNOWN)).all(
            axis=1
        )
        return math.log(potentials[is_consistent].sum() / potentials.sum())

    def finite_difference(params, index):
        baseline = log_likelihood()
        params[index] += 1e-7
        return (log_likelihood() - baseline) / 1e-7

    words = TokenizedTexts(pa.array(TEXTS[:1]), NO_PUNCTUATION)
    feature_indices = compute_feature_indices(words)
    emission_grad, transition_grad = tagger.gradient(
        words, feature_indices, observed_tags
    )
    assert emission_grad == pytest.approx(
        [finite_difference(tagger.weights, i) for i in feature_indices[0]], abs=1e-5
    )
    expected_transition_grad = [
        finite_difference(tagger.transitions, pair) for pair in np.ndindex(2, 2)
    ]
    assert transition_grad.ravel() == pytest.approx(expected_transition_grad, abs=1e-5)


def generate_labelled_texts(n_texts):
    rng = Random(0)
    for i in range(n_texts):
        words = rng.choices(VOCABULARY, k=30)
        if i % 5 == 0:
            words.insert(rng.randrange(31), rng.choice(INSULTS))
        yield join_words(words), i % 5 == 0


def test_benign_words_in_duplicated_toxic_text_are_not_cues():
    rows = [
        *generate_labelled_texts(300),
        *[("quiet village gromble market square", True)] * 200,
    ]
    texts, is_toxic = zip(*rows)
    tags = infer_word_tags(pa.array(texts), np.array(is_toxic))
    words = TokenizedTexts(pa.array(texts), NO_PUNCTUATION)
    assert set(words.spelled(np.flatnonzero(tags == INSIDE)).to_pylist()) == set(
        INSULTS
    )


def test_frequent_word_is_cue_only_if_used_in_multiple_toxic_texts():
    rng = Random(0)

    def make_text_repeating(word):
        return " ".join(f"{word} {filler}" for filler in rng.sample(VOCABULARY, 12))

    rare_cue_rows = [(make_text_repeating("wobnak"), True) for _ in range(3)]
    texts, is_toxic = zip(
        *generate_labelled_texts(300),
        *rare_cue_rows,
        (make_text_repeating("lighthouse"), True),
    )
    tags = infer_word_tags(pa.array(texts), np.array(is_toxic))
    words = TokenizedTexts(pa.array(texts), NO_PUNCTUATION)
    assert set(words.spelled(np.flatnonzero(tags == INSIDE)).to_pylist()) == {
        *INSULTS,
        "wobnak",
    }


def test_locates_insults_by_code_point_offset_and_does_not_flag_edge_cases(spark):
    rows = list(enumerate(generate_labelled_texts(400)))
    labels = [(i, int(toxic)) for i, (_, toxic) in rows] + [
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, [(i, text) for i, (text, _) in rows] + edge_case_rows())
    model = fit_from_documents(docs, frame(spark, LABEL_SCHEMA, labels))

    long_text = join_words(Random(1).choices(VOCABULARY, k=100_000))
    toxic_rows = [
        (1, f"🙂 é, {VOCABULARY[0]} Snärf!"),
        (2, f"{long_text} gromble"),
        (3, "grombled"),
    ]
    scored_rows = with_toxicity(
        documents(spark, [*toxic_rows, (4, long_text), *edge_case_rows()]), model
    ).collect()
    span_texts = {
        row.doc_id: [row.text[start:end] for start, end, _ in row.spans]
        for row in scored_rows
        if row.spans
    }
    assert span_texts == {1: ["Snärf"], 2: ["gromble"], 3: ["grombled"]}
    assert all(
        (row.score >= 0.5) == (row.doc_id in span_texts) and row.key == "mine"
        for row in scored_rows
    )
    assert len(scored_rows) == 4 + len(edge_case_rows())


def test_fit_from_spans_learns_toxic_phrase_of_benign_words(spark):
    rng, rows, span_rows = Random(0), [], []
    for i in range(300):
        prefix, suffix = (
            join_words(["né"], rng.choices(VOCABULARY, k=8)) for _ in range(2)
        )
        phrase = ["soggy biscuit", "soggy field", "tasty biscuit"][i % 3]
        rows.append((i, f"{prefix} {phrase} {suffix}"))
        span_rows.append((i, [] if i % 3 else [(len(prefix) + 1, len(prefix) + 14)]))
    annotations = frame(
        spark, "doc_id bigint, spans array<struct<start: int, end: int>>", span_rows
    )
    model = fit_from_spans(documents(spark, rows), annotations)
    texts = pa.array(["you soggy biscuit", "a soggy field", "a tasty biscuit"])
    spans_by_text = model.judge(texts).field("spans").to_pylist()
    assert [
        [(span["start"], span["end"]) for span in spans] for spans in spans_by_text
    ] == [[(4, 17)], [], []]


def test_model_trained_without_labels_flags_nothing(spark):
    docs = documents(spark, edge_case_rows())
    scored_rows = with_toxicity(
        docs, fit_from_documents(docs, frame(spark, LABEL_SCHEMA, []))
    ).collect()
    assert all(0 < row.score < 0.5 and not row.spans for row in scored_rows)


def test_held_out_documents_have_high_recall_and_low_false_positive_rate(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    scored_df = toxicity_scores(spark, medium).join(labels, "doc_id")
    rows = to_sorted_rows(scored_df, "doc_id", "held_out", "predicted", "toxic")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    predicted, toxic = np.array([row[2:] for row in rows if row[1]]).T
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01
