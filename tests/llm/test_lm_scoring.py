"""Test unigram scores against brute force, and model normalization and gain on held-out text."""

import math
import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddslens.llm import maxent
from oddslens.llm.arrays import mix64
from oddslens.llm.lm_scoring import score_documents
from oddslens.llm.maxent import N_SYMBOLS, MaxEntModel, gradient_step
from oddslens.llm.queries import language_model_scores
from oddslens.llm.word_tree import WIDTH, WordTree
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    documents,
    in_order,
    ascii_lower,
    edge_case_rows,
    generate_words,
    join_words,
    words_of,
)


def is_every_fifth_doc():
    return F.col("doc_id") % 5 == 0


def brute_force_count_scores(rows):
    docs = [
        (
            doc_id,
            doc_id is not None and doc_id % 5 == 0,
            [*words_of(ascii_lower(text)), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def test_unigram_scores_match_brute_force_including_edge_cases(spark):
    rng = Random(0)
    vocabulary = [*generate_words("words", 3000), "The", "the", "</s>"]
    rows = [
        (i, join_words(rng.choices(vocabulary, k=i))) for i in range(120)
    ] + edge_case_rows()
    scored_df = score_documents(
        documents(spark, rows), is_every_fifth_doc(), n_steps=0, shard_bytes=50_000
    )
    actual = in_order(scored_df.collect())
    expected = in_order(brute_force_count_scores(rows))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    # The untrained model differs from the baseline only by slightly more probability mass for unseen words.
    assert [row[6] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-3
    )


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEntModel.from_frequencies(rng.random(N_SYMBOLS))
    model.weights[:] = rng.normal(size=model.weights.shape)
    for history in ([], [7], [7, 1000, 3, 3]):
        sequences = [history, *[[*history, symbol] for symbol in range(N_SYMBOLS)]]
        log_probs = model.log10_probabilities(
            pa.array([np.uint16(s).tobytes() for s in sequences])
        )
        assert (10 ** (log_probs[1:] - log_probs[0])).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_deep_tree_word_probabilities_match_priors_and_sum_to_one():
    rng = np.random.default_rng(0)
    symbols = np.array([0, *[5] * 70, 900])
    sizes = np.array([1, *range(1, 71), 1100])
    frequencies = rng.integers(1, 50, len(sizes))
    model = MaxEntModel.untrained(WordTree.of(symbols, frequencies, sizes))
    sequences = pa.array([np.uint16(word).tobytes() for word in range(sizes.sum())])
    priors = np.repeat(frequencies, sizes) / (frequencies @ sizes)
    assert 10 ** model.log10_probabilities(sequences) == pytest.approx(priors, rel=1e-5)
    model.weights[:] = rng.normal(size=model.weights.shape)
    assert (10 ** model.log10_probabilities(sequences)).sum() == pytest.approx(
        1, abs=1e-5
    )


def reference_decisions(model, sequence):
    """Yield (weight rows, probabilities, outcome) per tree decision, assuming one word per run."""
    tree = model.tree
    words = [tree.n_words] * 3 + sequence
    symbols = [N_SYMBOLS] * 3 + [tree.symbols[word] for word in sequence]
    features = [(words, distances) for distances in maxent.FEATURES]
    features += [(symbols, distances) for distances in maxent.SYMBOL_FEATURES]
    for position, word in enumerate(sequence, 3):
        context_hashes = np.zeros((len(features), 1), np.uint64)
        for context_hash, (tokens, distances) in zip(context_hashes, features):
            for distance in distances:
                context_hash[:] = mix64(
                    context_hash + np.uint64(tokens[position - distance])
                )
        path = [tree.run_branches[word]]
        while tree.node_branches[path[-1] // WIDTH] >= 0:
            path.append(tree.node_branches[path[-1] // WIDTH])
        for depth, branch in enumerate(reversed(path)):
            node, outcome = divmod(branch, WIDTH)
            active_hashes = (
                context_hashes
                if WIDTH**depth < N_SYMBOLS
                else context_hashes[: len(maxent.NGRAMS)]
            )
            weight_rows = maxent._hash_feature_rows(
                active_hashes + np.uint64(node)
            ).ravel()
            unnormalized = tree.shares[node] * np.exp(
                model.weights[weight_rows].sum(axis=0)
            )
            yield weight_rows, unnormalized / unnormalized.sum(), outcome


def test_scores_and_tree_aggregated_gradient_step_match_reference(spark, monkeypatch):
    monkeypatch.setattr(maxent, "_FAN_IN", 2)
    rng = np.random.default_rng(0)
    symbols = np.array([0, 1, *[9] * 20, 700])
    model = MaxEntModel.untrained(
        WordTree.of(symbols, rng.integers(1, 9, 23), np.full(23, 1))
    )
    model.weights[:] = np.float16(rng.normal(size=model.weights.shape) / 4)
    sequences = [rng.integers(0, 23, length).tolist() for length in range(12)] * 2

    scores, (observed, expected) = [], np.zeros((2, *model.weights.shape))
    for sequence in sequences:
        scores.append(0)
        for weight_rows, probabilities, outcome in reference_decisions(model, sequence):
            scores[-1] += math.log10(probabilities[outcome])
            observed[weight_rows, outcome] += 1
            expected[weight_rows] += probabilities
    weight_update = (observed - expected) / (5 * ((observed + expected) / 2 + 1))

    encoded = list(map(bytes, sequences))
    assert model.log10_probabilities(pa.array(encoded)) == pytest.approx(
        scores, rel=1e-5
    )
    updated_model = gradient_step(
        model, frame(spark, "words binary", zip(encoded)).repartition(3), 3
    )
    assert (
        np.abs(updated_model.weights - model.weights - weight_update).max()
        < 0.005
        < weight_update.max() / 20
    )


def test_learns_bigrams_of_rare_words_with_a_common_prefix(spark):
    frequent_text = join_words(generate_words("frequent", 1100))
    pairs = [[f"zzleft{i}", f"zzright{i}"] for i in range(40)]
    rows = [(5 * i + 1, frequent_text) for i in range(40)]
    rows += [(5 * i + 2, join_words(*Random(i).sample(pairs, 40))) for i in range(30)]
    mismatched_pairs = [[left, pairs[i - 1][1]] for i, (left, _) in enumerate(pairs)]
    rows += [(0, join_words(*pairs)), (5, join_words(*mismatched_pairs))]
    scores = dict(
        to_sorted_rows(
            score_documents(documents(spark, rows), is_every_fifth_doc()),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > scores[5] + 20


def test_skip_grams_learn_non_adjacent_dependencies_and_total_probability_is_below_one(
    spark,
):
    rng = Random(0)
    fillers = generate_words("fillers", 500)

    def generate_sentences(pairs):
        return join_words(
            *[[a, rng.choice(fillers), b] for a, b in rng.choices(pairs, k=30)]
        )

    rows = [(5 * i + 1, generate_sentences(["ax", "by"])) for i in range(100)]
    rows += [(5 * i + 2, rng.choice(["", "a", "b"])) for i in range(200)]
    rows += [
        (0, generate_sentences(["ax", "by"])),
        (5, generate_sentences(["ay", "bx"])),
    ]
    rows += [
        (10, " ".join(words)) for n in range(4) for words in product("abxy?", repeat=n)
    ]
    scores = to_sorted_rows(
        score_documents(documents(spark, rows), is_every_fifth_doc()), "doc_id", "score"
    )
    assert dict(scores)[0] > dict(scores)[5] + 15
    assert 0.3 < sum(10**score for doc_id, score in scores if doc_id == 10) < 1


def test_both_scores_are_zero_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, [(0, "a b"), (5, None)]), is_every_fifth_doc(), n_steps=1
    )
    assert to_sorted_rows(scored_df) == [
        (0, True, 3, 0, 0, 0.0, 0.0),
        (5, True, 1, 0, 0, 0.0, 0.0),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_sample_documents(spark, medium):
    scored_rows = language_model_scores(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.5 * sum(row.n_tokens for row in held_out)
