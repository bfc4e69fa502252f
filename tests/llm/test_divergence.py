"""Test word argsort against Python's sort, and the source audit against a dense term-source table."""

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddslens.llm import divergence
from oddslens.llm.divergence import SourceAudit, _term_weight
from oddslens.llm.pointer_sort import argsort_words
from oddslens.llm.term_counts import TERMS
from oddslens.llm.words import TokenizedTexts
from oddslens.operators import joins
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    edge_case_rows,
    generate_words,
    join_words,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "lang string, source string, text string"
# Fragments that combine into words of varying length with long common prefixes.
TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "é", " ", "7", "a" * 7, "a" * 8, "a" * 63, "🙂" * 16]
)


def extract_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=60).map("".join), min_size=1, max_size=4)
)
def test_argsort_is_stable_and_bytewise_within_each_slice(texts):
    words = TokenizedTexts(pa.array(texts), TERMS)
    order, is_run_start = argsort_words(words, words.offsets)
    keys = [
        (i, term.encode())
        for i, text in enumerate(texts)
        for term in extract_terms(text)
    ]
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert [keys[word_index] for word_index in order[is_run_start]] == sorted(set(keys))


def test_argsort_distinguishes_long_words_differing_only_in_last_character():
    long_prefix = "漢" * 1_000_000
    words = TokenizedTexts(
        pa.array([f"{long_prefix}b {long_prefix}a {long_prefix}b"]), TERMS
    )
    order, is_run_start = argsort_words(words, words.offsets)
    assert (order.tolist(), is_run_start.tolist()) == ([1, 0, 2], [True, True, False])


def brute_force_audit(rows, max_rank):
    counts_by_source = defaultdict(Counter)
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in rows:
        counts_by_source[lang or "", source or ""].update(extract_terms(text))
        doc_frequencies[lang or ""].update(set(extract_terms(text)))

    def compute_weights(lang, counts):
        vocabulary = [term for term, n in doc_frequencies[lang].items() if n >= 3]
        total = sum(counts[term] for term in vocabulary) + len(vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    def rank_by_score(group, scores):
        sorted_scores = sorted(
            scores.items(), key=lambda pair: (-pair[1], pair[0].encode())
        )
        return [(*group, *pair, rank) for rank, pair in enumerate(sorted_scores, 1)]

    pairs, terms = [], []
    for (lang, source), counts in counts_by_source.items():
        lang_counts = {
            name: other_counts
            for (other_lang, name), other_counts in counts_by_source.items()
            if other_lang == lang
        }
        p, baseline = compute_weights(lang, counts), compute_weights(
            lang, sum(lang_counts.values(), Counter())
        )
        other_weights = {
            name: compute_weights(lang, other_counts)
            for name, other_counts in lang_counts.items()
            if name != source
        }
        divergences = {
            name: sum((p[t] - q[t]) ** 2 // q[t] for t in p)
            for name, q in other_weights.items()
        }
        term_scores = {
            t: (p[t] - q) ** 2 // q
            for t, q in baseline.items()
            if counts[t] and p[t] > q
        }
        pairs += rank_by_score((lang, source), divergences)
        terms += rank_by_score((lang, source), term_scores)[:max_rank]
    return sorted(pairs), sorted(terms)


def test_audit_matches_brute_force_with_skewed_source_and_edge_cases(spark):
    rng = Random(0)
    vocabulary = [
        *generate_words("terms", 300),
        "The",
        "the",
        "Été",
        "été",
        "x1y",
        "～",
        "🙂",
    ]
    sources = ["hot"] * 5 + ["a", "b", "é", "", None]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(sources), join_words(words))
        for words in (rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(300))
    ]
    rows += [("en", "odd", text) for _, text in edge_case_rows()]
    rows += [
        ("en", "no terms", None),
        ("few", "a", "one two"),
        ("few", "b", "two two two"),
    ]
    rows += [("alone", "a", "same row")] * 3
    docs = with_clashing_columns(frame(spark, DOCUMENT_SCHEMA, rows)).repartition(3)
    audit = SourceAudit.of(docs, shard_bytes=8_000)
    pairs, terms = brute_force_audit(rows, max_rank=25)
    assert to_sorted_rows(audit.divergences()) == pairs
    assert to_sorted_rows(audit.telling_terms(max_rank=25)) == terms
    assert ("few", "a", "b", 0, 1) in pairs


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_term_shared_by_all_sources_is_split_across_tiles(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(divergence, "_SOURCES_PER_BLOCK", 8)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = Random(0)
    vocabulary = generate_words("terms", 60)
    zipf_weights = [1 / rank for rank in range(1, 61)]
    rows = [
        (
            "en",
            f"host {i}",
            join_words(["the"], rng.choices(vocabulary, zipf_weights, k=12)),
        )
        for i in range(100)
    ]
    audit = SourceAudit.of(frame(spark, DOCUMENT_SCHEMA, rows))
    assert to_sorted_rows(audit.divergences()) == brute_force_audit(rows, max_rank=1)[0]
    term_stats_df = audit.counts.filter("term = 'the' AND is_first")
    assert to_sorted_rows(term_stats_df, "n_documents", "n_sources") == [(100, 100)]
    tile_sizes_df = audit._in_tiles().groupBy("number", "low", "high").count()
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 33


def test_sources_without_terms_have_zero_divergence(spark):
    audit = SourceAudit.of(
        frame(spark, DOCUMENT_SCHEMA, [(None, "a", None), (None, "b", "1 2")])
    )
    assert to_sorted_rows(audit.divergences()) == [
        ("", "a", "b", 0, 1),
        ("", "b", "a", 0, 1),
    ]


def test_weights_are_exact_for_trillions_of_occurrences(spark):
    row = (10**12 + 7, 3 * 10**13, 10**9 + 1)
    totals_df = frame(spark, "count bigint, n_tokens bigint, n_kept bigint", [row])
    expected = 1 + 10**9 * (row[0] + 1) // (row[1] + row[2])
    assert (
        totals_df.select(_term_weight(F.col("count"), "n_tokens")).first()[0]
        == expected
    )
