"""Test that soft domain posteriors are accurate and fitted sampling rates meet the token targets."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddslens.llm.domains import MAX_DOMAINS, DomainClassifier
from oddslens.llm.mixing import fit_mixture, resample, with_sampling_rates
from oddslens.llm.queries import LANGUAGE_WEIGHTS, build_domain_mixture, mixture_rates
from oddslens.llm.tables import read_table
from oddslens.operators import joins
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    documents,
    in_order,
    edge_case_rows,
    generate_words,
    join_words,
    with_clashing_columns,
)

VOCABULARIES = {name: generate_words(name, 60) for name in ("code", "law", "news")}


def generate_domain_text(seed, **n_words):
    rng = Random(seed)
    return join_words(
        *[rng.choices(VOCABULARIES[name], k=n) for name, n in n_words.items()]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (name, generate_domain_text(i, **{name: 80}))
        for name in VOCABULARIES
        for i in range(9)
    ]
    labelled_df = frame(
        spark, "domain string, text string", [*rows, (None, "x"), ("law", None)]
    )
    return DomainClassifier.fit(with_clashing_columns(labelled_df))


@pytest.fixture(scope="module")
def docs(spark):
    domain_mixes = [{"news": 128}] * 5 + [
        {"news": 32, "law": 96},
        {"law": 32, "code": 96},
        {"code": 64},
    ]
    return documents(
        spark,
        [(i, generate_domain_text(i, **domain_mixes[i % 8])) for i in range(4000)],
    )


def tokens_per_domain(rates_df, rate_col):
    rows = rates_df.select(F.col(rate_col) * F.col("n_tokens"), "posteriors").collect()
    return sum(tokens * np.array(posteriors) for tokens, posteriors in rows)


def test_posteriors_of_mixed_text_match_domain_proportions(classifier):
    n_tokens, posteriors = classifier.memberships(
        pa.array([generate_domain_text(1, code=32, news=96), ""])
    )
    assert classifier.domains == ["code", "law", "news"]
    assert n_tokens.tolist() == [128, 0]
    np.testing.assert_allclose(posteriors, [[0.25, 0, 0.75], [1 / 3] * 3], atol=1e-6)


def test_expected_and_sampled_tokens_match_targets(docs, classifier):
    weights = {"code": 3, "law": 3, "news": 4, "unknown": 5}
    rates_df = with_sampling_rates(
        docs, fit_mixture(docs, classifier, weights, total_tokens=300_000)
    )
    targets = [90_000, 90_000, 120_000]
    assert tokens_per_domain(rates_df, "rate") == pytest.approx(targets, rel=0.002)
    assert tokens_per_domain(rates_df, "n_copies") == pytest.approx(targets, rel=0.05)


def test_infeasible_targets_yield_optimal_rates_within_bounds(docs, classifier, caplog):
    mixture = fit_mixture(
        docs, classifier, {"law": 1, "code": 0, "news": 0}, max_rate=2
    )
    assert "out of reach" in caplog.text
    rates_df = with_sampling_rates(docs, mixture)
    available_tokens = tokens_per_domain(rates_df.withColumn("rate", F.lit(1)), "rate")
    shortfall = (
        mixture.target_tokens - tokens_per_domain(rates_df, "rate")
    ) / available_tokens
    # At the optimum, the sign of the gradient determines which bound each rate is clipped to.
    for posteriors, rate in rates_df.select("posteriors", "rate").collect():
        assert rate == (2 if np.dot(posteriors, shortfall) > 0 else 0)


def test_unweighted_domain_keeps_its_token_share(docs, classifier):
    rates_df = with_sampling_rates(
        docs, fit_mixture(docs, classifier, {"code": 1, "news": 1, "absent": 5})
    )
    code, law, news = tokens_per_domain(rates_df.withColumn("rate", F.lit(1)), "rate")
    expected = [(code + news) / 2, law, (code + news) / 2]
    assert tokens_per_domain(rates_df, "rate") == pytest.approx(expected, rel=0.005)


def test_fitted_totals_match_bounded_least_squares_solution(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"code": 1, "law": 6, "news": 3}, max_rate=2.5
    )
    by_doc_type = with_sampling_rates(docs, mixture).groupBy(
        F.greatest(F.col("doc_id") % 8, F.lit(4))
    )
    tokens = by_doc_type.agg(
        *[F.sum(F.col("n_tokens") * F.col("posteriors")[i]) for i in range(3)]
    )
    tokens = np.array(tokens.collect())[:, 1:].T
    scale = np.sqrt(tokens.sum(axis=1))
    matrix = tokens / scale[:, None]
    targets = mixture.target_tokens / scale

    def solve_rates(active_bounds):
        """Return least-squares rates for the four document types, with some fixed at a bound."""
        rates = np.nan_to_num(active_bounds)
        is_free = np.isnan(active_bounds)
        rates[is_free] = np.linalg.lstsq(matrix[:, is_free], targets - matrix @ rates)[
            0
        ]
        return rates.clip(0, 2.5)

    candidates = map(solve_rates, product([0.0, 2.5, np.nan], repeat=4))
    best_rates = min(
        candidates, key=lambda rates: np.linalg.norm(matrix @ rates - targets)
    )
    assert mixture.expected_tokens == pytest.approx(tokens @ best_rates, rel=0.005)


def test_fits_high_cardinality_sources_without_broadcast_join(
    spark, classifier, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    source = (
        F.when(F.col("doc_id") < 100_000, F.col("doc_id")).otherwise(0).alias("source")
    )
    docs_df = (
        spark.range(150_000)
        .toDF("doc_id")
        .select("*", source, F.lit("one two").alias("text"))
    )
    mixture = fit_mixture(docs_df, classifier, {}, max_steps=12, other_source_weight=1)
    totals_df = (
        with_sampling_rates(docs_df, mixture)
        .groupBy(F.col("source") > 0)
        .agg(F.sum("rate"))
    )
    assert mixture.n_sources == 100_000
    assert dict(totals_df.collect()) == pytest.approx(
        {False: 0, True: 150_000}, abs=200
    )


def test_resample_emits_n_copies_of_each_row_including_edge_cases(spark, classifier):
    edge_case_df = documents(
        spark,
        [*edge_case_rows(), *[(i, generate_domain_text(i, law=50)) for i in range(9)]],
    )
    mixture = fit_mixture(
        edge_case_df, classifier, dict.fromkeys(VOCABULARIES, 1), total_tokens=150_000
    )
    copy_counts = (
        with_sampling_rates(edge_case_df, mixture)
        .select("doc_id", "text", "n_copies")
        .collect()
    )
    resampled_df = resample(edge_case_df, mixture)
    assert resampled_df.columns == edge_case_df.columns
    expected = [
        (doc_id, text, copy, "mine")
        for doc_id, text, n in copy_counts
        for copy in range(n)
    ]
    assert in_order(
        resampled_df.select("doc_id", "text", "copy", "rate").collect()
    ) == in_order(expected)
    assert len(expected) > len(copy_counts)


def test_every_document_is_sampled_once_without_labels(spark):
    edge_case_df = documents(spark, edge_case_rows())
    empty_classifier = DomainClassifier.fit(
        edge_case_df.withColumn("domain", F.lit(None))
    )
    rates_df = with_sampling_rates(
        edge_case_df, fit_mixture(edge_case_df, empty_classifier, {"law": 1})
    )
    assert to_sorted_rows(rates_df, "rate", "n_copies") == [(1.0, 1)] * len(
        edge_case_rows()
    )


def test_rejects_high_cardinality_label_column(docs):
    with pytest.raises(ValueError, match=f"over {MAX_DOMAINS}"):
        DomainClassifier.fit(docs, "doc_id")


def test_sample_languages_are_classified_correctly_and_match_target_weights(
    spark, medium
):
    languages = read_table(spark, medium, "documents").select("doc_id", "lang")
    labels = read_table(spark, medium, "labels")
    rates_df = (
        mixture_rates(spark, medium)
        .join(languages, "doc_id")
        .join(labels, "doc_id", "left")
    )
    rates_df = rates_df.toArrow().to_pandas()
    unlabelled_df = rates_df[rates_df.quality.isna()]
    assert (unlabelled_df.domain == unlabelled_df.lang).mean() > 0.95
    tokens = (rates_df.n_copies * rates_df.n_tokens).groupby(rates_df.lang).sum()
    assert dict(tokens / rates_df.n_tokens.sum()) == pytest.approx(
        LANGUAGE_WEIGHTS, abs=0.02
    )


def test_overrepresented_source_is_downsampled_to_target_share(spark, small):
    source = F.when(F.col("doc_id") % 3 == 0, "large").otherwise(F.col("source"))
    docs = read_table(spark, small, "documents").withColumn("source", source)
    mixture = build_domain_mixture(spark, docs, small)
    rates_df = with_sampling_rates(docs, mixture).toArrow().to_pandas()
    token_shares = rates_df.rate * rates_df.n_tokens / rates_df.n_tokens.sum()
    assert list(token_shares.groupby(rates_df.source).sum()) == pytest.approx(
        [1 / 21] * 21, abs=0.003
    )
    language_shares = zip(
        mixture.classifier.domains,
        token_shares.to_numpy() @ np.stack(rates_df.posteriors),
    )
    assert dict(language_shares) == pytest.approx(LANGUAGE_WEIGHTS, abs=0.003)
    n_sampled = resample(docs, mixture).where(F.col("source") == "large").count()
    assert n_sampled == rates_df.n_copies[rates_df.source == "large"].sum()
