"""Corpus jobs. Each applies one operator to a full table in a directory and returns a report."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.llm.byte_network import ByteNetwork
from oddslens.llm.clustering import (
    cluster_vectors,
    quantize_embeddings,
    initialize_centroids,
)
from oddslens.llm.columns import in_fold, null_to_empty
from oddslens.llm.contamination import compute_benchmark_overlap
from oddslens.llm.divergence import SourceAudit
from oddslens.llm.domains import DomainClassifier
from oddslens.llm.html_text import with_main_text
from oddslens.llm.lm_scoring import score_documents
from oddslens.llm.mixing import (
    MAX_RATE,
    MAX_STEPS,
    Mixture,
    fit_mixture,
    with_sampling_rates,
)
from oddslens.llm.near_duplicates import find_duplicate_groups
from oddslens.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from oddslens.llm.repeats import with_repeats
from oddslens.llm.tables import read_table
from oddslens.llm.token_counts import with_token_counts
from oddslens.llm.toxicity import MIN_TOXIC_SCORE, fit_from_documents, with_toxicity

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    groups = find_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_counts(
    spark: SparkSession,
    sf_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    context_tokens: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)
    return with_token_counts(read_table(spark, sf_dir, "documents"), path).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality. A quarter are `held_out` to evaluate accuracy."""
    docs = read_table(spark, sf_dir, "documents")
    score = quality_score(build_quality_model(spark, docs, sf_dir))
    scored = docs.select(
        "doc_id", _quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining text."""
    deduplicated = with_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def mixture_rates(
    spark: SparkSession,
    sf_dir: str,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
    source_weights: Mapping[str, float] | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Compute per-document sampling rates that meet the target domain and source weights.

    A domain with no target weight keeps its current share. Rates are capped at `max_rate`.
    """
    docs = read_table(spark, sf_dir, "documents")
    fit_kwargs = {
        "source_weights": source_weights,
        "max_rate": max_rate,
        "max_steps": max_steps,
    }
    mixture = build_domain_mixture(spark, docs, sf_dir, domain, weights, **fit_kwargs)
    domain_names = F.lit(mixture.classifier.domains).cast("array<string>")
    top_domain = F.get(
        domain_names, F.array_position("posteriors", F.array_max("posteriors")) - 1
    )
    return with_sampling_rates(docs, mixture).select(
        "doc_id",
        "source",
        top_domain.alias("domain"),
        F.array_max("posteriors").alias("membership"),
        "n_tokens",
        "rate",
        "n_copies",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, and identify the matching items."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven folds."""
    return score_documents(
        read_table(spark, sf_dir, "documents"), held_out=in_fold(7, 2)
    )


def embedding_clusters(
    spark: SparkSession,
    sf_dir: str,
    n_clusters: int = 16,
    n_rounds: int = 3,
    n_dimensions: int = 64,
    scale: int = 64,
) -> DataFrame:
    """Cluster embeddings, floored to multiples of `1 / scale`, and report per-cluster inertia."""
    vectors = quantize_embeddings(
        read_table(spark, sf_dir, "embeddings"), n_dimensions, scale
    )
    clustering = cluster_vectors(
        vectors, initialize_centroids(vectors, n_clusters), n_rounds
    )
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # Small enough to broadcast: one narrow row per cluster.
    clusters = (
        clustering.clusters().withColumn("centroid_sha256", digest).drop("centroid")
    )
    return clustering.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic spans. A fifth are `held_out`."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_from_documents(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_TOXIC_SCORE).cast("int")
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def source_divergence(
    spark: SparkSession, sf_dir: str, min_documents: int = 3, max_rank: int = 200
) -> DataFrame:
    """Rank the most divergent sources and most distinctive terms for each language and source."""
    audit = SourceAudit.of(read_table(spark, sf_dir, "documents"), min_documents)

    def format_part(name: str, df: DataFrame, item_col: str) -> DataFrame:
        part_cols = [F.lit(name).alias("part"), F.col(item_col).alias("item")]
        return df.select("lang", "source", *part_cols, "value", "rank")

    pairs = format_part("pair", audit.divergences(), "other")
    return pairs.union(format_part("term", audit.telling_terms(max_rank), "term"))


def build_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ByteNetwork:
    """Train a quality classifier on `docs` with the labels in `sf_dir`, excluding the holdout."""
    return fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~_quality_holdout())
    )


def build_domain_mixture(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
    max_labelled: int = 200_000,
    source_weights: Mapping[str, float] | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = MAX_STEPS,
) -> Mixture:
    """Fit a domain mixture for `docs`, trusting the `domain` column only on labelled rows.

    The classifier is trained on at most `max_labelled` of those rows, sampled by a hash of their
    id. The limit allows the ids to be broadcast, so no text is shuffled. Rates are fitted on all
    rows. Sources are weighted equally by default; an empty `source_weights` sets no source targets.
    """
    labelled_ids = read_table(spark, sf_dir, "labels").select("doc_id").distinct()
    sampled_ids = labelled_ids.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    labelled = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    classifier = DomainClassifier.fit(labelled, domain)
    return fit_mixture(
        docs,
        classifier,
        weights,
        max_rate=max_rate,
        max_steps=max_steps,
        source_weights=source_weights,
        other_source_weight=1.0 if source_weights is None else None,
    )


def _quality_holdout() -> Column:
    return in_fold(4, 2)
