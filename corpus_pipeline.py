"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.llm.contamination import drop_contaminated
from oddslens.llm.mixing import MAX_RATE, MAX_STEPS, resample
from oddslens.llm.near_duplicates import drop_near_duplicates
from oddslens.llm.quality import drop_low_quality
from oddslens.llm.queries import (
    LANGUAGE_WEIGHTS,
    build_domain_mixture,
    build_quality_model,
)
from oddslens.llm.repeats import remove_repeats
from oddslens.llm.tables import read_table
from oddslens.session import SHUFFLE_CLEANUP_SETTINGS, unless_chosen
from oddslens.sources.storage import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as an empty string. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, build_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row for the first document in each near-duplicate cluster.

    Documents whose text is null or has no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words that appear in an earlier document, and recompute `n_chars`.

    Documents left empty are dropped. Null text is kept, with a null `n_chars`. Rows with the same
    id are unordered relative to each other, so duplicate rows do not trigger removal among themselves.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with benchmark passages reaches 5%.

    Documents with null text are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
    source_weights: Mapping[str, float] | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Resample documents to the target language and source weights, preserving the total size.

    A language with no weight keeps its current share. A document may be sampled multiple times, up
    to `max_rate` on average; the added `copy` column distinguishes the copies. Duplicate rows are
    sampled identically, and null text is treated as having an undetermined language.
    """
    fit_options = {
        "source_weights": source_weights,
        "max_rate": max_rate,
        "max_steps": max_steps,
    }
    return resample(
        docs, build_domain_mixture(spark, docs, sf_dir, weights=weights, **fit_options)
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeats),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
]


def run(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None, **mixing
) -> DataFrame:
    """Run all stages on `documents`, writing each output to Parquet for the next stage to read.

    Each stage writes to a new directory under `output_dir`, or under a scratch directory by default.
    `weights`, `source_weights`, `max_rate` and `max_steps` are forwarded to `mix_domains`.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = mixing if stage is mix_domains else {}
        with unless_chosen(spark, SHUFFLE_CLEANUP_SETTINGS):
            stage(spark, docs, sf_dir, **options).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
