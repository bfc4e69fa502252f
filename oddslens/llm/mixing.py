"""Resample a corpus to target mixture weights when documents have soft domain assignments.

A document with `n` tokens and posteriors `p`, sampled at rate `r`, adds `r * n * p` expected tokens
to the domains. Projected gradient descent finds rates between 0 and a maximum that minimise

    sum over domains of (expected tokens - target tokens)^2 / tokens available.

Source targets can be added to the same objective: a document's source is an extra membership of 1.

Steps are normalized per token, so a document's update depends only on its memberships, and dividing
by their sum prevents overshooting. The fit is therefore one value per step for each domain and
source: any task can replay it, and no table of rates is rewritten. The few domain steps are sent in
task closures. Sources, which may be millions of hosts, stay in a DataFrame and are joined.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.llm.arrays import flat, matrix_to_list_array
from oddslens.llm.batches import iter_balanced_batches, records
from oddslens.llm.columns import unique_column_name, with_struct_fields
from oddslens.llm.domains import DomainClassifier
from oddslens.operators.joins import broadcast_within_limit
from oddslens.session import estimate_num_partitions
from oddslens.sources.storage import materialize_as_parquet

logger = logging.getLogger(__name__)

MAX_RATE = 4.0
MAX_STEPS = 60

# The fit has converged when a step's total absolute change is within this fraction of the budget.
_TOLERANCE = 3e-4
_DOCS_PER_TASK = 50_000
# For broadcast size estimates: this many steps of a source take as much space as one narrow row.
_STEPS_PER_ROW = 8


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain.

    `steps` has one row per step and one column per domain. If sources have targets, `sources` holds
    the `steps` of each `source` and its `available`, `target` and `expected` token counts.
    """

    classifier: DomainClassifier
    max_rate: float
    steps: np.ndarray
    sources: DataFrame | None = None
    n_sources: int = 0
    target_tokens: np.ndarray | None = None
    expected_tokens: np.ndarray | None = None


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = MAX_STEPS,
    source_weights: Mapping[str, float] | None = None,
    other_source_weight: float | None = None,
) -> Mixture:
    """Fit sampling rates that allocate `total_tokens` across domains according to `weights`.

    Tokens are words, and the budget defaults to the corpus size. A domain without a weight keeps
    its current share; set its weight to 0 to drop it. The rest is split by weight among the other
    domains, ignoring any that are absent from the corpus. Targets that are infeasible under
    `max_rate` or `max_steps` are approximated as closely as possible, with a warning.

    If `source_weights` or `other_source_weight` (the default for unlisted sources) is given, the
    same budget is also allocated across the `source` column by the same rules. Rows with a null
    source keep their share. Duplicate rows are each counted. If there are no tokens, every rate is 1.
    """
    source_weights = source_weights or {}
    if min([*weights.values(), *source_weights.values(), other_source_weight or 0]) < 0:
        raise ValueError("a weight cannot be negative")
    by_source = bool(source_weights) or other_source_weight is not None
    mixture = Mixture(classifier, max_rate, np.empty((0, len(classifier.domains))))
    source = (
        (F.col("source") if by_source else F.lit(None)).cast("string").alias("source")
    )
    memberships = _with_rate_columns(docs.select("text", source), mixture)
    memberships = materialize_as_parquet(
        memberships.select("n_tokens", "posteriors", "source")
    )
    memberships = memberships.coalesce(
        estimate_num_partitions(docs.sparkSession, memberships.count(), _DOCS_PER_TASK)
    )

    totals = materialize_as_parquet(_expected_tokens(memberships, mixture))
    n_tokens, n_sources, *available = (
        totals.agg(*_token_aggregates(mixture, F.lit(1))).fillna(0).first()
    )
    expected = available = np.array(available, float)
    n_dimensions = bool(classifier.domains) + by_source
    if not (n_tokens and n_dimensions):
        return replace(mixture, target_tokens=available, expected_tokens=available)
    budget = n_tokens if total_tokens is None else total_tokens
    targets = (
        _compute_domain_targets(classifier.domains, available, weights)
        * budget
        / n_tokens
    )
    if by_source:
        sources = _with_source_targets(
            totals, source_weights, other_source_weight, budget / n_tokens
        )
        mixture = replace(
            mixture, sources=materialize_as_parquet(sources), n_sources=n_sources
        )

    for _ in range(max_steps):
        step = (targets - expected) / np.maximum(available, 1) / n_dimensions
        prev_expected = expected
        mixture, expected, source_delta = _run_descent_step(
            mixture, memberships, step, n_dimensions
        )
        if np.abs(expected - prev_expected).sum() + source_delta <= _TOLERANCE * budget:
            break
    total_error = np.abs(expected - targets).sum()
    if by_source:
        total_error += mixture.sources.agg(
            F.sum(F.abs(F.col("target") - F.col("expected")))
        ).first()[0]
    if total_error > 0.02 * budget:
        logger.warning(
            "the target weights are out of reach, by %d tokens in all", total_error
        )
    return replace(mixture, target_tokens=targets, expected_tokens=expected)


def with_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add the `n_tokens`, `posteriors` (in domain order), `rate` and `n_copies` columns.

    `n_copies` is the rate after unbiased stochastic rounding. The rounding uses a hash of the seed,
    ID and text, so reruns and duplicate rows get the same result. Null or wordless texts fall back
    to the classifier's priors, and rows from an unknown source are rated on their text alone.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 32) / (
        1 << 32
    )
    return _with_rate_columns(docs, mixture).withColumn(
        "n_copies", F.floor(F.col("rate") + uniform).cast("int")
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the resampled corpus: one row per sampled copy, with a zero-based `copy` index."""
    required_cols = ["doc_id", "text"] + ["source"] * (mixture.sources is not None)
    packed_docs = docs.select(*required_cols, F.struct("*").alias("row"))
    copies = F.posexplode(F.array_repeat(F.lit(True), "n_copies")).alias(
        "copy", "drawn"
    )
    sampled = with_sampling_rates(packed_docs, mixture, seed).select("row", copies)
    return sampled.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _compute_domain_targets(
    domains: list[str], available: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    """Reallocate the available tokens among the domains that have a weight."""
    is_listed = np.array([domain in weights for domain in domains], bool) & (
        available >= 1
    )
    listed_weights = (
        np.array([weights.get(domain, 0) for domain in domains], float) * is_listed
    )
    allocated = (
        available[is_listed].sum() * listed_weights / (listed_weights.sum() or 1)
    )
    targets = np.where(is_listed, allocated, available)
    return targets * available.sum() / (targets.sum() or 1)


def _with_source_targets(
    totals: DataFrame,
    weights: Mapping[str, float],
    default_weight: float | None,
    scale: float,
) -> DataFrame:
    """Build the initial sources table, allocating targets as in `_compute_domain_targets`."""
    source_weights = [(name, float(weight)) for name, weight in weights.items()]
    source_weights = totals.sparkSession.createDataFrame(
        source_weights, "source string, weight double"
    )
    available = F.col("expected")
    weight = F.col("weight")
    is_eligible = F.isnotnull("source") & (available > 0)
    weighted = totals.join(source_weights, "source", "left").withColumn(
        "weight", F.when(is_eligible, F.coalesce(weight, F.lit(default_weight)))
    )
    sums = (
        F.sum(available),
        F.sum(F.when(F.isnotnull(weight), available)),
        F.sum(weight),
    )
    n_tokens, n_weighted_tokens, total_weight = (
        value or 0.0 for value in weighted.agg(*sums).first()
    )
    if not total_weight:
        scale *= n_tokens / (n_tokens - n_weighted_tokens or 1)
    target = scale * F.coalesce(
        n_weighted_tokens * weight / (total_weight or 1), available
    )
    empty_steps = F.array().cast("array<double>").alias("steps")
    return weighted.select(
        "source",
        empty_steps,
        available.alias("available"),
        target.alias("target"),
        "expected",
    )


def _run_descent_step(
    mixture: Mixture, memberships: DataFrame, step: np.ndarray, n_dimensions: int
) -> tuple[Mixture, np.ndarray, float]:
    """Return the updated mixture, expected tokens per domain, and the L1 change in source tokens."""
    mixture = replace(mixture, steps=np.vstack([mixture.steps, step]))
    if mixture.sources is None:
        _, _, *expected = (
            _expected_tokens(memberships, mixture)
            .agg(*_token_aggregates(mixture, F.lit(0)))
            .first()
        )
        return mixture, np.array(expected), 0.0

    residual = (F.col("target") - F.col("expected")) / F.greatest("available", F.lit(1))
    sources = mixture.sources.withColumn(
        "steps", F.array_append("steps", residual / n_dimensions)
    )
    totals = _expected_tokens(memberships, replace(mixture, sources=sources))
    previous = sources.withColumnsRenamed({"source": "name", "expected": "before"})
    previous = broadcast_within_limit(previous, _estimate_broadcast_rows(mixture))
    updated = materialize_as_parquet(
        totals.join(previous, F.col("source").eqNullSafe(F.col("name")))
    )
    delta = F.abs(F.col("expected") - F.col("before"))
    _, total_delta, *expected = updated.agg(*_token_aggregates(mixture, delta)).first()
    return (
        replace(mixture, sources=updated.select(sources.columns)),
        np.array(expected),
        total_delta,
    )


def _token_aggregates(mixture: Mixture, extra_col: Column) -> list[Column]:
    """Return sums over `_expected_tokens` output: total tokens, `extra_col`, and tokens per domain."""
    domain_cols = [f"domain_{i}" for i in range(len(mixture.classifier.domains))]
    return list(map(F.sum, ["expected", extra_col, *domain_cols]))


def _expected_tokens(memberships: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's `expected` tokens and their `domain_<n>` breakdown in a single pass."""
    steps, max_rate = mixture.steps, mixture.max_rate
    sum_cols = ["expected", *(f"domain_{i}" for i in range(steps.shape[1]))]

    def sum_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = flat(batch["posteriors"]).reshape(len(batch), steps.shape[1])
            rates = _compute_rates(posteriors, batch["steps"], steps, max_rate)
            expected = rates * batch["n_tokens"].to_numpy()
            sources = batch["source"].dictionary_encode(null_encoding="encode")
            sums = [
                np.bincount(sources.indices, expected * share)
                for share in (1, *posteriors.T)
            ]
            yield pa.record_batch([sources.dictionary, *sums], ["source", *sum_cols])

    schema = ", ".join(["source string", *(f"{name} double" for name in sum_cols)])
    partial_sums = _with_source_steps(memberships, mixture, "steps").mapInArrow(
        sum_by_source, schema
    )
    return partial_sums.groupBy("source").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


def _with_rate_columns(docs: DataFrame, mixture: Mixture) -> DataFrame:
    classifier = mixture.classifier
    steps = mixture.steps
    max_rate = mixture.max_rate

    def compute_rate_fields(texts: pa.Array, source_steps: pa.Array) -> pa.Array:
        parts = map(classifier.memberships, iter_balanced_batches(texts))
        n_tokens, posteriors = map(np.concatenate, zip(*parts))
        rates = _compute_rates(posteriors, source_steps, steps, max_rate)
        return records(
            n_tokens=n_tokens, posteriors=matrix_to_list_array(posteriors), rate=rates
        )

    steps_col = unique_column_name(docs, "steps")
    rate_udf = F.arrow_udf(
        compute_rate_fields, "n_tokens bigint, posteriors array<double>, rate double"
    )
    return with_struct_fields(
        _with_source_steps(docs, mixture, steps_col), rate_udf("text", steps_col)
    ).drop(steps_col)


def _with_source_steps(df: DataFrame, mixture: Mixture, steps_col: str) -> DataFrame:
    """Add the descent steps of each row's source, defaulting to zeros when there is no match."""
    zeros = F.array_repeat(F.lit(0.0), len(mixture.steps))
    if mixture.sources is None:
        return df.withColumn(steps_col, zeros)
    join_key = unique_column_name(df, "source_name")
    sources = mixture.sources.select("source", "steps").toDF(join_key, steps_col)
    join_condition = F.col("source").cast("string").eqNullSafe(F.col(join_key))
    joined = df.join(
        broadcast_within_limit(sources, _estimate_broadcast_rows(mixture)),
        join_condition,
        "left",
    )
    return joined.drop(join_key).withColumn(steps_col, F.coalesce(steps_col, zeros))


def _estimate_broadcast_rows(mixture: Mixture) -> int:
    return mixture.n_sources * (1 + len(mixture.steps) // _STEPS_PER_ROW)


def _compute_rates(
    posteriors: np.ndarray, source_steps: pa.Array, steps: np.ndarray, max_rate: float
) -> np.ndarray:
    """Replay the descent for a batch of documents, clipping rates to `[0, max_rate]` at each step."""
    rates = np.ones(len(posteriors))
    for domain_step, source_step in zip(
        steps, flat(source_steps).reshape(len(rates), len(steps)).T
    ):
        rates = np.clip(rates + posteriors @ domain_step + source_step, 0, max_rate)
    return rates
