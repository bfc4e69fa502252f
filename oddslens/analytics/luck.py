"""Sign-flip permutation test of whether a wallet's realized PnL exceeds chance.

Under the null hypothesis of no skill, each per-market PnL is equally likely to have either sign.
The p-value is the probability that random signs give a total at least as large as the observed PnL,
which happens when the flipped values sum to zero or less. These subset sums are additive, so very
large wallets are split into chunks that are sampled in separate tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddslens.functions.numbers import from_millionths, to_millionths
from oddslens.operators.joins import broadcast_if_small, with_key_aggregates
from oddslens.sources.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULTS_PER_PART = 20_000


def run_sign_flip_test(positions: DataFrame, n_draws: int) -> DataFrame:
    """Compute `n_markets`, `realized_pnl` and `p_value` per wallet from settled positions.

    The test is exact if there are at most `n_draws` sign assignments. Otherwise it takes `n_draws`
    Monte Carlo samples, seeded by wallet, with a standard error of about sqrt(p * (1 - p) / n_draws).
    """

    def compute_p_values(chunks: pa.Array, seeds: pa.Array) -> pa.Array:
        p_values = (
            _monte_carlo_p_value(c.values.to_numpy(), s.as_py(), n_draws)
            for c, s in zip(chunks, seeds)
        )
        return pa.array(p_values, pa.float64())

    def sample_partial_sums(chunks: pa.Array, seeds: pa.Array) -> pa.Array:
        sums = (
            _sample_subset_sums(c.values.to_numpy(), s.as_py(), n_draws)
            for c, s in zip(chunks, seeds)
        )
        return pa.array(map(np.ndarray.tobytes, sums), pa.binary())

    def merge_partial_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            np.frombuffer(chunk_sums.as_buffer())
            for batch in batches
            for chunk_sums in batch["sums"]
        )
        yield pa.record_batch(
            {"proxy_wallet": [key[0].as_py()], "p_value": [_estimate_p_value(sums)]}
        )

    pnl_millionths = F.rint(F.sum(to_millionths("realized_pnl"))).alias("result")
    market_pnl = materialize(
        positions.groupBy("proxy_wallet", "condition_id").agg(pnl_millionths)
    )
    n_chunks = F.ceil(F.count("*") / _RESULTS_PER_PART).alias("n_parts")
    chunks = (
        with_key_aggregates(market_pnl, ["proxy_wallet"], n_chunks)
        .withColumn(
            "seed",
            F.xxhash64("proxy_wallet", F.pmod(F.hash("condition_id"), "n_parts")),
        )
        .groupBy("proxy_wallet", "n_parts", "seed")
        .agg(F.sort_array(F.collect_list("result")).alias("results"))
    )
    single_chunk_tests = chunks.filter("n_parts = 1").select(
        "proxy_wallet",
        F.arrow_udf(compute_p_values, "double")("results", "seed").alias("p_value"),
    )
    multi_chunk_tests = (
        chunks.filter("n_parts > 1")
        .select(
            "proxy_wallet",
            F.arrow_udf(sample_partial_sums, "binary")("results", "seed").alias("sums"),
        )
        .groupBy("proxy_wallet")
        .applyInArrow(merge_partial_sums, single_chunk_tests.schema)
    )
    wallet_totals = market_pnl.groupBy("proxy_wallet").agg(
        F.count("*").alias("n_markets"),
        from_millionths(F.sum("result")).alias("realized_pnl"),
    )
    return wallet_totals.join(
        single_chunk_tests.union(multi_chunk_tests), "proxy_wallet"
    )


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add `q_value`, the p-value adjusted for false discovery rate (Benjamini and Hochberg, 1995).

    The unpartitioned windows only cover the distinct p-values from `run_sign_flip_test`, whose count
    is bounded by the number of draws.
    """
    tests = materialize(tests)
    ascending_window = Window.orderBy("p_value")
    n_tests = F.sum("count").over(Window.partitionBy())
    q_values = (
        tests.groupBy("p_value")
        .count()
        .withColumn(
            "rate", n_tests * F.col("p_value") / F.sum("count").over(ascending_window)
        )
        .select(
            "p_value",
            F.min("rate").over(Window.orderBy(F.desc("p_value"))).alias("q_value"),
        )
    )
    return tests.join(broadcast_if_small(q_values), "p_value").select(
        *tests.columns, "q_value"
    )


def _monte_carlo_p_value(values: np.ndarray, seed: int, n_draws: int) -> float:
    values = values[values != 0]
    if len(values) < n_draws.bit_length():
        return float(np.mean(_enumerate_subset_sums(values) <= 0))
    return _estimate_p_value(_sample_subset_sums(values, seed, n_draws))


def _estimate_p_value(sampled_sums: np.ndarray) -> float:
    """Estimate the p-value, counting the observed signs as one extra draw so it is never zero."""
    return (np.count_nonzero(sampled_sums <= 0) + 1) / (len(sampled_sums) + 1)


def _enumerate_subset_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(1)
    for value in values:
        sums = np.concatenate([sums, sums + value])
    return sums


def _sample_subset_sums(values: np.ndarray, seed: int, n_draws: int) -> np.ndarray:
    """Sample random subset sums. Each random byte selects a subset from a block of eight values."""
    rng = np.random.default_rng(seed % 2**64)
    sums = np.zeros(n_draws)
    for block in np.pad(values, (0, -len(values) % 8)).reshape(-1, 8):
        sums += _enumerate_subset_sums(block).take(
            np.frombuffer(rng.bytes(n_draws), np.uint8)
        )
    return sums
