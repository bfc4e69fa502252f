"""PageRank over members, with each edge weighted by the number of groups its endpoints share."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.functions.numbers import or_zero
from oddslens.operators.graphs import symmetrize_edges
from oddslens.operators.joins import with_key_aggregates
from oddslens.session import get_shuffle_partitions
from oddslens.sources.storage import materialize, materialize_as_parquet

MAX_SHARD_ARCS = 100_000

_STEPS_PER_CHECKPOINT = 6
_STATE_COLUMNS = ("strength", "n_shards", "score", "previous")


def pagerank(
    edges: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_shard_arcs: int = MAX_SHARD_ARCS,
) -> DataFrame:
    """Return `(node, score)` for every node with a positive weight. Scores sum to 1.

    `edges` are undirected `(a, b, weight)` rows. `cliques` are distinct `(group, member)` rows,
    where each group represents an edge of weight 1 between every pair of its members. Their
    scores propagate through a per-group sum, so the pairs are never materialized.

    A random walk on an undirected graph has real eigenvalues, which allows Chebyshev acceleration
    (Golub and Varga, 1961). It needs under a third of the iterations of plain power iteration,
    and the iteration count is derived from the tolerance, so no convergence check is needed.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    arcs = symmetrize_edges(edges.select("a", "b", "weight"))
    out_weights = arcs.select(F.col("a").alias("member"), "weight")
    if cliques is not None:
        weighted_cliques = with_key_aggregates(
            cliques, ["group"], (F.count("*") - 1).alias("weight")
        )
        cliques = weighted_cliques.filter(F.col("weight") > 0)
        out_weights = out_weights.unionByName(cliques.select("member", "weight"))
    # Every iteration shuffles the nodes, so replace their long ids with numeric surrogate keys.
    members = materialize(
        out_weights.groupBy("member")
        .agg(
            F.sum("weight").alias("strength"),
            F.count("*").alias("n_arcs"),
            F.ceil(F.count("*") / max_shard_arcs).cast("int").alias("n_shards"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_members, n_arcs, n_hubs = members.agg(
        F.count("*"), or_zero(F.sum("n_arcs")), F.count_if(F.col("n_shards") > 1)
    ).first()
    if cliques is not None:
        cliques = materialize(cliques.join(members, "member").select("group", "node"))
    # Without hubs, the shuffle that aggregates inflows also partitions the nodes for the next join.
    join_keys = ["node", "shard"] if n_hubs else ["node"]
    routes = materialize(_build_routes(arcs, members))
    n_partitions = get_shuffle_partitions(edges.sparkSession)
    if n_arcs > n_partitions * max_shard_arcs:
        # Partition and sort once for all iterations. Smaller graphs do better with AQE.
        routes = (
            routes.repartition(n_partitions, *join_keys)
            .sortWithinPartitions(join_keys)
            .persist()
        )
    try:
        # Scores are scaled by the node count, so that every node starts at 1.
        state = members.withColumns({"score": F.lit(1.0), "previous": F.lit(1.0)})
        for iteration, chebyshev_weight in enumerate(
            _chebyshev_weights(damping, tolerance), start=1
        ):
            state = _update_scores(
                _compute_inflows(state, routes, join_keys, cliques),
                damping,
                chebyshev_weight,
            )
            if cliques is not None:
                state = materialize_as_parquet(state)
            elif iteration % _STEPS_PER_CHECKPOINT == 0:
                state = materialize(state)
        output_columns = [
            F.col("member").alias("node"),
            (F.col("score") / n_members).alias("score"),
        ]
        return materialize(state.join(members, "node").select(output_columns))
    finally:
        routes.unpersist()


def _chebyshev_weights(damping: float, tolerance: float) -> list[float]:
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    weights = [1.0, 2 / (2 - damping**2)]
    while 2 * convergence_rate ** len(weights) > tolerance:
        weights.append(1 / (1 - damping**2 * weights[-1] / 4))
    return weights


def _build_routes(arcs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the arcs keyed by numeric node id, with each hub's arcs split into shards.

    Each node also gets a zero-weight self-loop that carries its state forward. An iteration then
    reads the previous state only once, so several iterations can be chained into one job.
    """
    shard = F.pmod(F.hash("b"), F.col("n_shards")).alias("shard")
    sharded_arcs = (
        arcs.toDF("member", "target", "weight")
        .join(members, "member")
        .join(members.select("member", "node").toDF("target", "b"), "target")
        .select("node", shard, "b", "weight")
    )
    self_loops = members.select("node", F.lit(0), "node", F.lit(0))
    return sharded_arcs.union(self_loops)


def _compute_inflows(
    state: DataFrame, routes: DataFrame, join_keys: list[str], cliques: DataFrame | None
) -> DataFrame:
    """Return each node's state with the `inflow` it receives in one random walk step."""
    senders = state
    if "shard" in join_keys:
        senders = state.selectExpr("*", "explode(sequence(0, n_shards - 1)) AS shard")
    joined = senders.hint("merge").join(routes, join_keys)
    messages = joined.selectExpr(
        "b AS node",
        "score / strength * weight AS inflow",
        *[f"if(node = b, {name}, NULL) AS {name}" for name in _STATE_COLUMNS],
    )
    if cliques is not None:
        contributions = cliques.join(state, "node").withColumn(
            "share", F.expr("score / strength")
        )
        with_group_totals = with_key_aggregates(
            contributions, ["group"], F.sum("share").alias("pool")
        )
        clique_messages = with_group_totals.selectExpr("node", "pool - share AS inflow")
        messages = messages.unionByName(clique_messages, allowMissingColumns=True)
    aggregated = messages.groupBy("node").agg(
        F.sum("inflow"), *map(F.max, _STATE_COLUMNS)
    )
    return aggregated.toDF("node", "inflow", *_STATE_COLUMNS)


def _update_scores(
    inflows: DataFrame, damping: float, chebyshev_weight: float
) -> DataFrame:
    """Return the next state: a power iteration step, extrapolated from the previous scores."""
    previous = F.col("previous")
    damped_score = 1 - damping + damping * F.col("inflow")
    updates = {
        "score": previous + chebyshev_weight * (damped_score - previous),
        "previous": F.col("score"),
    }
    return inflows.withColumns(updates).drop("inflow")
