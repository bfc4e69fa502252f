"""Louvain-style community detection on weighted graphs (Blondel et al., 2008).

The algorithm alternates between moving single nodes and whole groups to the neighbouring group
with the largest modularity gain. Parallel moves can lower modularity, so each sweep is evaluated
and accepted only if it improves it. After a rejected sweep fewer nodes move, down to the single
best move, which is guaranteed to improve modularity.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.operators.graphs import symmetrize_edges, assign_components
from oddslens.operators.joins import with_key_aggregates
from oddslens.sources.storage import materialize_as_parquet


class _Sweep(NamedTuple):
    """A grouping, with every node's best move as `(node, group, degree, target, gain, is_safe)`."""

    moves: DataFrame
    modularity: float
    best_mover: str
    best_gain: float
    total_gain: float
    n_movers: int

    @property
    def labels(self) -> DataFrame:
        return self.moves.select("node", "group", "degree")


def detect_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return `(node, group)` community labels for undirected `(a, b, weight)` edges.

    Every group is connected, and neither moving one node nor merging two groups would raise
    modularity by more than `tolerance`.
    """
    edges = materialize_as_parquet(edges.select("a", "b", "weight"))
    total_weight = edges.agg(F.sum("weight")).first()[0]
    normalized_weight = F.col("weight") / (2 * (total_weight or 1))
    arcs = _with_degrees(
        symmetrize_edges(edges).withColumn("weight", normalized_weight)
    )
    labels = _init_singleton_groups(arcs)
    while total_weight:
        labels, _ = _run_local_moves(arcs, labels, tolerance)
        group_arcs = _with_degrees(_contract_graph(arcs, labels))
        group_labels, any_merged = _run_local_moves(
            group_arcs, _init_singleton_groups(group_arcs), tolerance
        )
        if any_merged:
            relabelled = labels.join(
                group_labels.drop("degree").toDF("group", "union"), "group"
            )
            labels = materialize_as_parquet(
                relabelled.select("node", F.col("union").alias("group"), "degree")
            )
            continue
        split_labels = materialize_as_parquet(_split_disconnected_groups(edges, labels))
        if _count_groups(split_labels) == _count_groups(labels):
            break
        labels = split_labels
    return labels.drop("degree")


def _with_degrees(arcs: DataFrame) -> DataFrame:
    """Add each arc's source `degree` and materialize the result.

    Every node also gets a zero-weight self-loop, which identifies its own group in later joins.
    """
    self_loops = arcs.select("a").distinct().select("a", "a", F.lit(0.0))
    degree = F.sum("weight").alias("degree")
    return materialize_as_parquet(
        with_key_aggregates(arcs.union(self_loops), ["a"], degree)
    )


def _init_singleton_groups(arcs: DataFrame) -> DataFrame:
    self_loops = arcs.filter((F.col("a") == F.col("b")) & (F.col("weight") == 0))
    return self_loops.select("a", "b", "degree").toDF("node", "group", "degree")


def _count_groups(labels: DataFrame) -> int:
    return labels.select("group").distinct().count()


def _with_groups(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    groups = labels.select("node", "group")
    return arcs.join(groups.toDF("a", "group_a"), "a").join(
        groups.toDF("b", "group_b"), "b"
    )


def _contract_graph(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each group into a single node; intra-group weight becomes a self-loop."""
    grouped = _with_groups(arcs.filter(F.col("weight") > 0), labels).groupBy(
        "group_a", "group_b"
    )
    return grouped.agg(F.sum("weight")).toDF("a", "b", "weight")


def _split_disconnected_groups(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Split groups disconnected by node moves into components, which never lowers modularity."""
    internal_edges = _with_groups(edges, labels).filter(
        F.col("group_a") == F.col("group_b")
    )
    components = assign_components(labels.select("node"), internal_edges).toDF(
        "node", "group"
    )
    return components.join(labels.drop("group"), "node")


def _run_local_moves(
    arcs: DataFrame, labels: DataFrame, tolerance: float
) -> tuple[DataFrame, bool]:
    """Move nodes until modularity converges; return the labels and whether any node moved."""
    initial = current = _evaluate_moves(arcs, labels)
    move_fraction = 1.0
    for iteration in count():
        if current.best_gain <= tolerance and current.total_gain <= 10 * tolerance:
            return current.labels, current is not initial
        candidate = _evaluate_moves(
            arcs, _apply_moves(current, move_fraction, iteration)
        )
        if candidate.modularity > current.modularity + current.best_gain / 2:
            current = candidate
            move_fraction = min(1.0, 2 * move_fraction)
        else:
            move_fraction /= 3


def _apply_moves(sweep: _Sweep, move_fraction: float, salt: int) -> DataFrame:
    """Return the labels after moving about `move_fraction` of the nodes with a positive gain.

    If that would be two nodes or fewer, only the single best move is applied.
    """
    if move_fraction * sweep.n_movers > 2:
        random_value = F.pmod(F.xxhash64(F.lit(salt), "node"), 1 << 30) / (1 << 30)
        should_move = (
            (F.col("gain") > 0) & (random_value < move_fraction) & F.col("is_safe")
        )
    else:
        should_move = F.col("node") == sweep.best_mover
    group = F.when(should_move, F.col("target")).otherwise(F.col("group"))
    return sweep.moves.select("node", group.alias("group"), "degree")


def _evaluate_moves(arcs: DataFrame, labels: DataFrame) -> _Sweep:
    """Compute a grouping's modularity and each node's best move. Arc weights must sum to 1.

    `pull` is the weight between a node and a group minus the weight expected from their degrees.
    """
    groups = with_key_aggregates(labels, ["group"], F.sum("degree").alias("volume"))
    node_group_weights = (
        arcs.join(
            groups.select("node", "group", "volume").withColumnRenamed("node", "b"), "b"
        )
        .groupBy("a", "degree", "group", "volume")
        .agg(
            F.expr("sum(if(a = b, 0, weight)) AS to_others"),
            F.expr("sum(weight) AS weight"),
            F.expr("bool_or(a = b) AS is_home"),
        )
        .withColumn(
            "pull", F.expr("to_others - degree * (volume - if(is_home, degree, 0))")
        )
    )
    moves = materialize_as_parquet(
        node_group_weights.groupBy("a", "degree")
        .agg(
            F.expr(
                "max(if(is_home, struct(pull, group, volume, weight), NULL)) AS home"
            ),
            F.expr("max(struct(round(pull, 15) AS pull, group, volume)) AS best"),
        )
        .selectExpr(
            "a AS node",
            "home.group",
            "degree",
            "best.group AS target",
            "if(best.group = home.group, 0, round(2 * (best.pull - home.pull), 14)) AS gain",
            # Two singletons that target each other would just swap groups, so a singleton may
            # only move to a group with a larger volume (ties broken by group ID).
            """home.volume > degree * (1 + 1e-9)
                OR (best.volume, best.group) > (home.volume, home.group) AS is_safe""",
            "home.weight - degree * home.volume AS contribution",
        )
    )
    summary = moves.agg(
        F.sum("contribution"),
        F.expr("max_by(node, (gain, node))"),
        F.max("gain"),
        F.sum("gain"),
        F.expr("count_if(gain > 0)"),
    )
    return _Sweep(moves, *summary.first())
