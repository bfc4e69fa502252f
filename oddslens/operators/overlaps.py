"""Find members that share groups, without enumerating every pair in a large group.

Members and groups can be wallets and transactions, tags and wallets, and so on. Small groups are
expanded into member pairs directly. Large groups are not: members that belong to exactly the same
large groups are interchangeable, so they form one equivalence *class*, and overlaps are computed
between classes. A single very large group is then one class, with cost linear in its row count.
Classes are expanded back into members only for the pairs that a result must contain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.functions.numbers import or_zero
from oddslens.operators.graphs import TraversalStep, make_edge_step
from oddslens.operators.joins import (
    broadcast_within_limit,
    aggregate_per_key,
    tiled_join,
    with_key_aggregates,
)
from oddslens.sources.storage import materialize, materialize_with_count

MAX_GROUP_ROWS_SETTING = "spark.oddslens.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000


@dataclass(frozen=True)
class LargeGroups:
    """Groups that exceed the row limit, represented as equivalence classes.

    memberships: distinct `(group, member)` rows.
    classes: `(member, class)`; a class is identified by its smallest member.
    overlaps: `(class_a, class_b, n_crowds)`, the number of large groups that two classes share,
        in both directions and including self-pairs.
    """

    memberships: DataFrame
    classes: DataFrame
    overlaps: DataFrame

    def members_as(self, side: str) -> DataFrame:
        """Return `classes` with its columns aliased for side `a` or `b` of a pair."""
        return _alias_members(self.classes, side)

    def linked_classes(self, min_shared: int) -> DataFrame:
        """Return the class pairs whose members all share at least `min_shared` large groups."""
        return self.overlaps.filter(F.col("n_crowds") >= min_shared)


@dataclass(frozen=True)
class Overlaps:
    """The member lists of small groups (`rosters`) and the large groups, if any (`crowds`)."""

    rosters: DataFrame
    crowds: LargeGroups | None

    @classmethod
    def of(cls, df: DataFrame, group: str, member: str) -> Overlaps:
        """Split the groups into small and large ones. Duplicate rows do not affect the results.

        `df` is scanned more than once, so materialize it first unless it is a direct file scan.
        """
        spark = df.sparkSession
        max_rows = int(
            spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
        df = df.select(group, member).toDF("group", "member")
        # Counting by hash keeps long ids out of this shuffle. A collision can only route a small
        # group through the large-group path, which is also exact.
        df = df.withColumn("digest", F.xxhash64("group"))
        group_sizes = df.groupBy("digest").count()
        large_hashes, n_large = materialize_with_count(
            group_sizes.filter(F.col("count") > max_rows)
        )
        large_groups = None
        if n_large:
            large_hashes = broadcast_within_limit(large_hashes, n_large)
            large_groups = _build_large_groups(
                df.join(large_hashes, "digest", "left_semi")
            )
            df = df.join(large_hashes, "digest", "left_anti")
        member_list = F.sort_array(F.collect_set("member")).alias("members")
        return cls(df.groupBy("group").agg(member_list).select("members"), large_groups)

    def group_counts(self) -> DataFrame:
        """Return `(member, n_groups)`: the number of distinct groups each member belongs to."""
        members = self.rosters.select(F.explode("members").alias("member"))
        if self.crowds:
            members = members.unionByName(self.crowds.memberships.select("member"))
        return aggregate_per_key(members, ["member"], F.count("*").alias("n_groups"))

    def close_pairs(self) -> DataFrame:
        """Return `(a, b, n_small, n_shared)` for members `a < b` that share a small group.

        `n_small` counts the shared small groups, and `n_shared` counts all shared groups.
        """
        pairs = generate_member_pairs(self.rosters.withColumn("n", F.lit(1)))
        return self.with_crowds(small_group_counts(pairs))

    def with_crowds(self, pairs: DataFrame) -> DataFrame:
        """Add `n_shared`, which includes shared large groups, to `(a, b, n_small)` rows."""
        if not self.crowds:
            return pairs.withColumn("n_shared", F.col("n_small"))
        n_shared = F.col("n_small") + or_zero("n_crowds")
        return (
            pairs.join(self.crowds.members_as("a"), "a", "left")
            .join(self.crowds.members_as("b"), "b", "left")
            .withColumns(
                {f"class_{side}": F.coalesce(f"class_{side}", side) for side in "ab"}
            )
            .join(self.crowds.overlaps, ["class_a", "class_b"], "left")
            .select("a", "b", "n_small", n_shared.alias("n_shared"))
        )

    def pairs(self, min_shared: int = 1) -> DataFrame:
        """Return `(a, b, n_shared)` for all members `a < b` sharing `min_shared` groups or more."""
        small_group_pairs = self._close_links(min_shared)
        if not self.crowds:
            return small_group_pairs
        class_pairs = self.crowds.linked_classes(min_shared)
        large_group_pairs = expand_classes(class_pairs, self.crowds.classes).filter(
            F.col("a") < F.col("b")
        )
        return (
            small_group_pairs.unionByName(
                large_group_pairs.select("a", "b", F.col("n_crowds").alias("n_shared"))
            )
            .groupBy("a", "b")
            .agg(F.max("n_shared").alias("n_shared"))
        )

    def spanning_pairs(self, min_shared: int) -> DataFrame:
        """Return `(a, b)` edges that connect the same members as `pairs`.

        Each member of a large group is linked only to its class representative.
        """
        small_group_pairs = self._close_links(min_shared).select("a", "b")
        if not self.crowds:
            return small_group_pairs
        class_pairs = self.crowds.linked_classes(min_shared).select(
            "class_a", "class_b"
        )
        self_pairs = class_pairs.filter(F.col("class_a") == F.col("class_b"))
        representative_edges = (
            self.crowds.members_as("a")
            .join(self_pairs, "class_a")
            .select("a", "class_b")
        )
        return small_group_pairs.union(class_pairs).union(representative_edges)

    def step(self, min_shared: int) -> TraversalStep:
        """Return a traversal step over `pairs` that expands large groups by class, not by pair."""
        small_group_step = make_edge_step(self._close_links(min_shared))
        if not (large_groups := self.crowds):
            return small_group_step

        def min_source_per_class(side: str, df: DataFrame) -> DataFrame:
            return aggregate_per_key(
                df, [f"class_{side}"], F.min("source").alias("source")
            )

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            frontier_members = large_groups.members_as("a").join(
                frontier.withColumnRenamed("node", "a"), "a"
            )
            class_edges = min_source_per_class("a", frontier_members).join(
                large_groups.linked_classes(min_shared), "class_a"
            )
            reached = large_groups.members_as("b").join(
                min_source_per_class("b", class_edges), "class_b"
            )
            return small_group_step(frontier).union(reached.select("b", "source"))

        return expand_frontier

    def partner_counts(self, close_pairs: DataFrame) -> DataFrame:
        """Return `(member, n_partners)`: how many other members each one shares a group with.

        `close_pairs` supplies the pairs that share a small group.
        """
        partners = close_pairs.filter(F.col("n_shared") == F.col("n_small")).select(
            F.explode(F.array("a", "b")).alias("member"), F.lit(1).alias("n")
        )
        if self.crowds:
            class_sizes = self.crowds.members_as("b").groupBy("class_b").count()
            class_degrees = (
                self.crowds.overlaps.join(class_sizes, "class_b")
                .groupBy(F.col("class_a").alias("class"))
                .agg((F.sum("count") - 1).alias("n"))
            )
            partners = partners.unionByName(
                self.crowds.classes.join(class_degrees, "class").drop("class")
            )
        return partners.groupBy("member").agg(F.sum("n").alias("n_partners"))

    def _close_links(self, min_shared: int) -> DataFrame:
        return (
            self.close_pairs().filter(F.col("n_shared") >= min_shared).drop("n_small")
        )


def generate_member_pairs(member_lists: DataFrame) -> DataFrame:
    """Return `(a, b, n)` for every pair in each sorted `members` array, shared by `n` groups."""
    following_members = F.slice("members", F.col("index") + 2, F.size("members"))
    exploded = member_lists.select("*", F.posexplode("members").alias("index", "a"))
    return exploded.select("a", F.explode(following_members).alias("b"), "n")


def small_group_counts(pairs: DataFrame) -> DataFrame:
    """Aggregate the output of `generate_member_pairs` into `(a, b, n_small)`."""
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n_small"))


def set_digest(element_col: str) -> Column:
    """Return an aggregate of a set's size and 128-bit fingerprint, given one row per element.

    Unlike a sorted list, it uses constant memory and supports partial aggregation.
    """
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), element_col)).alias(half)
        for half in ("high", "low")
    ]
    return F.struct(F.count("*").alias("size"), *hash_halves)


def group_identical_sets(memberships: DataFrame) -> DataFrame:
    """Return `(member, class, n_groups)`; `class` is the smallest member with the same groups."""
    digests = materialize(
        memberships.groupBy("member").agg(set_digest("group").alias("digest"))
    )
    return with_key_aggregates(
        digests, ["digest"], F.min("member").alias("class")
    ).select("member", "class", F.col("digest.size").alias("n_groups"))


def expand_classes(class_pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Expand each `(class_a, class_b)` row into the cross product of their members `a` and `b`."""
    with_a = class_pairs.join(_alias_members(classes, "a"), "class_a")
    return tiled_join(with_a, _alias_members(classes, "b"), ["class_b"])


def _alias_members(classes: DataFrame, side: str) -> DataFrame:
    return classes.select("member", "class").toDF(side, f"class_{side}")


def _build_large_groups(df: DataFrame) -> LargeGroups:
    memberships = materialize(df.select("group", "member").distinct())
    classes = materialize(group_identical_sets(memberships).drop("n_groups"))
    representatives = classes.filter(F.col("member") == F.col("class")).select("member")
    class_groups = materialize(memberships.join(representatives, "member", "left_semi"))
    join_sides = [
        class_groups.withColumnRenamed("member", f"class_{side}") for side in "ab"
    ]
    overlaps = (
        tiled_join(*join_sides, ["group"])
        .groupBy("class_a", "class_b")
        .agg(F.count("*").alias("n_crowds"))
    )
    return LargeGroups(memberships, classes, materialize(overlaps))
