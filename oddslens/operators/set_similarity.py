"""Exact Jaccard similarity search over sets stored as distinct `(member, group)` rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.operators.graphs import symmetrize_edges
from oddslens.operators.joins import aggregate_per_key, tiled_join
from oddslens.operators.overlaps import (
    Overlaps,
    group_identical_sets,
    expand_classes,
    generate_member_pairs,
    small_group_counts,
)
from oddslens.operators.running import row_number, with_running_aggregates
from oddslens.operators.selection import top_per_key, with_pushdown_barrier
from oddslens.session import get_shuffle_partitions
from oddslens.sources.storage import materialize

# Floating-point tolerance, so a bound such as 0.8 * 15 is not rounded up to the next integer.
_EPSILON = 1e-9


def jaccard(
    n_shared: Column | str, size_a: Column | str, size_b: Column | str
) -> Column:
    """Return the Jaccard index of two sets: intersection size divided by union size."""
    return F.try_divide(n_shared, F.try_subtract(F.try_add(size_a, size_b), n_shared))


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            sizes.select("member", "n_groups").toDF(side, f"size_{side}"), side
        )
    return pairs


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return `(a, b, n_shared, jaccard)` for all pairs `a < b` with similarity >= `threshold`.

    Sets smaller than `min_size` are ignored. Identical sets are deduplicated first, and the rest
    go through prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with elements sorted by
    ascending frequency, similar sets must have overlapping prefixes, so frequent elements, which
    are the expensive ones, rarely generate candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], got {threshold}")
    memberships = materialize(memberships)
    classes = materialize(
        group_identical_sets(memberships).filter(F.col("n_groups") >= min_size)
    )
    sizes = classes.filter(F.col("member") == F.col("class")).select(
        "member", "n_groups"
    )

    candidates = _with_sizes(
        _prefix_filter_pairs(memberships, sizes, threshold, min_size), sizes
    )
    size_filter = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )
    similar_pairs = (
        candidates.filter(size_filter)
        .join(memberships.withColumnRenamed("member", "a"), "a")
        .join(memberships.withColumnRenamed("member", "b"), ["b", "group"], "left_semi")
        .groupBy(
            F.col("a").alias("class_a"), F.col("b").alias("class_b"), "size_a", "size_b"
        )
        .agg(F.count("*").alias("n_shared"))
        .withColumn("jaccard", jaccard("n_shared", "size_a", "size_b"))
        .filter(F.col("jaccard") >= threshold)
        .drop("size_a", "size_b")
    )
    identical_pairs = (
        classes.filter(F.col("member") != F.col("class"))
        .select("class", "class", "n_groups", F.lit(1.0))
        .toDF(*similar_pairs.columns)
        .distinct()
    )
    ordered_pair_cols = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return (
        expand_classes(materialize(similar_pairs.unionByName(identical_pairs)), classes)
        .filter((F.col("class_a") != F.col("class_b")) | (F.col("a") < F.col("b")))
        .select(*ordered_pair_cols, "n_shared", "jaccard")
    )


def _prefix_filter_pairs(
    memberships: DataFrame, sizes: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return the pairs of members in `sizes` whose prefixes (least frequent elements) overlap."""
    # Extending the prefix by one element requires two matches, which prunes most false positives.
    min_matches = 2 if threshold * min_size > 1 + _EPSILON else 1
    size = F.col("n_groups")
    prefix_length = size - F.ceil(size * threshold - _EPSILON) + min_matches
    frequencies = aggregate_per_key(
        memberships, ["group"], F.count("*").alias("popularity")
    )
    elements = memberships.join(sizes, "member").join(frequencies, "group")
    ranked = with_running_aggregates(
        elements, ["member"], ["popularity", "group"], place=row_number()
    )
    prefixes = ranked.filter(F.col("place") <= prefix_length).select("group", "member")
    return (
        Overlaps.of(materialize(prefixes), "group", "member")
        .pairs(min_matches)
        .select("a", "b")
    )


def top_k_similar_sets(memberships: DataFrame, limit: int) -> DataFrame:
    """Return each set's `limit` nearest neighbors as `(a, place, b, n_shared, jaccard)`.

    Ties are broken by member name. Sets that overlap `a` only in large groups, and in the same
    ones, differ only in size, so only the smallest `limit + 1` of each such class are scored.
    """
    overlaps = Overlaps.of(materialize(memberships), "group", "member")
    sizes = materialize(overlaps.group_counts())
    candidates = small_group_counts(
        generate_candidate_pairs(overlaps.rosters, sizes, limit)
    )
    pairs = symmetrize_edges(overlaps.with_crowds(candidates).drop("n_small"))
    if large_groups := overlaps.crowds:
        member_sizes = large_groups.members_as("b").join(
            sizes.withColumnRenamed("member", "b"), "b"
        )
        smallest_sets = top_per_key(
            member_sizes, ["class_b"], ["n_groups", "b"], limit + 1, "place"
        )
        class_overlaps = large_groups.members_as("a").join(
            large_groups.overlaps, "class_a"
        )
        large_group_pairs = tiled_join(
            class_overlaps, smallest_sets.select("class_b", "b"), ["class_b"]
        )
        pairs = (
            large_group_pairs.filter(F.col("a") != F.col("b"))
            .select("a", "b", F.col("n_crowds").alias("n_shared"))
            .unionByName(pairs)
            .groupBy("a", "b")
            .agg(F.max("n_shared").alias("n_shared"))
        )
    return _top_k_per_set(pairs, sizes, limit)


def generate_candidate_pairs(
    member_lists: DataFrame, sizes: DataFrame, limit: int
) -> DataFrame:
    """Return `(a, b, n)` partial counts whose sums are exact for pairs in either set's top k.

    Identical member lists are merged, and short lists are expanded into all pairs. Those pairs,
    plus the smallest sets of each long list, give each set a lower bound on its k-th best
    similarity. Long lists then generate only the pairs whose sizes could reach that bound; see
    `generate_size_filtered_pairs`.
    """
    distinct_lists = member_lists.groupBy("members").agg(F.count("*").alias("n"))
    distinct_lists = materialize(
        distinct_lists.withColumn("roster", F.monotonically_increasing_id())
    )
    is_short = F.size("members") <= 4 * limit
    short_list_pairs = materialize(
        small_group_counts(generate_member_pairs(distinct_lists.filter(is_short)))
    )
    entries = distinct_lists.filter(~is_short).select(
        "roster", "n", F.explode("members").alias("member")
    )
    entries = entries.join(sizes, "member")

    smallest_sets = top_per_key(
        entries, ["roster"], ["n_groups", "member"], limit + 1, "place"
    )
    seed_pairs = entries.join(
        smallest_sets.select("roster", F.col("member").alias("b")), "roster"
    )
    partial_counts = symmetrize_edges(short_list_pairs).union(
        seed_pairs.filter("member != b").select("member", "b", "n")
    )
    partial_counts = partial_counts.groupBy("a", "b").agg(
        F.sum("n_small").alias("n_shared")
    )
    kth_neighbors = _top_k_per_set(partial_counts, sizes, limit).filter(
        F.col("place") == limit
    )
    lower_bounds = kth_neighbors.selectExpr(
        "a AS member", "jaccard AS bar", "b AS rival"
    )

    a, b = F.col("a"), F.col("b")
    long_list_pairs = (
        generate_size_filtered_pairs(entries.join(lower_bounds, "member", "left"))
        .filter((a.member < b.member) | ~_can_enter_top_k(b, a))
        .select(F.least(a.member, b.member), F.greatest(a.member, b.member), "n")
    )
    return short_list_pairs.union(long_list_pairs).toDF("a", "b", "n")


def generate_size_filtered_pairs(entries: DataFrame) -> DataFrame:
    """Return `(a, b, n)` pairs within a member list where `b`'s size allows it into `a`'s top k.

    Entries are `(roster, n, member, n_groups, bar, rival)`: `roster` is the list ID, `bar` the
    similarity lower bound and `rival` the current k-th neighbor, used to break ties. The Jaccard
    index is at most the smaller size divided by the larger, so in a list sorted by size the
    candidates form one contiguous range above `a` and one below. The range ends are found by
    binary search, and no other pairs are generated.
    """
    entry = F.struct("n_groups", "member", "bar", "rival").alias("entry")
    # This stage is compute-heavy for its input size, so repartition explicitly to avoid coalescing.
    entries = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "roster", "n"
    )
    sorted_lists = entries.groupBy("roster", "n").agg(
        F.sort_array(F.collect_list(entry)).alias("rising"),
        F.sort_array(F.collect_list(F.struct(-F.col("n_groups"), entry)))[
            "entry"
        ].alias("falling"),
    )
    ascending = F.col("rising")
    descending = F.col("falling")

    def find_candidate_ranges(a: Column) -> Column:
        asc_start = _count_leading_matches(ascending, lambda b: b.n_groups < a.n_groups)
        asc_end = _count_leading_matches(
            ascending, lambda b: (b.n_groups < a.n_groups) | _can_enter_top_k(a, b)
        )
        desc_end = _count_leading_matches(
            descending, lambda b: (b.n_groups >= a.n_groups) | _can_enter_top_k(a, b)
        )
        return F.struct(
            a.alias("a"),
            asc_start.alias("smaller"),
            asc_end.alias("up"),
            desc_end.alias("down"),
        )

    def slice_range(sorted_entries: Column, start: Column, end_col: str) -> Column:
        return F.slice(sorted_entries, start + 1, F.col(end_col) - start)

    n_smaller = F.col("smaller")
    candidates = slice_range(ascending, n_smaller, "up"), slice_range(
        descending, F.size(ascending) - n_smaller, "down"
    )
    return (
        with_pushdown_barrier(
            sorted_lists, "reaches", F.transform(ascending, find_candidate_ranges)
        )
        .select("n", ascending, descending, F.inline("reaches"))
        .select("a", F.explode(F.concat(*candidates)).alias("b"), "n")
        .filter("a.member != b.member")
    )


def _can_enter_top_k(a: Column, b: Column) -> Column:
    upper_bound = jaccard(F.least(a.n_groups, b.n_groups), a.n_groups, b.n_groups)
    return (
        a.bar.isNull()
        | (upper_bound > a.bar)
        | ((upper_bound == a.bar) & (b.member <= a.rival))
    )


def _count_leading_matches(
    elements: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements that match `predicate` by binary search. All matches must come first."""
    size = F.size(elements)

    def search_step(n_matched: Column, bit: Column) -> Column:
        probe = n_matched + F.call_function("shiftleft", F.lit(1), bit)
        is_match = (probe <= size) & predicate(F.get(elements, probe - 1))
        return F.when(is_match, probe).otherwise(n_matched)

    return F.aggregate(
        F.sequence(F.ceil(F.log2(size)).cast("int"), F.lit(0)), F.lit(0), search_step
    )


def _top_k_per_set(pairs: DataFrame, sizes: DataFrame, limit: int) -> DataFrame:
    scored = _with_sizes(pairs, sizes).select(
        "a", "b", "n_shared", jaccard("n_shared", "size_a", "size_b").alias("jaccard")
    )
    top_k = top_per_key(scored, ["a"], [F.desc("jaccard"), "b"], limit, "place")
    return top_k.select("a", "place", "b", "n_shared", "jaccard")
