"""Imputation of missing event categories from the tags and titles of labelled events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.functions.text import blank_to_null
from oddslens.sources.storage import materialize

# Title words only break near-ties between the categories suggested by tags.
TITLE_WEIGHT = 0.01


def impute_categories(market_events: DataFrame) -> DataFrame:
    """Return each event's `predicted` category and `filled_category` (its own, else predicted).

    Each tag and title word votes with the category distribution of the labelled events that have
    it. The model consists only of counts, so an event's own label is excluded by subtracting one,
    making every prediction leave-one-out. An event with no votes gets the most frequent category
    among the other events.
    """
    events = market_events.withColumn("label", blank_to_null(F.col("category")))
    features = materialize(_extract_features(events))
    counts = materialize(
        features.filter(F.isnotnull("label"))
        .groupBy("clue", "weight", F.col("label").alias("candidate"))
        .agg(F.count("*").alias("n_candidate"))
    )
    totals = counts.groupBy("clue", "weight").agg(F.sum("n_candidate").alias("n_clue"))

    support = F.col("n_candidate") - F.col("label").eqNullSafe(F.col("candidate")).cast(
        "int"
    )
    n_others = F.col("n_clue") - F.isnotnull("label").cast("int")
    # A pseudocount of 0.5 gives rare features less weight than frequent ones.
    vote = F.col("weight") * support / (n_others + 0.5)
    top_candidates = (
        features.join(counts.join(totals, ["clue", "weight"]), ["clue", "weight"])
        .filter(support > 0)
        .groupBy("event_id", "candidate")
        .agg(F.round(F.sum(vote), 9).alias("votes"))
        .groupBy("event_id")
        .agg(F.min(F.struct(-F.col("votes"), "candidate"))["candidate"].alias("winner"))
    )
    predicted = F.coalesce("winner", _leave_one_out_majority_label(events))
    return events.join(top_candidates, "event_id", "left").select(
        "event_id",
        "category",
        predicted.alias("predicted"),
        F.coalesce("label", predicted).alias("filled_category"),
    )


def _extract_features(events: DataFrame) -> DataFrame:
    """Return one row per event and distinct tag or title word; `weight` distinguishes the two."""
    title_words = F.split(F.lower("title"), r"[^\p{L}\p{N}]+")
    features_by_weight = F.create_map(
        F.lit(1.0), F.col("tags.label"), F.lit(TITLE_WEIGHT), title_words
    )
    return (
        events.select(
            "event_id", "label", F.explode(features_by_weight).alias("weight", "clues")
        )
        .select(
            "event_id",
            "label",
            "weight",
            F.explode(F.array_distinct("clues")).alias("clue"),
        )
        .filter(F.col("clue") != "")
    )


def _leave_one_out_majority_label(events: DataFrame) -> Column:
    labelled = events.filter(F.isnotnull("label"))
    top_labels = (
        labelled.groupBy("label").count().orderBy(F.desc("count"), "label").take(2)
    )
    if not top_labels:
        return F.lit(None).cast("string")
    (first, n_first), (second, n_second) = [*top_labels, (None, 0)][:2]
    # Holding out one of its events can drop the top category to second; ties are broken by name.
    _, held_out_majority = min((1 - n_first, first), (-n_second, second or ""))
    return F.when(F.col("label") == first, F.lit(held_out_majority or None)).otherwise(
        first
    )
