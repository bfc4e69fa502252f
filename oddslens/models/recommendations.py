"""Markets to suggest to a wallet: those that will be busy, in the topics it trades.

Markets are short-lived, so what counts is not which wallets met in old ones but which topics a
wallet keeps returning to. A candidate's score is its expected traffic times the wallet's taste
for its topics. The best candidates are found exactly without scoring them all: a few likely ones
set a score to beat, and each topic is then read only down to the traffic that could still beat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.functions.numbers import or_zero
from oddslens.functions.times import DAY_S, parse_time
from oddslens.operators.joins import aggregate_per_key
from oddslens.operators.running import row_number, with_running_aggregates
from oddslens.operators.selection import first_per_key, top_per_key
from oddslens.sources.storage import materialize

RECENT_DAYS = 30
# The part of a wallet's next trades that is taken to follow the crowd rather than its taste.
POPULARITY_WEIGHT = 0.2

_WALLET_MARKET_KEYS = ["proxy_wallet", "condition_id"]
_SCORE_DECIMALS = 15


def recommend_markets(
    trades: DataFrame, markets: DataFrame, tags: DataFrame, cutoff: int, limit: int = 10
) -> DataFrame:
    """`limit` recently traded markets, new to it, for each wallet active before an epoch second.

    Nothing from the cutoff on is looked at.
    """
    age_days = (cutoff - F.unix_seconds("datetime_utc")) / DAY_S
    history = materialize(
        trades.filter(age_days > 0)
        .groupBy("proxy_wallet", "condition_id")
        .agg(F.min(age_days).alias("last_age"), F.max(age_days).alias("first_age"))
    )
    is_recent = F.col("last_age") <= RECENT_DAYS
    candidates = materialize(
        _rank_candidate_markets(history.filter(is_recent), markets, cutoff)
    )
    active = history.filter(is_recent).select("proxy_wallet").distinct()
    known = materialize(
        history.join(active, "proxy_wallet").select(_WALLET_MARKET_KEYS)
    )

    topics = materialize(_get_market_topics(markets, tags))
    offers = materialize(candidates.join(topics, "condition_id"))
    tastes = materialize(
        _compute_topic_affinities(known.join(topics, "condition_id"), offers)
    )

    def best_of(pairs: DataFrame) -> DataFrame:
        score = F.max("traffic") * (POPULARITY_WEIGHT + or_zero(F.sum("affinity")))
        scores = (
            pairs.distinct()
            .join(known, _WALLET_MARKET_KEYS, "left_anti")
            .join(candidates, "condition_id")
            .join(topics, "condition_id", "left")
            .join(tastes, ["proxy_wallet", "topic"], "left")
            .groupBy(_WALLET_MARKET_KEYS)
            .agg(F.round(score, _SCORE_DECIMALS).alias("score"))
        )
        best_first = [F.desc("score"), "condition_id"]
        return top_per_key(
            scores, ["proxy_wallet"], best_first, limit, "suggestion_rank"
        )

    likely = _get_popular_markets(known, candidates, limit).union(
        _get_top_topic_markets(tastes, offers, limit)
    )
    likely = materialize(best_of(likely))
    bars = likely.groupBy("proxy_wallet").agg(F.min("score").alias("bar"))
    contenders = _get_candidates_above_threshold(
        tastes.join(bars, "proxy_wallet"), offers
    )
    best = best_of(likely.select(_WALLET_MARKET_KEYS).union(contenders))
    return best.select("proxy_wallet", "suggestion_rank", "condition_id")


def _get_market_topics(markets: DataFrame, tags: DataFrame) -> DataFrame:
    """`(condition_id, topic)` for each market's tags and its category."""
    categories = markets.filter(F.col("category") != "").select(
        "condition_id", F.concat(F.lit("category:"), "category").alias("topic")
    )
    return categories.union(tags.select("condition_id", F.concat(F.lit("tag:"), "tag")))


def _rank_candidate_markets(
    recent: DataFrame, markets: DataFrame, cutoff: int
) -> DataFrame:
    """Each market's share of the expected `traffic`, and its `place` by that.

    Traffic is the recent rate of wallets per day, over the days left until the market ends.
    """
    days_left = (F.unix_seconds(parse_time(F.col("end_date"))) - cutoff) / DAY_S
    horizon = F.least(
        F.greatest(F.coalesce(days_left, F.lit(RECENT_DAYS)), F.lit(0.1)), F.lit(120)
    )
    days_open = F.least(F.max("first_age"), F.lit(RECENT_DAYS))
    expected = materialize(
        recent.groupBy("condition_id")
        .agg((F.count("*") / (days_open + 3)).alias("rate"))
        .join(markets.select("condition_id", "end_date"), "condition_id", "left")
        .select("condition_id", (F.col("rate") * horizon).alias("traffic"))
    )
    total = expected.agg(F.sum("traffic")).first()[0]
    shares = expected.withColumns(
        {"traffic": F.col("traffic") / total, "list": F.lit(0)}
    )
    ranked = with_running_aggregates(
        shares, ["list"], [-F.col("traffic"), "condition_id"], place=row_number()
    )
    return ranked.drop("list")


def _compute_topic_affinities(visits: DataFrame, offers: DataFrame) -> DataFrame:
    """Each wallet's `affinity` to each topic on offer, with the topic's range of traffic.

    It stands for the chance that the wallet picks a topic as before, then a market by traffic.
    """
    traffic = aggregate_per_key(
        offers,
        ["topic"],
        F.sum("traffic").alias("all_traffic"),
        F.max("traffic").alias("most_traffic"),
        F.min("traffic").alias("least_traffic"),
    )
    taste = F.col("count") / F.sum("count").over(Window.partitionBy("proxy_wallet"))
    counted = visits.groupBy("proxy_wallet", "topic").count().join(traffic, "topic")
    return counted.withColumn(
        "affinity", (1 - POPULARITY_WEIGHT) * taste / F.sqrt("all_traffic")
    )


def _get_top_topic_markets(
    tastes: DataFrame, offers: DataFrame, limit: int
) -> DataFrame:
    """The busiest markets of each wallet's most promising topic, which set a high score to beat."""
    promise = F.col("affinity") * F.col("all_traffic")
    favourites = first_per_key(tastes, ["proxy_wallet"], [promise.desc(), "topic"])
    busiest = top_per_key(offers, ["topic"], ["place"], limit, "offer")
    return favourites.join(busiest, "topic").select(_WALLET_MARKET_KEYS)


def _get_candidates_above_threshold(tastes: DataFrame, offers: DataFrame) -> DataFrame:
    """All markets in a wallet's topics that may score as much as its `bar`.

    A market is looked for under the topic of its own that the wallet likes best. Its other topics
    can add no more than those that come next in the wallet's order.
    """
    n_topics = (
        offers.groupBy("condition_id").count().agg(F.max("count")).first()[0] or 1
    )
    liked = Window.partitionBy("proxy_wallet").orderBy(F.desc("affinity"), "topic")
    at_best = POPULARITY_WEIGHT + F.sum("affinity").over(
        liked.rowsBetween(0, n_topics - 1)
    )

    def level(traffic: Column | str) -> Column:
        return F.floor(F.log2(traffic))

    levels = F.sequence(
        level(F.greatest("needed", "least_traffic")), level("most_traffic")
    )
    return (
        tastes.withColumn(
            "needed", (F.col("bar") - 10 ** (1 - _SCORE_DECIMALS)) / at_best
        )
        .filter("needed <= most_traffic")
        .withColumn("level", F.explode(levels))
        .join(offers.withColumn("level", level("traffic")), ["topic", "level"])
        .filter("traffic >= needed")
        .select(_WALLET_MARKET_KEYS)
    )


def _get_popular_markets(
    known: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    """The overall best, as far down as it takes to find `limit` that a wallet lacks.

    No market outside the wallet's topics can beat these.
    """
    depths = (
        known.join(candidates, "condition_id", "left")
        .groupBy("proxy_wallet")
        .agg((F.count("place") + limit).alias("depth"))
    )
    return (
        depths.withColumn("place", F.explode(F.sequence(F.lit(1), "depth")))
        .join(candidates, "place")
        .select(_WALLET_MARKET_KEYS)
    )
