"""Market- and tag-level analytics: activity, prices, volumes and tag co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.activity import trade_time_bounds
from oddslens.functions.labels import first_event_id
from oddslens.functions.numbers import or_zero, parse_number, sum_amounts
from oddslens.functions.times import utc_day
from oddslens.operators.communities import detect_communities
from oddslens.operators.graphs import canonicalize_groups
from oddslens.operators.set_similarity import jaccard
from oddslens.operators.timelines import asof_join
from oddslens.sources.storage import materialize


def _aggregate_wallet_totals(trades: DataFrame) -> DataFrame:
    return trades.groupBy("condition_id", "proxy_wallet").agg(
        F.count("*").alias("n_trades"), sum_amounts("trade_size").alias("size")
    )


def compute_market_activity(trades: DataFrame) -> DataFrame:
    """Compute trading activity and wallet concentration (HHI and top share) per market."""
    size = F.col("size")
    positive_size = F.when(size > 0, size)
    wallet_stats = (
        _aggregate_wallet_totals(trades)
        .groupBy("condition_id")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.count("*").alias("n_wallets"),
            sum_amounts(size).alias("total_size"),
            (
                F.sum(positive_size * positive_size)
                / (F.sum(positive_size) * F.sum(positive_size))
            ).alias("wallet_hhi"),
            F.min(F.when(size > 0, F.struct(-size, "proxy_wallet"))).alias("largest"),
            (F.max(positive_size) / F.sum(positive_size)).alias("top_share"),
        )
    )
    time_stats = trades.groupBy("condition_id").agg(
        F.count_distinct(utc_day("datetime_utc")).alias("active_days"),
        *trade_time_bounds(),
    )
    return wallet_stats.join(time_stats, "condition_id").select(
        "condition_id",
        "n_trades",
        "n_wallets",
        "active_days",
        "first_trade_dt",
        "last_trade_dt",
        "total_size",
        "wallet_hhi",
        F.col("largest.proxy_wallet").alias("top_wallet"),
        "top_share",
    )


def compute_daily_prices(priced_trades: DataFrame) -> DataFrame:
    """Compute OHLC prices and VWAP per market outcome and UTC day."""
    sort_key = F.struct("datetime_utc", "row_id")
    day = utc_day("datetime_utc").alias("date_utc")
    return priced_trades.groupBy("condition_id", "outcome_index", day).agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        (F.sum(F.col("price") * F.col("trade_size")) / F.sum("trade_size")).alias(
            "vwap"
        ),
        F.sum("trade_size").alias("total_size"),
        F.count("*").alias("n_trades"),
    )


def compute_markouts(priced_trades: DataFrame, horizon_days: int) -> DataFrame:
    """Compute each wallet's markout against the latest close as of `horizon_days` after each trade.

    A consistently positive `markout_per_share` indicates a wallet that trades ahead of price
    moves, whether or not it ever closes a position. A trade is marked only against a later day's
    close, and only if the data extends past its horizon. `n_unmarked` counts the remaining trades.
    """
    if horizon_days < 0:
        raise ValueError(f"the horizon cannot be negative, got {horizon_days}")
    outcome_keys = ["condition_id", "outcome_index"]
    size = F.col("trade_size")
    signed_size = F.when(F.col("side") == "BUY", size).otherwise(-size)
    mark_date = F.date_add(utc_day("datetime_utc"), horizon_days).alias("date_utc")
    daily_totals = (
        priced_trades.filter(F.col("side").isin("BUY", "SELL"))
        .groupBy("proxy_wallet", *outcome_keys, mark_date)
        .agg(
            F.count("*").alias("n_trades"),
            sum_amounts(size).alias("size"),
            sum_amounts(signed_size).alias("bought"),
            F.sum(signed_size * F.col("price")).alias("paid"),
        )
    )
    closes = materialize(
        compute_daily_prices(priced_trades).select(
            *outcome_keys, "date_utc", "close_price"
        )
    )
    has_later_close = F.datediff("date_utc", "closed_on") < horizon_days
    horizon_elapsed = F.col("date_utc") < closes.agg(F.max("date_utc")).scalar()

    def if_marked(value: Column) -> Column:
        return F.when(F.col("is_marked"), value)

    n_marked = or_zero(F.sum(if_marked(F.col("n_trades"))))
    markout = F.col("bought") * F.col("close_price") - F.col("paid")
    return (
        asof_join(
            daily_totals,
            closes.withColumn("closed_on", F.col("date_utc")),
            outcome_keys,
            "date_utc",
        )
        .withColumn("is_marked", has_later_close & horizon_elapsed)
        .groupBy("proxy_wallet")
        .agg(
            n_marked.alias("n_trades"),
            (F.sum("n_trades") - n_marked).alias("n_unmarked"),
            sum_amounts(if_marked(F.col("size"))).alias("total_size"),
            F.sum(if_marked(markout)).alias("markout"),
        )
        .withColumn("markout_per_share", F.try_divide("markout", "total_size"))
    )


def compute_price_calibration(
    priced_trades: DataFrame, markets: DataFrame, n_bands: int
) -> DataFrame:
    """Compute the win rate of traded outcomes per market category and price band.

    In a resolved market, an outcome wins if its final price is above 0.5. A gap between
    `win_rate` and `mean_price` indicates mispricing in that band, and so a potential edge.
    """
    band = F.least(F.floor(F.col("price") * n_bands), F.lit(n_bands - 1)).cast("int")
    band_totals = priced_trades.groupBy(
        "condition_id", "outcome_index", band.alias("band")
    ).agg(F.count("*").alias("n_trades"), F.sum("price").alias("prices"))
    final_prices = F.posexplode(F.from_json("outcome_prices", "array<string>"))
    outcomes = (
        markets.filter("resolved")
        .select(
            "condition_id",
            "category",
            final_prices.alias("outcome_index", "final_price"),
        )
        .withColumn("won", (parse_number(F.col("final_price")) > 0.5).cast("int"))
        .filter(F.isnotnull("won"))
    )
    n_trades = F.sum("n_trades")
    return (
        band_totals.join(outcomes, ["condition_id", "outcome_index"])
        .groupBy("category", "band")
        .agg(
            F.count("*").alias("n_outcomes"),
            n_trades.alias("n_trades"),
            (F.sum("prices") / n_trades).alias("mean_price"),
            (F.sum(F.col("won") * F.col("n_trades")) / n_trades).alias("win_rate"),
        )
    )


def with_point_in_time_tags(
    trades: DataFrame, markets: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add the `version`, `category` and `labels` of each trade's event as of the trade time.

    All trades are preserved. A trade that predates its event's first version gets that version
    and is flagged as `back_filled`. The columns are null if the event is unknown or has no history.
    """
    effective_from = F.when(F.col("version") > 1, F.col("valid_from")).alias(
        "datetime_utc"
    )
    version_starts = versions.select("event_id", effective_from, "version")
    market_events = markets.select(
        "condition_id", first_event_id(F.col("event_refs")).alias("event_id")
    )
    # Many trades may have no event. Fill the null join key, since only non-null keys can be
    # split to handle skew.
    keyed_trades = trades.join(market_events, "condition_id", "left").fillna(
        {"event_id": ""}
    )
    back_filled = (F.col("datetime_utc") < F.col("valid_from")).alias("back_filled")
    return (
        asof_join(
            keyed_trades,
            version_starts.filter(F.col("event_id") != ""),
            ["event_id"],
            "datetime_utc",
        )
        .withColumn("event_id", F.nullif("event_id", F.lit("")))
        .join(versions, ["event_id", "version"], "left")
        .select(
            *trades.columns,
            "event_id",
            "version",
            "category",
            "labels",
            "valid_from",
            back_filled,
        )
    )


def rollup_by_category(trades: DataFrame, topics: DataFrame) -> DataFrame:
    """Roll up trade, wallet and market counts and size by event subcategory, category and total."""
    levels = ["event_category", "event_subcategory"]
    categories = topics.select("condition_id", *levels)
    wallet_totals = materialize(_aggregate_wallet_totals(trades))
    # Market counts are additive across categories, but wallet counts are not. Unioning market
    # rows with wallet/subcategory rows means the rollup needs only one distinct count.
    market_rows = (
        wallet_totals.groupBy("condition_id")
        .agg(F.sum("n_trades").alias("n_trades"), sum_amounts("size").alias("size"))
        .join(categories, "condition_id", "left")
        .drop("condition_id")
    )
    wallet_rows = wallet_totals.join(categories, "condition_id", "left").select(
        *levels, "proxy_wallet"
    )
    grain = (
        F.when(F.grouping("event_category") == 1, "total")
        .when(F.grouping("event_subcategory") == 1, "category")
        .otherwise("subcategory")
    )
    return (
        market_rows.unionByName(wallet_rows, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            F.sum("n_trades").alias("n_trades"),
            F.count_distinct("proxy_wallet").alias("n_wallets"),
            F.count("n_trades").alias("n_markets"),
            sum_amounts("size").alias("total_size"),
        )
        .select("grain", *levels, "n_trades", "n_wallets", "n_markets", "total_size")
    )


def find_untagged_markets(trades: DataFrame, topics: DataFrame) -> DataFrame:
    """Find traded markets without tags, which topic features exclude, and report the reason."""
    reason = (
        F.when(F.isnull("is_listed"), "unknown_market")
        .when(F.isnull("event_id"), "no_event_ref")
        .when(F.isnull("labels"), "unknown_event")
        .when(F.array_size("labels") == 0, "no_tags")
    )
    return (
        trades.groupBy("condition_id")
        .agg(
            F.count("*").alias("n_trades"),
            F.count_distinct("proxy_wallet").alias("n_wallets"),
        )
        .join(topics.withColumn("is_listed", F.lit(True)), "condition_id", "left")
        .select("condition_id", reason.alias("reason"), "n_trades", "n_wallets")
        .filter(F.isnotnull("reason"))
    )


def _count_tag_sets(topics: DataFrame) -> DataFrame:
    """Return `(tags, n_markets)` for each distinct tag set. A set has at most six tags."""
    tags = F.sort_array(F.array_distinct("labels")).alias("tags")
    tagged_markets = topics.filter(F.array_size("labels") > 0)
    return materialize(
        tagged_markets.groupBy(tags).agg(F.count("*").alias("n_markets"))
    )


def _count_markets_per_tag(tag_sets: DataFrame) -> DataFrame:
    tags = tag_sets.select(F.explode("tags").alias("tag"), "n_markets")
    return tags.groupBy("tag").agg(F.sum("n_markets").alias("n_markets"))


def _count_tag_pairs(tag_sets: DataFrame) -> DataFrame:
    return (
        tag_sets.withColumn("tag_a", F.explode("tags"))
        .withColumn("tag_b", F.explode("tags"))
        .filter(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n_markets").alias("n_markets"))
    )


def compute_tag_cooccurrence(topics: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of tags that co-occur on a market."""
    tag_sets = _count_tag_sets(topics)
    tag_counts = _count_markets_per_tag(tag_sets)
    n_tagged = tag_sets.agg(F.sum("n_markets")).scalar()
    lift = F.col("n_markets") / F.col("n_a") * n_tagged / F.col("n_b")
    return (
        _count_tag_pairs(tag_sets)
        .join(tag_counts.toDF("tag_a", "n_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "n_b"), "tag_b")
        .select(
            "tag_a",
            "tag_b",
            "n_markets",
            jaccard("n_markets", "n_a", "n_b").alias("jaccard"),
            lift.alias("lift"),
        )
    )


def detect_tag_communities(topics: DataFrame) -> DataFrame:
    """Detect communities of co-occurring tags, each labelled by its first tag in sort order."""
    tag_sets = _count_tag_sets(topics)
    communities = detect_communities(
        _count_tag_pairs(tag_sets).toDF("a", "b", "weight")
    ).toDF("tag", "group")
    assignments = _count_markets_per_tag(tag_sets).join(communities, "tag", "left")
    canonical_groups = canonicalize_groups(
        assignments.select("tag", F.coalesce("group", "tag"))
    )
    return canonical_groups.toDF("tag", "community", "community_size")
