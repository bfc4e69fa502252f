"""Wallet trading activity by topic tag.

`trades` are valid trades and `tags` is the `(condition_id, tag)` bridge table. A trade's full
size is attributed to every tag of its market, regardless of price. Trades are always
pre-aggregated per market to limit fan-out in the join to the bridge table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.functions.numbers import (
    from_millionths,
    or_zero,
    sum_amounts,
    to_millionths,
)
from oddslens.functions.times import utc_month, utc_week
from oddslens.operators.joins import with_key_aggregates
from oddslens.operators.neighbours import nearest_neighbours
from oddslens.operators.set_similarity import top_k_similar_sets
from oddslens.sources.storage import materialize

TAG_FEATURES = ("n_tags", "tag_entropy", "tag_hhi")


def join_market_tags(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Join each row to every tag of its market, dropping rows of untagged markets."""
    return df.join(tags.select("condition_id", "tag"), "condition_id")


def sum_size_by_market(trades: DataFrame, *period_columns: str) -> DataFrame:
    """Sum trade size in `millionths` by wallet, market and any `period_columns`."""
    per_market = trades.groupBy("proxy_wallet", *period_columns, "condition_id")
    return per_market.agg(F.sum(to_millionths("trade_size")).alias("millionths"))


def sum_size_by_tag(
    trades: DataFrame, tags: DataFrame, *period_columns: str
) -> DataFrame:
    """Aggregate `sum_size_by_market` to tag level, adding `tag_size` to six decimal places."""
    return (
        join_market_tags(sum_size_by_market(trades, *period_columns), tags)
        .groupBy("proxy_wallet", *period_columns, "tag")
        .agg(F.sum("millionths").alias("millionths"))
        .withColumn("tag_size", from_millionths("millionths"))
    )


def compute_tag_shares(trades: DataFrame, tags: DataFrame) -> DataFrame:
    """Build the wallet-by-topic matrix: `tag_size`, the wallet's `total_size`, and their ratio."""
    tag_sizes = sum_size_by_tag(trades, tags).drop("millionths")
    with_totals = with_key_aggregates(
        tag_sizes, ["proxy_wallet"], sum_amounts("tag_size").alias("total_size")
    )
    return with_totals.withColumn("tag_frac", F.try_divide("tag_size", "total_size"))


def compute_tag_features(trades: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute topic concentration features for each wallet from its tagged trades.

    `favourite_tag` is just the first tag by code point, to match existing studies; `top_tag` is
    the tag with the largest size. Entropy and HHI are 0 for a wallet whose sizes sum to zero.

    With T the total and s a tag's size, entropy is (ln T * sum(s) - sum(s * ln s)) / T, so it can
    be computed in a single aggregation without joining the total back to each tag.
    """
    size = F.col("tag_size")
    total = F.col("total_size")

    def sum_entropy_terms(sign: int) -> Column:
        magnitude = F.when(sign * size > 0, sign * size)
        return F.struct(
            F.sum(magnitude).alias("size"),
            F.sum(magnitude * F.ln(magnitude)).alias("size_log"),
        )

    wallet_stats = (
        sum_size_by_tag(trades, tags)
        .groupBy("proxy_wallet")
        .agg(
            F.count("*").alias("n_tags"),
            F.min("tag").alias("favourite_tag"),
            F.min(F.struct(-size, "tag"))["tag"].alias("top_tag"),
            sum_amounts(size).alias("total_size"),
            F.sum(size * size).alias("squares"),
            # Entropy uses only positive shares, i.e. sizes with the same sign as the total.
            F.when(F.sum(size) > 0, sum_entropy_terms(1))
            .otherwise(sum_entropy_terms(-1))
            .alias("positive"),
        )
    )
    entropy_numerator = F.ln(F.abs(total)) * F.col("positive.size") - F.col(
        "positive.size_log"
    )
    return wallet_stats.select(
        "proxy_wallet",
        "n_tags",
        "favourite_tag",
        "top_tag",
        or_zero(F.try_divide(entropy_numerator, F.abs(total))).alias("tag_entropy"),
        or_zero(F.try_divide("squares", total * total)).alias("tag_hhi"),
    )


def compute_weekly_trends(trades: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute size, active and new wallets, and the week-over-week size ratio per tag and week."""
    week = F.col("week_start")
    first_week = F.min(week).over(Window.partitionBy("tag", "proxy_wallet"))
    weekly_stats = (
        sum_size_by_tag(
            trades.withColumn("week_start", utc_week("datetime_utc")),
            tags,
            "week_start",
        )
        .withColumn("is_new", week == first_week)
        .groupBy("tag", "week_start")
        .agg(
            from_millionths(F.sum("millionths")).alias("tag_size"),
            F.count("*").alias("n_wallets"),
            F.count_if("is_new").alias("new_wallets"),
        )
    )
    prev_week_window = (
        Window.partitionBy("tag").orderBy(F.unix_date(week)).rangeBetween(-7, -7)
    )
    return weekly_stats.withColumn(
        "size_ratio", F.try_divide("tag_size", F.max("tag_size").over(prev_week_window))
    )


def compute_monthly_drift(trades: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute each wallet's monthly topic mix and its overlap with the previous active month."""
    positive_trades = trades.filter(F.col("trade_size") > 0)
    with_month = positive_trades.withColumn("month_start", utc_month("datetime_utc"))
    month_keys = ["proxy_wallet", "month_start"]
    size, share = F.col("millionths"), F.col("share")
    tag_window = Window.partitionBy("proxy_wallet", "tag").orderBy("month_start")
    # Each tag is compared with the last month in which the wallet traded it. That is the wallet's
    # previous active month if and only if the tag appears in both months.
    by_prev_month = materialize(
        sum_size_by_tag(with_month, tags, "month_start")
        .withColumn("share", size / F.sum(size).over(Window.partitionBy(month_keys)))
        .withColumns(
            {
                "prev_month": F.lag("month_start").over(tag_window),
                "kept": F.least(share, F.lag(share).over(tag_window)),
            }
        )
        .groupBy(*month_keys, "prev_month")
        .agg(
            F.count("*").alias("n_tags"),
            F.sum(share * share).alias("tag_hhi"),
            F.sum("kept").alias("overlap"),
        )
    )
    wallet_window = Window.partitionBy("proxy_wallet").orderBy("month_start")
    overlap = F.when(F.isnotnull("prev_month"), or_zero("overlap"))
    return (
        by_prev_month.groupBy(month_keys)
        .agg(F.sum("n_tags").alias("n_tags"), F.sum("tag_hhi").alias("tag_hhi"))
        .withColumn("prev_month", F.lag("month_start").over(wallet_window))
        .join(
            by_prev_month.drop("n_tags", "tag_hhi"), [*month_keys, "prev_month"], "left"
        )
        .select(
            *month_keys, "n_tags", "tag_hhi", "prev_month", overlap.alias("overlap")
        )
    )


def compute_audience_overlap(
    trades: DataFrame, tags: DataFrame, limit: int = 10
) -> DataFrame:
    """For each tag, find the top `limit` other tags by Jaccard similarity of their trader sets."""
    wallet_markets = trades.select("proxy_wallet", "condition_id").distinct()
    audiences = (
        join_market_tags(wallet_markets, tags).select("tag", "proxy_wallet").distinct()
    )
    top_matches = top_k_similar_sets(audiences.toDF("member", "group"), limit)
    return top_matches.toDF("tag", "overlap_rank", "other_tag", "n_shared", "jaccard")


def find_similar_wallets(
    trades: DataFrame, tags: DataFrame, limit: int = 5
) -> DataFrame:
    """Find each wallet's approximate `limit` nearest neighbours by topic-mix cosine similarity."""
    tag_sizes = sum_size_by_tag(trades.filter(F.col("trade_size") > 0), tags)
    vectors = tag_sizes.select("proxy_wallet", "tag", "millionths")
    return nearest_neighbours(vectors, limit).toDF(
        "proxy_wallet", "similar_wallet", "cosine"
    )
