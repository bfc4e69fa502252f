"""Scalability tests for large, skewed tables: task balance, column pruning and broadcast limits."""

import re
from collections import Counter
from contextlib import ExitStack
from unittest.mock import Mock, patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddslens.analytics import activity, copy_trading, network
from oddslens.maintenance import load_trades_by_day
from oddslens.operators import joins
from oddslens.operators.running import row_number, with_running_aggregates
from oddslens.plans import inputs
from oddslens.plans.activity import trader_activity
from oddslens.plans.ingestion import trade_history_ingest
from oddslens.plans.streams import stream_trade_page_ingest
from oddslens.plans.topics import trader_tag_features
from oddslens.sources import storage
from oddslens.sources.tables import read_table
from tests.building import frame, setting
from tests.comparing import (
    assert_tables_equal,
    get_query_plan,
    to_sorted_rows,
    run_sql,
    sql_of,
)

N_ROWS = 1_200_000


def largest_task_share(df, computed_col):
    task_counts = df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count(computed_col).alias("n")
    )
    return task_counts.agg(F.max("n") / F.sum("n")).first()[0]


@pytest.fixture
def no_coalescing(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.mark.usefixtures("no_coalescing")
@pytest.mark.parametrize("seconds_apart", [0, 7])
def test_skewed_wallet_is_distributed_across_tasks(spark, seconds_apart):
    trades = spark.range(N_ROWS).selectExpr(
        "id AS row_id",
        "'whale' AS proxy_wallet",
        "'m' AS condition_id",
        f"timestamp_seconds(id * {seconds_apart}) AS datetime_utc",
    )
    assert (
        largest_task_share(activity.build_wallet_timelines(trades).rows, "dt_prev")
        < 0.3
    )
    features = to_sorted_rows(
        activity.compute_activity_features(trades), "n_trades", "median_intertrade_s"
    )
    assert features == [(N_ROWS, seconds_apart)]


@pytest.mark.usefixtures("no_coalescing")
def test_median_of_distinct_gaps_is_distributed_and_exact_for_skewed_wallet(spark):
    trades = spark.range(N_ROWS).selectExpr(
        "id AS row_id",
        "'whale' AS proxy_wallet",
        "'m' AS condition_id",
        "timestamp_micros(pmod(xxhash64(id), 100000000000000)) AS datetime_utc",
    )
    assert largest_task_share(activity.count_trade_gaps(trades), "_past_half") < 0.3
    micros = trades.select(F.unix_micros("datetime_utc")).toArrow()[0].to_numpy()
    (features,) = activity.compute_activity_features(trades).collect()
    assert features.median_intertrade_s == np.median(np.diff(np.sort(micros))) / 1e6


@pytest.mark.usefixtures("no_coalescing")
def test_duplicate_rows_are_distributed_across_tasks(spark):
    duplicates = spark.range(N_ROWS).selectExpr("'key' AS key", "0 AS time")
    numbered = with_running_aggregates(
        duplicates, ["key"], ["time"], place=row_number()
    )
    assert largest_task_share(numbered, F.nullif("place", F.lit(0))) < 0.3
    assert to_sorted_rows(numbered.agg(F.count_distinct("place"), F.max("place"))) == [
        (N_ROWS, N_ROWS)
    ]


def test_file_count_scales_with_date_partition_size(spark, tmp_path):
    trades = spark.range(N_ROWS).selectExpr(
        "id AS row_id",
        "'whale' AS proxy_wallet",
        "timestamp_seconds(if(id < 1000, 0, 86400)) AS datetime_utc",
    )
    assert load_trades_by_day(str(tmp_path), trades).read().count() == N_ROWS
    file_counts = Counter(path.parent.name for path in tmp_path.rglob("*.parquet"))
    assert file_counts["date_utc=1970-01-01"] == 1
    assert file_counts["date_utc=1970-01-02"] > 4


def test_large_transactions_link_wallets_without_pairwise_join(spark):
    n_wallets = 100_000
    shared_trades = spark.range(n_wallets).selectExpr(
        "string(id) AS proxy_wallet",
        "explode(array('x', 'y', 'z')) AS transaction_hash",
    )
    extra_rows = [
        (wallet, tx_hash) for wallet in ("7", "friend") for tx_hash in "abc"
    ] + [("guest", "x")]
    trades = shared_trades.union(
        frame(spark, "proxy_wallet string, transaction_hash string", extra_rows)
    )
    clusters = network.clusters(trades).groupBy("cluster_id").count()
    assert to_sorted_rows(clusters) == [("0", n_wallets + 1), ("guest", 1)]
    hops = network.compute_hop_distances(
        trades, frame(spark, "proxy_wallet string", [("friend",)])
    )
    assert to_sorted_rows(hops.groupBy("hops").count()) == [
        (0, 1),
        (1, 1),
        (2, n_wallets - 1),
    ]


@pytest.mark.usefixtures("no_coalescing")
def test_pairs_from_trade_burst_in_sparse_market_are_distributed_across_tasks(spark):
    trades = spark.range(100_000).selectExpr(
        "string(id) AS proxy_wallet",
        "'m' AS condition_id",
        "0 AS outcome_index",
        "'BUY' AS side",
        "timestamp_millis(if(id < 900, id, id * 600000)) AS datetime_utc",
    )
    with patch.object(
        copy_trading, "_count_copies", wraps=copy_trading._count_copies
    ) as count_spy:
        copy_trading.detect_copy_traders(trades, min_markets=1)
    trade_pairs, _ = count_spy.call_args_list[0].args
    assert largest_task_share(trade_pairs, "leader") < 0.3


def test_key_aggregates_support_aqe_skew_join(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(setting(spark, name, value))
        summary = joins.with_key_aggregates(df, ["key"], F.count("*").alias("n")).agg(
            F.max("n"), F.max("text")
        )
        assert summary.collect()[0][0] == 100_000
    assert "skew=true" in get_query_plan(summary)


def test_broadcasts_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    assert "broadcast" in get_query_plan(
        joins.broadcast_if_small(spark.range(10)), "extended"
    )
    assert "broadcast" not in get_query_plan(
        joins.broadcast_if_small(spark.range(11)), "extended"
    )


@pytest.mark.parametrize("job", [trader_activity, trader_tag_features])
def test_feature_jobs_prune_scans_and_avoid_python_udfs(spark, tiny, job):
    plan = get_query_plan(job(spark, tiny))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert "Not(EqualTo(proxy_wallet,))" in plan
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("title|transaction_hash|loaded_at|price", read_schemas)


def test_activity_and_topics_reuse_wallet_market_shuffle(spark, tiny):
    features = inputs.features(spark, tiny)
    features.collect()
    assert "ReusedExchange" in get_query_plan(features)


def test_single_response_file_is_parsed_in_parallel(spark, medium):
    assert largest_task_share(read_table(spark, medium, "trade_pages"), "body") < 0.5
    for job in (trade_history_ingest, stream_trade_page_ingest):
        assert_tables_equal(job(spark, medium), run_sql(sql_of(job), medium))


def test_scratch_and_checkpoint_dirs_use_configured_shared_dir(spark):
    shared_dir = spark.conf.get(storage.CHECKPOINT_DIR_KEY)
    assert storage.create_scratch_dir(spark).startswith(f"{shared_dir}/")
    assert f"{shared_dir}/" in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_dir_raises():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_dir(mock_spark)
