"""Tests for job execution: scans, shuffles, broadcasts and storage of intermediate results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_duckdb
from tests.rows import NAN, make_price_series, random_walk, make_tick, make_ticks_df
from tests.stated_results import REFERENCE_SQL
from tickloom import workspace
from tickloom.jobs.exports import export_market_data
from tickloom.operators.cleaning import usable_ticks, with_date
from tickloom.operators.indicators import technical_indicators
from tickloom.plans import accounts, feeds, indicators, ingest, market
from tickloom.session import override_settings
from tickloom.sources.tables import SCHEMAS


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        with override_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            query(spark, f"{data_root}/sf0.01").explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(market.top_market_cap)
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(price,0.0\).*GreaterThanOrEqual\(timestamp",
        plan,
    )
    assert (
        "ReadSchema: struct<coin:string,price:double,market_cap:double,timestamp:timestamp>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [indicators.technical_indicators, indicators.trade_alerts, feeds.score_sentiment],
)
def test_query_uses_single_shuffle(plan_of, query):
    assert plan_of(query).count("Exchange hashpartitioning") == 1


def test_latest_ticks_are_selected_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial",
        plan_of(market.dashboard_market_panel),
        re.DOTALL,
    )


def test_message_json_is_parsed_once(plan_of):
    assert plan_of(ingest.ingest_lag_quantiles).count("from_json") == 1


@pytest.mark.parametrize(
    "query",
    [indicators.volatility, indicators.trailing_24h_stats, accounts.price_trades_asof],
)
def test_long_series_are_partitioned_by_chunk_without_expensive_joins(
    plan_of, tiny_chunks, query
):
    plan = plan_of(query)
    assert re.search(r"Exchange hashpartitioning\(coin#\d+, _chunk#", plan)
    assert not re.search("NestedLoop|CartesianProduct|SortMergeJoin", plan)


def test_chunked_indicators_scan_table_twice_and_hot_key_three_times(
    spark, tiny_chunks, tmp_path
):
    ticks_df = make_ticks_df(
        spark, random_walk(500, "hot") + make_price_series(range(1, 31), "calm")
    )
    ticks_df.write.partitionBy("coin").parquet(f"{tmp_path}/t")
    read_counts = {coin: spark.sparkContext.accumulator(0) for coin in ("hot", "calm")}

    @F.udf("boolean")
    def track_read(coin, _):
        read_counts[coin].add(1)
        return True

    tracked_df = (
        spark.read.schema(SCHEMAS["ticks"])
        .parquet(f"{tmp_path}/t")
        .where(track_read("coin", "seq"))
    )
    assert len(technical_indicators(tracked_df).collect()) == 530
    assert {coin: count.value for coin, count in read_counts.items()} == {
        "hot": 3 * 500,
        "calm": 2 * 30,
    }


def test_export_reads_each_tick_once_and_leaves_input_unpersisted(
    spark, any_chunks, tmp_path
):
    make_ticks_df(
        spark, random_walk(500, "hot") + make_price_series(range(1, 31), "calm")
    ).write.parquet(f"{tmp_path}/t")
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def track_read(_):
        read_count.add(1)
        return True

    tracked_df = spark.read.parquet(f"{tmp_path}/t").where(track_read("seq"))
    assert export_market_data(tracked_df, f"{tmp_path}/out").count() == 530
    assert read_count.value == 530
    assert not usable_ticks(tracked_df).storageLevel.useDisk


def test_export_matches_indicators_on_invalid_and_duplicate_ticks(
    spark, any_chunks, tmp_path
):
    edge_cases = [
        make_tick(None),
        make_tick(NAN),
        make_tick(1.0, None),
        make_tick(1.0, coin=None),
        make_tick(1.0, coin=""),
        make_tick(1.0, coin="short"),
    ]
    ticks_df = make_ticks_df(
        spark,
        random_walk(300) + edge_cases + [make_tick(2.0, seq=999, sentiment=None)] * 2,
    )
    exported_df = export_market_data(ticks_df, f"{tmp_path}/all")
    assert exported_df.count() == 303
    assert_same_table(
        exported_df, with_date(technical_indicators(usable_ticks(ticks_df)))
    )
    assert export_market_data(ticks_df, f"{tmp_path}/none", coins=["unknown"]).isEmpty()


def test_cached_chunks_shuffle_only_trailing_rows_for_lookback(
    spark, tiny_chunks, capsys
):
    with workspace.cached(make_ticks_df(spark, random_walk(500))) as ticks_df:
        technical_indicators(ticks_df).explain()
    assert re.search(
        r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", capsys.readouterr().out
    )


def test_latest_price_avoids_sort(plan_of):
    assert "Sort" not in plan_of(market.latest_price)


def test_lookup_over_byte_limit_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 100)
    lookup_df = workspace.broadcast_if_small(
        spark.range(2).withColumn("word", F.lit("x" * 51))
    )
    spark.range(9).join(lookup_df, "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, monkeypatch):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in plan_of(market.join_rollup)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    assert "Broadcast" not in plan_of(market.join_rollup)


@pytest.mark.parametrize("query", [market.join_rollup, ingest.upsert_history])
def test_result_matches_reference_when_lookup_exceeds_broadcast_limit(
    spark, data_root, monkeypatch, query
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    data_dir = f"{data_root}/sf0.001"
    assert_same_table(
        query(spark, data_dir), run_duckdb(data_dir, REFERENCE_SQL[query])
    )


def test_workspace_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert workspace.new_workspace_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_workspace_path(make_cluster_session({}), "x")
