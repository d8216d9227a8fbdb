"""Tests for batch job output, idempotency and recovery from interruption."""

import gzip
import json
import logging
import os
import re
import shutil
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_table, column
from tests.rows import (
    START,
    at,
    make_forum_response,
    make_price_series,
    random_walk,
    collect_records,
    table,
    make_tick,
    make_ticks_df,
    make_trade,
)
from tickloom.jobs import compaction, exports, merges, publishing, rollups
from tickloom.operators.cleaning import clean_ticks
from tickloom.operators.messages import parse_ticks
from tickloom.operators.rollups import agg_1h, agg_24h
from tickloom.session import override_settings
from tickloom.sources.files import StoragePath
from tickloom.sources.lake import read_lake, write_lake
from tickloom.sources.stored import ParquetTable
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.topics import FolderTopic


def append(spark, lake_path, rows):
    write_lake(clean_ticks(make_ticks_df(spark, rows)), str(lake_path))


def files_per_coin(lake_path):
    return Counter(
        file.parent.name.removeprefix("coin=") for file in lake_path.rglob("*.parquet")
    )


def read_parquet_prices(spark, lake_path):
    """Return the sorted prices from all Parquet files under ``lake_path``, bypassing tickloom's readers."""
    return column(
        spark.read.parquet(str(lake_path), recursiveFileLookup=True), "price", "price"
    )


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in directory.glob("*.json")
        for line in file.read_text().splitlines()
    ]


def stop(*_):
    raise InterruptedError


def test_backfill_publishes_hidden_files(spark, tmp_path):
    (tmp_path / "_a.csv").write_text("price\n1")
    (tmp_path / ".b.json").write_text('{"price": 2}')
    topic = FolderTopic(str(tmp_path / "topic"))
    publishing.backfill(spark, str(tmp_path), topic)
    assert column(parse_ticks(topic.read(spark)), "price", "price") == [1, 2]


def test_rollup_rebuild_overwrites_existing_rows(spark, tmp_path):
    warehouse = str(tmp_path)
    for price in (1.0, 3.0):
        append(spark, rollups.get_lake_path(warehouse), [make_tick(price)])
        rollups.build_rollups(spark, warehouse)
    append(spark, rollups.get_lake_path(warehouse), [make_tick(8.0)])
    lake_df = read_lake(spark, rollups.get_lake_path(warehouse))
    statement = "SELECT rolling_avg_24h, ticks FROM agg_24h"
    assert rollups.run_sql(lake_df, statement, warehouse=warehouse).collect() == [
        (2, 2)
    ]
    assert rollups.run_sql(lake_df, statement).collect() == [(4, 3)]
    for name in ("agg_1h", "agg_24h"):
        assert spark.read.parquet(
            str(tmp_path / name), recursiveFileLookup=True
        ).select("ticks").collect() == [(2,)]


@pytest.mark.parametrize("view", ["agg_1h", "agg_24h"])
def test_date_filter_on_derived_view_prunes_lake_partitions(
    spark, tmp_path, capsys, view
):
    append(spark, tmp_path, [make_tick(1.0)])
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        rollups.run_sql(
            read_lake(spark, str(tmp_path)),
            f"SELECT * FROM {view} WHERE date >= '2024-03-10'",
        ).explain()
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", capsys.readouterr().out)
    assert filters and all(">= 2024-03-10" in predicates for predicates in filters)


def test_run_sql_handles_parameters_invalid_queries_and_empty_views(spark, tmp_path):
    ticks_df = clean_ticks(make_ticks_df(spark, [make_tick(1.0, coin="o'x")]))
    statement = "SELECT seq FROM raw_crypto WHERE coin = :coin"
    assert rollups.run_sql(ticks_df, statement, {"coin": "o'x"}).count() == 1
    assert rollups.run_sql(ticks_df, statement, {"coin": "' OR ''='"}).isEmpty()
    with pytest.raises(AnalysisException):
        rollups.run_sql(ticks_df, "SELECT nothing FROM agg_1h")
    for view in ("raw_crypto", "agg_1h", "agg_24h"):
        empty_df = rollups.run_sql(
            read_lake(spark, str(tmp_path)),
            f"SELECT * FROM {view}",
            warehouse=str(tmp_path),
        )
        assert (
            empty_df.isEmpty()
            and empty_df.dtypes
            == rollups.run_sql(ticks_df, f"SELECT * FROM {view}").dtypes
        )


def test_hourly_rollup_refresh_is_idempotent(spark, tmp_path):
    def refresh(rows):
        result_df = rollups.refresh_hourly_rollup(
            make_ticks_df(spark, rows), str(tmp_path)
        )
        return [row[2:] for row in result_df.orderBy("window_start_1h").collect()]

    assert refresh([make_tick(1.0), make_tick(5.0, at(days=1))]) == [
        (1, 1, "inserted"),
        (1, 5, "inserted"),
    ]
    late_ticks = [make_tick(4.0), make_tick(4.0), make_tick(7.0, at(days=-30))]
    assert refresh(late_ticks) == [
        (1, 7, "inserted"),
        (3, 3, "updated"),
        (1, 5, "unchanged"),
    ]
    assert refresh(late_ticks) == [
        (1, 7, "unchanged"),
        (3, 3, "unchanged"),
        (1, 5, "unchanged"),
    ]


def test_overlapping_out_of_order_loads_match_full_rollup_rebuild(spark, tmp_path):
    ticks_df = make_ticks_df(
        spark,
        [make_tick(float(price), at(hours=price % 5 * 12)) for price in range(1, 31)],
    )
    write_lake(
        clean_ticks(ticks_df.where("seq <= 5")), rollups.get_lake_path(str(tmp_path))
    )
    rollups.build_rollups(spark, str(tmp_path))
    for batch_filter in ("seq > 20", "seq BETWEEN 6 AND 12", "seq BETWEEN 10 AND 25"):
        rollups.refresh_hourly_rollup(ticks_df.where(batch_filter), str(tmp_path))
    assert_same_table(
        spark.read.parquet(str(tmp_path / "agg_1h")).drop("date"), agg_1h(ticks_df)
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "agg_24h")).drop("date"), agg_24h(ticks_df)
    )


def test_interrupted_history_upsert_can_be_retried(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    archive_df = make_ticks_df(
        spark,
        [
            make_tick(9.0),
            make_tick(1.0),
            make_tick(2.0, at(hours=1)),
            make_tick(3.0, at(days=1)),
        ],
    )
    merges.write_latest_ticks(archive_df, path)
    (unchanged_file,) = tmp_path.glob("date=2024-03-10/*.parquet")
    revisions = [
        make_tick(8.0, modified_at=START),
        make_tick(4.0, modified_at=at(days=1)),
        make_tick(5.0, modified_at=at(days=1)),
    ]
    revisions += [
        make_tick(-1.0, modified_at=at(days=2)),
        make_tick(2.0, at(hours=1), modified_at=START),
    ]
    revisions.append(make_tick(6.0, at(hours=2), modified_at=START))
    history_df = table(spark, f"{SCHEMAS['ticks']}, modified_at timestamp", revisions)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "create", stop)
        merges.upsert_history(history_df, path)
    assert column(ParquetTable(spark, path).read(), "price", "timestamp") == [1, 2, 3]

    first_run, second_run = (
        collect_records(merges.upsert_history(history_df, path), "timestamp")
        for _ in range(2)
    )
    assert [row["action"] for row in first_run] == [
        "updated",
        "unchanged",
        "inserted",
        "unchanged",
    ]
    assert [(row["price"], row["action"]) for row in second_run] == [
        (price, "unchanged") for price in (5, 2, 6, 3)
    ]
    assert unchanged_file.exists()


def test_post_archive_upsert_is_independent_of_batching_and_order(spark, tmp_path):
    original = {"permalink": "/p", "title": "first", "selftext": "text"}
    edited = {"permalink": "/p"}
    responses = [
        make_forum_response(5, [original, {"title": "no link"}]),
        make_forum_response(1, [original, edited], at(hours=1)),
    ]

    def upsert(path, rows):
        return merges.upsert_post_archive(
            table(spark, "post_responses", rows), str(path)
        )

    single_batch_df = upsert(tmp_path / "whole", responses)
    assert [list(row.values())[2:] for row in collect_records(single_batch_df)] == [
        [None, "", None, START, at(hours=1), 2]
    ]
    upsert(tmp_path / "split", responses[1:])
    upsert(tmp_path / "split", responses)
    assert_same_table(upsert(tmp_path / "split", responses[:1]), single_batch_df)

    (first_day_file,) = tmp_path.glob("split/*/*.parquet")
    assert (
        upsert(
            tmp_path / "split",
            [make_forum_response(9, [{"permalink": "/new"}], at(days=3))],
        ).count()
        == 2
    )
    assert first_day_file.exists()


def test_compaction_preserves_rows_and_merges_small_files(spark, tmp_path):
    lake_path = tmp_path / "lake"
    null_partition = "__HIVE_DEFAULT_PARTITION__"
    for _ in range(4):
        append(
            spark,
            lake_path,
            make_price_series(range(1, 41))
            + [make_tick(1.0, coin="007"), make_tick(1.0, None, None)],
        )
    expected = read_lake(spark, str(lake_path)).toArrow()
    compaction.compact_lake(spark, str(lake_path), before=START.date())
    assert files_per_coin(lake_path) == {"alpha": 4, "007": 4, null_partition: 4}
    compaction.compact_lake(spark, str(lake_path), rows_per_file=100)
    file_counts = files_per_coin(lake_path)
    assert file_counts.pop("alpha") <= 2 and file_counts == {
        "007": 1,
        null_partition: 1,
    }
    assert_same_table(read_lake(spark, str(lake_path)), expected)
    shutil.copytree(lake_path, tmp_path / "copy", copy_function=shutil.copyfile)
    assert_same_table(read_lake(spark, str(tmp_path / "copy")), expected)


def test_compaction_includes_later_appends_regardless_of_mtime(spark, tmp_path):
    lake_path = tmp_path / "lake"
    for _ in range(2):
        append(spark, lake_path, [make_tick(1.0), make_tick(2.0, at(days=1), "beta")])
    compaction.compact_lake(spark, str(lake_path))
    (unchanged_file,) = lake_path.glob("*/coin=beta/*.parquet")
    append(spark, lake_path, [make_tick(4.0)])
    for file in lake_path.rglob("*.parquet"):
        os.utime(file, (0, 0))
    assert read_lake(spark, str(lake_path)).count() == 5
    for _ in range(2):
        compaction.compact_lake(spark, str(lake_path))
    assert (
        files_per_coin(lake_path) == {"alpha": 1, "beta": 1} and unchanged_file.exists()
    )
    assert read_parquet_prices(spark, lake_path) == [1, 1, 2, 2, 4]


def test_compaction_loses_no_data_on_interruption_or_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    lake_path = tmp_path / "lake"
    real_replace = ParquetTable.replace_partitions
    real_move = StoragePath.move_to
    for price in (1.0, 2.0):
        append(spark, lake_path, [make_tick(price)])

    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        patch.setattr(
            ParquetTable,
            "replace_partitions",
            lambda self, df, check: real_replace(self, df.limit(1), check),
        )
        compaction.compact_lake(spark, str(lake_path))
    assert files_per_coin(lake_path) == {"alpha": 2}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            StoragePath,
            "move_to",
            lambda src, dst: (
                stop() if "/lake/" in dst.qualified else real_move(src, dst)
            ),
        )
        compaction.compact_lake(spark, str(lake_path))
    compaction.compact_lake(spark, str(lake_path))
    assert files_per_coin(lake_path) == {"alpha": 1} and read_parquet_prices(
        spark, lake_path
    ) == [1, 2]


def test_market_data_export_has_consistent_schema(spark, tmp_path):
    ticks_df = make_ticks_df(
        spark,
        make_price_series(range(1, 25))
        + [make_tick(1.0, coin="short", vol_24h=None), make_tick(1.0, coin="other")],
    )
    exported_df = exports.export_market_data(
        ticks_df, str(tmp_path / "some"), ["alpha", "short"]
    )
    assert len({tuple(record) for record in read_json_lines(tmp_path / "some")}) == 1
    assert exported_df.where("coin = 'short'").select(
        "vol_24h", "date", "rsi"
    ).collect() == [(0, date(2024, 3, 9), None)]
    assert exports.export_market_data(
        ticks_df, str(tmp_path / "none"), ["unknown"]
    ).isEmpty()


def test_portfolio_export_includes_holdings(spark, tmp_path):
    accounts_df = table(
        spark,
        "accounts",
        [{"account_id": 1, "initial_balance": 100.0}, {"account_id": 2}],
    )
    trades_df = table(spark, "trades", [make_trade(1, "BUY", 2, 10)])
    exports.export_portfolios(
        trades_df,
        accounts_df,
        make_ticks_df(spark, make_price_series([10])),
        str(tmp_path / "out"),
    )
    holdings = {
        record["account_id"]: record["holdings"]
        for record in read_json_lines(tmp_path / "out")
    }
    assert holdings == {
        1: [
            {
                "coin": "alpha",
                "amount": 2,
                "latest_price": 10,
                "value": 20,
                "allocation": 20,
            }
        ],
        2: [],
    }


@pytest.mark.parametrize("export", [exports.export_market_data, exports.export_candles])
def test_compressed_exports_preserve_records_at_under_half_the_size(
    spark, tmp_path, export
):
    ticks_df = make_ticks_df(spark, random_walk(300))
    assert_same_table(
        export(ticks_df, str(tmp_path / "packed")),
        export(ticks_df, str(tmp_path / "plain"), compress=False),
    )
    compressed = b"".join(
        file.read_bytes() for file in tmp_path.glob("packed/*.json.gz")
    )
    uncompressed = b"".join(file.read_bytes() for file in tmp_path.glob("plain/*.json"))
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert 0 < len(compressed) < len(uncompressed) / 2
