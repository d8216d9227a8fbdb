"""Tests for history files, topics, the lake and Parquet tables. Malformed file contents are synthetic."""

import csv
import random
import struct
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_table, column
from tests.rows import (
    INF,
    NAN,
    START,
    at,
    make_price_series,
    collect_records,
    table,
    make_tick,
    make_ticks_df,
)
from tickloom.operators.cleaning import clean_ticks, select_coins, select_dates
from tickloom.operators.messages import parse_ticks
from tickloom.schemas import LAKE_COLUMNS, TICK_FIELDS
from tickloom.session import override_settings
from tickloom.sources import history, topics
from tickloom.sources.files import StoragePath
from tickloom.sources.lake import repartition_for_lake, open_lake, read_lake, write_lake
from tickloom.sources.records import export_records
from tickloom.sources.small_files import SMALL_FILE_BYTES
from tickloom.sources.stored import ParquetTable, IncompleteCommitError

FILES = {
    "plain.csv": "coin,price,timestamp\n alpha ,1,2024-03-09T00:00:00.000001\n\n \n,,\nshort,2\n",
    "order (2).csv": '\N{BYTE ORDER MARK}"price",note,coin\r\n"3","a, ""b""","be""ta"\r\n4,5" nail,,extra\r\n',
    "bad values.csv": "coin,price,market_cap,vol_24h,sentiment,Timestamp\nx,5,n/a,NaN,1.5d,2024-03-09T00:00:00Z",
    "lines.json": '{"coin": "", "price": 6, "sentiment": Infinity}\r\n\n{"price": 99\n{"other": 1}\n{"price": -7}',
    "empty.csv": "",
    "empty.json": "",
    "header.csv": "coin,price\n",
    **dict.fromkeys(
        ["upper.CSV", "old.csv.bak", "notes.txt", "old/nested.csv", "day=1/nested.csv"],
        "price\n99\n",
    ),
}
EXPECTED = [
    {"price": -7},
    {"coin": " alpha ", "price": 1, "timestamp": at(microseconds=1)},
    {"coin": "short", "price": 2},
    {"coin": 'be"ta', "price": 3},
    {"price": 4},
    {"coin": "x", "price": 5},
    {"price": 6},
]


def make_history_files_df(spark, files):
    return table(
        spark,
        "history_files",
        [{"path": p, "modified_at": START, "content": c} for p, c in files.items()],
    )


def collect_non_null_fields(df):
    records = collect_records(df.select(*TICK_FIELDS), "price")
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in records
    ]


@pytest.mark.parametrize("block_bytes", [1, 16, history.BLOCK_BYTES])
def test_read_history_maps_columns_by_per_file_header(spark, tmp_path, block_bytes):
    directory = str(tmp_path / "history files")
    history.restore_directory(make_history_files_df(spark, FILES), directory)
    assert (
        collect_non_null_fields(
            history.read_history(spark, directory, block_bytes=block_bytes)
        )
        == EXPECTED
    )


def test_archived_history_matches_directory_read(spark):
    assert (
        collect_non_null_fields(
            history.read_archived_history(make_history_files_df(spark, FILES))
        )
        == EXPECTED
    )


def test_parses_multiline_quoted_csv_fields(spark):
    files_df = make_history_files_df(
        spark, {"a.csv": 'note,coin,price\n"one\n2,3,4","al\npha",5\n'}
    )
    assert collect_non_null_fields(history.read_archived_history(files_df)) == [
        {"coin": "al\npha", "price": 5}
    ]


@pytest.mark.parametrize("block_bytes", [7, 100])
def test_splits_files_on_record_boundaries(spark, tmp_path, block_bytes):
    rng = random.Random(1)
    coins = [
        "c" + "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "x,5\n"], k=n % 9))
        for n in range(200)
    ]
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [
                [],
                [],
                [],
                [],
                ["two\nlines", "coin", "price"],
                *zip(coins, coins, range(200)),
            ]
        )
    assert (
        column(
            history.read_history(spark, str(tmp_path), block_bytes=block_bytes),
            "coin",
            "price",
        )
        == coins
    )


def test_reads_large_multiline_csv_in_multiple_partitions(spark, tmp_path):
    note = "x" * 250 + '\nphantom,1\n""' + "y" * 250
    (tmp_path / "large.csv").write_text(
        "note,price\n" + "".join(f'"{note}",{n}\n' for n in range(1, 70_001))
    )
    df = history.read_history(spark, str(tmp_path))
    assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert df.agg(F.count("*"), F.sum("price")).first() == (70_000, sum(range(70_001)))


def test_restore_directory_prevents_hidden_files_and_path_traversal(spark, tmp_path):
    names = [
        "_first.csv",
        ".second.csv",
        "a:b.csv",
        "100%.csv",
        "[x]*.csv",
        "../escaped.csv",
        "/rooted.csv",
    ]
    history.restore_directory(
        make_history_files_df(spark, dict.fromkeys(names, "price\n1")),
        str(tmp_path / "history"),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["history"]
    assert history.read_history(spark, str(tmp_path / "history")).count() == 5
    with pytest.raises(FileExistsError):
        history.restore_directory(
            make_history_files_df(spark, {}), str(tmp_path / "history")
        )


def test_ticks_round_trip_through_topic(spark, tmp_path):
    ticks_df = make_ticks_df(
        spark, [make_tick(0.1 + 0.2, at(microseconds=7)), make_tick(-1.0, None, None)]
    ).select(*TICK_FIELDS)
    topic = topics.open_topic(str(tmp_path))
    for _ in range(2):
        topics.publish_ticks(ticks_df, topic)
    assert_same_table(
        parse_ticks(topic.read(spark)).select(*TICK_FIELDS), ticks_df.union(ticks_df)
    )


def test_kafka_url_parsing_and_record_conversion(spark):
    assert topics.open_topic("kafka://a:9092,b:9092/ticks") == topics.KafkaTopic(
        "a:9092,b:9092", "ticks"
    )
    with pytest.raises(ValueError):
        topics.open_topic("kafka://a:9092")
    kafka_records = [
        {"partition": partition, "offset": offset}
        for offset in (0, 1)
        for partition in (0, 2)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = topics.from_kafka_records(table(spark, schema, kafka_records))
    assert messages_df.dtypes == table(spark, "tick_messages", []).dtypes
    assert column(messages_df, "topic_partition") == [0, 2, 0, 2]


@pytest.mark.parametrize(
    "coins",
    [
        ["007"],
        ["a/b=7%", "o'x", "pad ", "Ünï", "*", None],
        ["x" * 300, "é" * 130, "/" * 90, "plain"],
        ["__HIVE_DEFAULT_PARTITION__", "a\x00b"],
    ],
    ids=["digits", "escaped", "long", "reserved"],
)
def test_coin_names_round_trip_through_lake(spark, tmp_path, coins):
    ticks_df = clean_ticks(
        make_ticks_df(
            spark,
            [
                make_tick(1.0, timestamp, coin)
                for coin in coins
                for timestamp in (at(microseconds=1), None)
            ],
        )
    )
    write_lake(ticks_df, str(tmp_path))
    assert_same_table(read_lake(spark, str(tmp_path)), ticks_df)
    assert select_coins(read_lake(spark, str(tmp_path)), coins[:1]).count() == 2


@pytest.fixture
def untuned(spark):
    """Return a new session with the Parquet output timestamp type unset."""
    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    return session


def test_lake_dictionary_encodes_only_low_cardinality_columns(untuned, tmp_path):
    write_lake(
        clean_ticks(make_ticks_df(untuned, make_price_series(range(1, 101)))),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("date=*/coin=*/*")
    (row_group,) = pq.read_metadata(file).to_dict()["row_groups"]
    columns = {chunk["path_in_schema"]: chunk for chunk in row_group["columns"]}
    assert columns["timestamp"]["physical_type"] == "INT64"
    assert [
        columns[name]["has_dictionary_page"]
        for name in ("seq", "timestamp", "sentiment")
    ] == [False, False, True]
    assert untuned.conf.get("parquet.page.size", None) is None


def test_appends_edge_case_and_duplicate_ticks_to_legacy_encoded_lake(
    untuned, tmp_path
):
    edge_cases = [
        make_tick(1.0, None),
        make_tick(2.0, coin=None),
        make_tick(3.0, coin=""),
        make_tick(4.0, START.replace(year=1400)),
    ]
    edge_cases += [
        make_tick(
            5e-324,
            at(microseconds=1),
            sentiment=NAN,
            vol_24h=INF,
            market_cap=None,
            seq=7,
        )
    ] * 2
    ticks_df = clean_ticks(make_ticks_df(untuned, edge_cases)).select(*LAKE_COLUMNS)
    legacy_conf = {
        "spark.sql.parquet.outputTimestampType": "INT96",
        "parquet.enable.dictionary#timestamp": "true",
    }
    with override_settings(untuned, legacy_conf):
        write_lake(ticks_df, str(tmp_path))
    for batch_df in (ticks_df, ticks_df.limit(0)):
        write_lake(batch_df, str(tmp_path))
    parquet_fields = [
        field
        for file in tmp_path.glob("date=*/coin=*/*")
        for field in pq.read_metadata(file).schema
    ]
    assert {
        field.physical_type for field in parquet_fields if field.name == "timestamp"
    } == {"INT96", "INT64"}
    lake_df = read_lake(untuned, str(tmp_path))
    assert (
        lake_df.count() == 12 and lake_df.exceptAll(ticks_df.union(ticks_df)).isEmpty()
    )


def test_coin_and_date_filters_prune_partitions(spark, tmp_path):
    rows = [
        make_tick(1.0, at(days=day), coin)
        for day in range(4)
        for coin in ("alpha", "beta")
    ]
    write_lake(clean_ticks(make_ticks_df(spark, rows)), str(tmp_path))
    for file in [
        *tmp_path.glob("*/coin=beta/*.parquet"),
        *tmp_path.glob("date=2024-03-09/*/*.parquet"),
    ]:
        file.write_bytes(b"not Parquet")
    filtered_df = select_coins(read_lake(spark, str(tmp_path)), ["alpha", "unknown"])
    assert column(
        select_dates(filtered_df, date(2024, 3, 10), date(2024, 3, 11)), "seq"
    ) == [3, 5]


def test_lake_detects_corruption_without_checksum_files(spark, tmp_path):
    with override_settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        write_lake(
            clean_ticks(
                make_ticks_df(spark, [make_tick(1.0), make_tick(2.5), make_tick(4.0)])
            ),
            str(tmp_path),
        )
    (file,) = tmp_path.glob("date=*/coin=*/*")
    # Simulate data corruption.
    file.write_bytes(
        file.read_bytes().replace(struct.pack("<d", 2.5), struct.pack("<d", 3.5))
    )
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        read_lake(spark, str(tmp_path)).collect()
    _, read_days = open_lake(spark, str(tmp_path))
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        read_days(F.lit(True)).collect()


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS"])
def test_read_days_matches_filtered_lake_for_small_and_large_files(
    spark, tmp_path, encoding
):
    rows = [
        make_tick(1.0, coin=coin)
        for coin in ("007", "7", "a/b=c %41", "__x", "x" * 300, None)
    ]
    rows += [
        make_tick(2.0, None),
        make_tick(3.0, START.replace(year=1400)),
        make_tick(4.0, at(days=1)),
        make_tick(5.0, coin="busy"),
    ]
    copies = F.explode(
        F.sequence(
            F.lit(1), F.when(F.col("coin").isin("busy", "7"), 120_000).otherwise(1)
        )
    )
    price = F.when(F.col("coin") == "busy", F.sqrt("copy")).otherwise(F.col("price"))
    with override_settings(spark, {"spark.sql.parquet.outputTimestampType": encoding}):
        write_lake(
            clean_ticks(
                make_ticks_df(spark, rows)
                .withColumn("copy", copies)
                .withColumn("price", price)
            ),
            str(tmp_path),
        )
    assert (
        sum(file.stat().st_size > SMALL_FILE_BYTES for file in tmp_path.glob("*/*/*"))
        == 1
    )
    for file in tmp_path.glob("date=2024-03-10/*/*"):
        file.write_bytes(b"corrupted for the test")
    lake_df, read_days = open_lake(spark, str(tmp_path))
    date_filter = ~F.col("date").eqNullSafe(date(2024, 3, 10))
    assert read_days(date_filter).dtypes == lake_df.dtypes
    assert (
        read_days(date_filter).count() == 240_007
        and read_days(date_filter).exceptAll(lake_df.where(date_filter)).isEmpty()
    )


@pytest.mark.parametrize("folders", [["date"], ["date", "coin"]])
def test_read_days_handles_missing_columns(spark, tmp_path, folders):
    ticks_df = clean_ticks(
        make_ticks_df(
            spark, [make_tick(1.0, coin="007"), make_tick(2.0, at(days=1), coin="007")]
        )
    )
    ticks_df.drop("vol_24h").write.partitionBy(*folders).parquet(str(tmp_path / "lake"))
    lake_df, read_days = open_lake(spark, str(tmp_path / "lake"))
    assert sorted(read_days(F.lit(True)).collect()) == sorted(lake_df.collect())


def test_open_lake_decodes_paths_and_prunes_files_without_partition_discovery(
    spark, tmp_path, capsys
):
    coins = [
        "007",
        "a+b",
        "a+b c",
        "a/b=c %41",
        "%2B",
        "?#*[{:",
        "\u00e9\u00a0\U0001f600\n",
        "__x",
        None,
    ]
    rows = [make_tick(1.0, coin=coin) for coin in coins] + [make_tick(2.0, None)]
    path = str(tmp_path / "a lake")
    write_lake(clean_ticks(make_ticks_df(spark, rows)), path)
    lake_df, read_days = open_lake(spark, path)
    expected = sorted(read_lake(spark, path).collect())
    assert (
        sorted(lake_df.collect())
        == sorted(read_days(F.lit(True)).collect())
        == expected
    )
    for file in tmp_path.glob("*/*/coin=007/*"):
        file.write_bytes(b"corrupted for the test")
    filtered_df = select_coins(lake_df, ["a+b c", "__x"])
    assert column(filtered_df, "coin") == ["a+b c", "__x"]
    filtered_df.explain()
    assert capsys.readouterr().out.count("PartitionFilters: []") == 2


def test_precreates_partition_directories_that_need_no_escaping(spark, tmp_path):
    def get_directory_modes(lake_path):
        return {
            str(directory.relative_to(lake_path)): directory.stat().st_mode
            for directory in lake_path.rglob("*/")
        }

    ticks_df = clean_ticks(
        make_ticks_df(
            spark,
            [
                make_tick(1.0, coin=coin)
                for coin in ("007", "__x", "a/b=c", "../..", "a:b", None)
            ],
        )
    )
    assert (
        len(
            repartition_for_lake(
                ticks_df, folders_at=str(tmp_path / "a head")
            ).collect()
        )
        == 6
    )
    write_lake(ticks_df, str(tmp_path / "written"))
    precreated_dirs = get_directory_modes(tmp_path / "a head")
    assert sorted(precreated_dirs) == [
        "date=2024-03-09",
        "date=2024-03-09/coin=007",
        "date=2024-03-09/coin=__odd__",
    ]
    assert precreated_dirs.items() <= get_directory_modes(tmp_path / "written").items()


@pytest.mark.parametrize("name", ["", "missing"])
def test_empty_or_missing_lake_has_columns_but_no_rows(spark, tmp_path, name):
    lake_df = read_lake(spark, str(tmp_path / name))
    assert tuple(lake_df.columns) == LAKE_COLUMNS and lake_df.isEmpty()


def test_export_records_preserves_nulls_and_rejects_existing_path(spark, tmp_path):
    ticks_df = make_ticks_df(
        spark, [make_tick(1 / 3, at(microseconds=1), sentiment=None)]
    )
    assert_same_table(export_records(ticks_df, str(tmp_path / "out")), ticks_df)
    assert '"sentiment":null' in "".join(
        map(Path.read_text, tmp_path.glob("out/*.json"))
    )
    with pytest.raises(PySparkException):
        export_records(ticks_df, str(tmp_path / "out"))


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "part string, key int, value int")


def read_stored_values(spark, path):
    return sorted(row.value for row in spark.read.parquet(str(path)).collect())


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    parquet_table = ParquetTable(spark, str(tmp_path / "table"), ["part"])
    parquet_table.write(
        make_key_value_df(
            spark, ("a", 1, 1), ("b/[c]", 1, 1), (None, None, 1), (None, 2, 1)
        )
    )
    original_files = parquet_table.read().inputFiles()
    parquet_table.upsert(
        make_key_value_df(spark, ("a", 2, 2), (None, None, 2)), ["part", "key"]
    )
    result_df = spark.read.parquet(parquet_table.path).select("part", "key", "value")
    assert_same_table(
        result_df,
        make_key_value_df(
            spark,
            ("a", 1, 1),
            ("a", 2, 2),
            ("b/[c]", 1, 1),
            (None, None, 2),
            (None, 2, 1),
        ),
    )
    assert len(set(original_files) & set(result_df.inputFiles())) == 1


def test_upsert_backs_up_externally_written_files(spark, tmp_path):
    table_path = tmp_path / "table"
    make_key_value_df(spark, ("a", 1, 0)).write.partitionBy("part").parquet(
        str(table_path)
    )
    for value in range(1, 5):
        if value == 4:
            (table_path / "part=a" / "_note").write_text("left here by someone else")
        ParquetTable(spark, str(table_path), ["part"]).upsert(
            make_key_value_df(spark, ("a", 1, value)), ["part", "key"]
        )
    assert read_stored_values(spark, table_path) == [4]
    assert [
        read_stored_values(spark, backup_path)
        for backup_path in sorted(tmp_path.glob("table.changes/*/old"))
    ] == [[0], [3]]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    parquet_table = ParquetTable(spark, str(tmp_path / "table"), ["part"])
    parquet_table.write(make_key_value_df(spark, ("a", 1, 1)))
    with pytest.raises(Exception, match="stopped"):
        parquet_table.write(
            parquet_table.read().withColumn(
                "value", F.raise_error(F.lit("stopped")).cast("int")
            )
        )
    assert parquet_table.read().collect() == [("a", 1, 1)]
    parquet_table.write(make_key_value_df(spark))
    assert (
        parquet_table.read().dtypes == make_key_value_df(spark).dtypes
        and parquet_table.read().isEmpty()
    )


@pytest.mark.parametrize("moves", range(7))
def test_interrupted_merge_applies_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, moves
):
    def run_merge():
        unapplied_df = parquet_table.unapplied(
            make_key_value_df(spark, ("a", 2, 2), ("b", 3, 3)), ["key"]
        )
        parquet_table.merge(
            unapplied_df,
            lambda existing_df, new_df: existing_df.union(new_df),
            receipts=unapplied_df.select("key"),
        )

    def move_or_fail(source, target):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(source, target)

    parquet_table = ParquetTable(spark, str(tmp_path / "t"), ["part"])
    original_move = StoragePath.move_to
    remaining_moves = iter(range(moves))
    parquet_table.write(make_key_value_df(spark, ("a", 0, 0), ("b", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", move_or_fail)
        run_merge()
    if moves:
        with pytest.raises(IncompleteCommitError):
            parquet_table.read()
    run_merge()
    assert read_stored_values(spark, parquet_table.path) == [0, 1, 2, 3]
