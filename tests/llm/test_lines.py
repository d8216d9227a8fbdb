"""Tests for line deduplication, checked against a pure-Python reference, and for its LSM-style index."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.rows import collect_records, table
from tickloom.llm.line_index import LineIndex
from tickloom.llm.lines import drop_common_lines, drop_seen_lines


def reference_drop_common_lines(texts):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    def should_keep(line, doc_id):
        return (
            len(normalize(line)) < 20
            or len(ids_by_line[normalize(line)]) < 3
            or doc_id == max(ids_by_line[normalize(line)])
        )

    ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    return [
        [line for line in text.split("\n") if should_keep(line, doc_id)]
        for doc_id, text in enumerate(texts)
    ]


def hashes(spark, doc_id, *values):
    return table(
        spark,
        "hash binary, doc_id bigint",
        [{"hash": bytes([value]), "doc_id": doc_id} for value in values],
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_common_lines_are_kept_only_in_last_document(spark, batches):
    rng = random.Random(1)
    edge_cases = [
        "",
        "x" * 19,
        "y" * 20,
        "😀" * 19,
        "é" * 20,
        "the line of every third text",
        "\xa0" + "z" * 19,
    ]
    formatters = [str, str.upper, "\t {}\r".format, "\x0b{}\x0c".format]

    def make_line():
        rare_line = f"an uncommon líne, number {rng.randrange(250)}"
        return rng.choice(formatters)(rng.choice([rare_line, rng.choice(edge_cases)]))

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(200)
    ]
    rows = collect_records(
        drop_common_lines(make_documents(spark, texts), batches=batches), "doc_id"
    )
    expected = reference_drop_common_lines(texts)
    assert [row["text"] for row in rows] == ["\n".join(lines) for lines in expected]
    assert [row["n_lines"] for row in rows] == [text.count("\n") + 1 for text in texts]
    assert [row["n_lines"] - row["n_dropped"] for row in rows] == [
        len(lines) for lines in expected
    ]


def test_handles_edge_case_rows(spark):
    rare = "a line of only two documents"
    common = "a line of three documents"
    texts = [
        *EDGE_CASE_TEXTS,
        rare,
        rare,
        rare,
        rare,
        f"{common}\nown\n" * 50_000,
        "same id",
        common,
        common,
        common,
        common,
    ]
    ids = [*range(8), 10, 10, 11, None, -(2**63), -(2**63), 21, 21, 2**63 - 1, None]
    docs = with_clashing_columns(
        make_documents(spark, texts, doc_id=ids, n_chars=range(18)), "n_lines"
    )
    rows = collect_records(drop_common_lines(docs), "n_chars")
    assert [row["text"] for row in rows] == [
        *texts[:12],
        "own\n" * 50_000,
        "same id",
        "",
        "",
        common,
        common,
    ]
    assert [row["n_lines"] for row in rows[:3]] == [1, 1, 2]
    assert_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert (
        drop_common_lines(make_documents(spark, []))
        .select("n_lines", "n_dropped")
        .isEmpty()
    )


def test_incremental_deduplication_is_idempotent_on_replay(spark, tmp_path):
    def process_batch(texts, ids):
        deduplicated_df = drop_seen_lines(
            make_documents(spark, texts, doc_id=ids),
            LineIndex(spark, str(tmp_path)),
            min_chars=2,
        )
        return column(deduplicated_df, "text", "doc_id")

    assert process_batch(["aa\nbb\nx", "bb"], [1, 2]) == ["aa\nx", "bb"]
    assert process_batch(["AA\ncc\nx"], [3]) == ["cc\nx"]
    assert process_batch(["aa\nbb\nx", "bb"], [1, 2]) == ["aa\nx", "bb"]


def test_compaction_deduplicates_runs_into_one_file_per_bucket(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fanout=2)
    for _ in range(2):
        index.add(hashes(spark, 1, *range(50)))
    (run,) = index.runs()
    assert len(list(tmp_path.glob(f"{run.name}/*.parquet"))) == run.buckets
    assert index.entries().count() == 50


def test_runs_are_sorted_and_compacted_level_by_level(spark, tmp_path, capsys):
    index_dir = tmp_path / "it's an index"
    (index_dir / "level0_batches0to0_buckets3_0").mkdir(parents=True)
    index = LineIndex(spark, str(index_dir), fanout=2)
    levels = []
    for batch in range(5):
        new_entries_df = index.add(
            hashes(spark, batch, 0, *range(100 - 10 * batch, 110 - 10 * batch))
        )
        assert new_entries_df.count() == 10 + (batch == 0)
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert index.entries().count() == 51 and not [
        tbl for tbl in spark.catalog.listTables() if not tbl.isTemporary
    ]
    for file in index_dir.glob("*/*.parquet"):
        stored_hashes = pq.read_table(file)["hash"].to_pylist()
        assert stored_hashes == sorted(stored_hashes)

    hashes(spark, 9, 1).join(
        new_entries_df.hint("merge"), "hash", "left_anti"
    ).explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1
