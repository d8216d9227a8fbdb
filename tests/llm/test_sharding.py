"""Tests for sharding by extendible hashing: size limits, minimal splits, growth, lookups and write/read round trips."""

import random
from collections import Counter

from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.rows import collect_records
from tickloom.llm.sharding import find_rows, read_shards, shard_documents, write_shards


def random_texts(count):
    rng = random.Random(1)
    return ["é" * rng.randint(0, 50) for _ in range(count)]


def shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += len((row["text"] or "").encode())
    return sizes


def test_shards_respect_size_limit_and_only_oversized_buckets_are_split(spark):
    sharding = shard_documents(make_documents(spark, random_texts(600)), max_bytes=120)
    sizes = shard_sizes(collect_records(sharding.rows))
    assert max(sizes.values()) <= 120 and max(map(len, sizes)) > 12
    for shard in sizes:
        assert (
            sum(size for other, size in sizes.items() if other.startswith(shard[:-1]))
            > 120
        )
        assert sum(other.startswith(shard) for other in sizes) == 1
    manifest = collect_records(sharding.manifest)
    assert {row["shard"]: row["n_bytes"] for row in manifest} == sizes
    assert sum(row["n_rows"] for row in manifest) == 600


def test_adding_rows_only_splits_existing_shards(spark):
    rows_before, rows_after = (
        collect_records(
            shard_documents(make_documents(spark, random_texts(n)), 2000).rows, "doc_id"
        )
        for n in (300, 330)
    )
    assert all(
        new["shard"].startswith(old["shard"])
        for old, new in zip(rows_before, rows_after)
    )
    assert (
        0
        < sum(new["shard"] != old["shard"] for old, new in zip(rows_before, rows_after))
        < 300
    )


def test_shards_round_trip_and_lookup_reads_single_shard(spark, tmp_path):
    docs = make_documents(spark, random_texts(200))
    write_shards(shard_documents(docs, max_bytes=3000), str(tmp_path))
    stored = read_shards(spark, str(tmp_path))
    assert_same_table(stored.rows.drop("shard"), docs)
    (expected_row,) = stored.rows.where("doc_id = 7").collect()
    for file in tmp_path.glob("data/*/*.parquet"):
        if file.parent.name != f"shard={expected_row.shard}":
            file.write_bytes(b"corrupted for the test")
    assert find_rows(stored, 7).collect() == [expected_row]


def test_hot_key_overflows_and_oversized_row_gets_own_shard(spark):
    texts = [*EDGE_CASE_TEXTS, *["repeated row"] * 90]
    doc_ids = [*range(8), *[9] * 60, *[None] * 30]
    sharding = shard_documents(
        with_clashing_columns(make_documents(spark, texts, doc_id=doc_ids), "shard"),
        max_bytes=100,
    )
    rows = collect_records(sharding.rows)
    sizes = shard_sizes(rows)
    row_counts = Counter(row["shard"] for row in rows)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        zip(doc_ids, texts)
    )
    assert [row_counts[shard] for shard, size in sizes.items() if size > 100] == [1, 1]
    assert {
        row["shard"]: row["n_rows"] for row in collect_records(sharding.manifest)
    } == row_counts
    assert [find_rows(sharding, doc_id).count() for doc_id in (9, None, 404)] == [
        60,
        30,
        0,
    ]
    assert_columns_preserved(rows)


def test_handles_empty_input(spark, tmp_path):
    write_shards(shard_documents(make_documents(spark, [])), str(tmp_path))
    stored = read_shards(spark, str(tmp_path))
    assert stored.rows.select("doc_id", "shard").isEmpty() and stored.manifest.isEmpty()
