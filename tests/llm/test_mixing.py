"""Tests for source mixing: target sizes, recursive quota splitting, and row sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.compare import assert_same_table, column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    with_clashing_columns,
    split_words,
)
from tests.rows import collect_records
from tickloom.llm import mixing
from tickloom.llm.mixing import (
    compute_capped_targets,
    assign_blocks_to_shards,
    sample_mix,
    plan_mix,
    cyclic_weights,
    split_quotas,
)


def test_excess_from_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 10, "b": 30, None: 100, "unweighted": 50, "empty": 0}
    targets = compute_capped_targets(
        sizes, {"a": 5, "b": 2, None: 1, "empty": 9}, total=150, max_epochs=2
    )
    assert targets == {"a": 20, "b": 60, None: 70, "unweighted": 0, "empty": 0}
    assert compute_capped_targets({"a": 1}, {"a": 1}, total=99, max_epochs=2) == {
        "a": 2
    }
    with pytest.raises(ValueError):
        compute_capped_targets(sizes, {"a": -1}, 1, 1)


def test_quota_splits_are_disjoint_and_consistent_across_shard_ranges():
    quotas = np.array([700, 1, 0, 299])
    all_splits = list(split_quotas(quotas, 13, range(13), seed=1))
    _, offsets, counts = map(np.array, zip(*all_splits))
    assert (counts.sum(axis=0) == quotas).all() and set(counts.sum(axis=1)) == {76, 77}
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    np.testing.assert_equal(
        list(split_quotas(quotas, 13, range(5, 8), seed=1)), all_splits[5:8]
    )


def test_shard_block_counts_match_hypergeometric_mean_and_variance():
    block_counts = [
        next(split_quotas(np.array([30, 70]), 5, range(3, 4), seed))[2][0]
        for seed in range(3000)
    ]
    assert np.mean(block_counts) == approx(6, abs=0.15)
    assert np.var(block_counts) == approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_each_block_is_assigned_to_exactly_one_shard(spark):
    assignments = assign_blocks_to_shards(spark, [360, 1, 49], 20, seed=0).collect()
    expected = [
        (i, block) for i, quota in enumerate([360, 1, 49]) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected
    assert set(Counter(row.shard for row in assignments).values()) == {20, 21}


def test_sampled_source_sizes_are_within_half_a_document_of_targets(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "É", "c", None], [8, 1, 3, 3, 3], k=4000)
    sizes = [rng.randint(0, 40) for _ in sources]
    docs = make_documents(spark, ["word " * size for size in sizes], source=sources)
    plan = plan_mix(docs, cyclic_weights(5, 2, 1), total_share=1.5)
    assert [share.source for share in plan.shares] == ["b", "c", "hot", "É", None]
    assert sum(share.target for share in plan.shares) == approx(1.5 * sum(sizes))

    mixed_df = sample_mix(docs, plan, block_size=100, blocks_per_shard=200)
    rows = collect_records(mixed_df, "shard", "position")
    for share in plan.shares:
        sampled_size = sum(
            sizes[row["doc_id"]] for row in rows if row["source"] == share.source
        )
        assert sampled_size == approx(share.target, abs=20)
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
    assert {row["epoch"] for row in rows} == {0, 1}
    for shard in range(rows[-1]["shard"] + 1):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert [row["position"] for row in shard_rows] == list(range(len(shard_rows)))
        assert len({row["source"] for row in shard_rows[:100]}) == 5
    assert (
        plan_mix(docs.repartition(7), cyclic_weights(5, 2, 1), total_share=1.5) == plan
    )
    assert_same_table(
        sample_mix(docs.repartition(7), plan, block_size=100, blocks_per_shard=200),
        mixed_df,
    )


def test_shuffled_order_is_preserved_without_position_column(spark):
    docs = make_documents(spark, ["word"] * 200)
    mixed_df = sample_mix(docs, plan_mix(docs, {None: 1}), block_size=10)
    collected_ids = [row.doc_id for row in mixed_df.select("doc_id").collect()]
    assert collected_ids == column(mixed_df, "doc_id", "position") != [*range(200)]


def test_edge_case_rows_are_included_when_sources_are_fully_sampled(spark):
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id", "nor here"]
    docs = with_clashing_columns(
        make_documents(spark, texts, doc_id=[*range(8), 9, 9, None, None]),
        "shard",
        "epoch",
    )
    plan = plan_mix(docs, {None: 1.0}, total_share=5)
    assert plan.shares[0].size == sum(len(split_words(text)) for text in texts)
    rows = collect_records(sample_mix(docs, plan))
    assert Counter(row["text"] for row in rows) == Counter(texts * 2)
    assert_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = make_documents(spark, texts)
    mixed_df = sample_mix(docs, plan_mix(docs, cyclic_weights(1)))
    assert (
        mixed_df.columns == [*docs.columns, "epoch", "shard", "position"]
        and mixed_df.isEmpty()
    )


def test_too_many_sources_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        plan_mix(make_documents(spark, "abc", source="abc"), {}, size=F.lit(1))
