"""Tests for the built-in corpus queries on the sample tables, checked against reference SQL or expected invariants."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pytest
from pytest import approx

from tests.compare import assert_same_table
from tests.llm.corpus import split_words
from tickloom.llm import queries, queries_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def to_pandas_by_doc_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.substring_dedup, queries_sql.SUBSTRING_DEDUP, id="substrings"
        ),
        pytest.param(
            queries.embedding_dedup, queries_sql.COSINE_GROUPS, id="embeddings"
        ),
        pytest.param(
            queries.minhash_dedup, queries_sql.JACCARD_GROUPS, id="near-duplicates"
        ),
        pytest.param(queries.line_dedup, queries_sql.LINE_DEDUP, id="lines"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_table(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


def test_source_mix_meets_target_sizes(spark, data_dir, docs):
    mix = to_pandas_by_doc_id(queries.source_mix(spark, data_dir))
    assert mix["size"].tolist() == [len(split_words(text)) for text in docs["text"]]
    assert (mix["taken"] <= 2 * mix["size"]).all()
    by_source = mix.groupby("source")
    assert (by_source["size"].sum() == by_source["source_size"].first()).all()
    assert by_source["target"].first().sum() == approx(1.5 * mix["size"].sum())
    assert (
        (by_source["taken"].sum() - by_source["target"].first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, docs):
    result = to_pandas_by_doc_id(queries.language_id(spark, data_dir))
    assert result["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.index
    ]
    assert (result["lang_pred"] == docs["lang"])[result["held_out"]].mean() > 0.99
    assert result["score"].between(0, 1).all()


def test_quality_scores_are_accurate_on_held_out_documents(spark, data_dir, docs):
    result = to_pandas_by_doc_id(queries.quality_scores(spark, data_dir))
    assert result["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.index
    ]
    held_out = pd.read_parquet(f"{data_dir}/labels.parquet").join(
        result[result["held_out"]], "doc_id", "inner"
    )
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() > 0.9
    assert ((held_out["score"] - held_out["quality"]) ** 2).mean() < 0.03


def test_hash_shards_contain_all_documents(spark, data_dir, docs):
    result = to_pandas_by_doc_id(queries.hash_shards(spark, data_dir))
    assert result["text_sha256"].tolist() == [
        hashlib.sha256(text.encode()).hexdigest() for text in docs["text"]
    ]
    assert (
        result.groupby("shard")["n_bytes"].transform("sum") == result["shard_bytes"]
    ).all()


def test_sequence_packing_has_low_padding_overhead(spark, data_dir, docs):
    pieces = to_pandas_by_doc_id(queries.sequence_packing(spark, data_dir))
    assert pieces.index.unique().tolist() == docs.index.tolist()
    assert (
        pieces.groupby("doc_id")["length"].transform("sum") == pieces["doc_tokens"]
    ).all()
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048
