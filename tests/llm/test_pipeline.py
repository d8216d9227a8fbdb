"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.rows import collect_records


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    footer = "\nA footer that several documents share"
    clean_texts = [" ".join(random_words(rng, 200)) for _ in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *clean_texts[:57],
        *[text + footer for text in clean_texts[57:]],
        clean_texts[0],
        f"{clean_texts[1]} more",
        clean_texts[2],
    ]
    texts.append(footer)
    doc_ids = [*range(70), 10, -1]
    sources = ["a", "b", None] * 24
    clashing_columns = (
        "score",
        "lang_pred",
        "n_lines",
        "n_dropped",
        "kept",
        "epoch",
        "shard",
        "position",
    )
    docs = with_clashing_columns(
        make_documents(
            spark, texts, doc_id=doc_ids, lang=["en", None] * 36, source=sources
        ),
        *clashing_columns,
    )
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(collect_records(docs, "doc_id"))
    language_filtered, line_deduped, doc_deduped, mixed, pieces = results

    assert [row["doc_id"] for row in language_filtered] == sorted(doc_ids[4:])
    assert [row["doc_id"] for row in line_deduped] == sorted(doc_ids[4:-1])
    assert [row["doc_id"] for row in line_deduped if footer in row["text"]] == [67]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert [row["doc_id"] for row in doc_deduped] == list(range(4, 68))
    sample_counts = Counter(row["doc_id"] for row in mixed)
    assert all(row in doc_deduped for row in mixed) and max(sample_counts.values()) == 2
    assert sum(len(split_words(row["text"])) for row in mixed) > sum(
        len(split_words(row["text"])) for row in doc_deduped
    )
    assert (
        Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0)
        == sample_counts
    )
    assert_columns_preserved(mixed)
    assert {tuple(row[name] for name in clashing_columns) for row in mixed} == {
        clashing_columns
    }


def test_rerun_in_same_directory_reuses_all_checkpoints(spark, data_root, tmp_path):
    first_run, second_run = (
        corpus_pipeline.run_with_checkpoints(
            spark, f"{data_root}/sf0.001", str(tmp_path)
        )
        for _ in range(2)
    )
    assert list(first_run) == [name for name, _ in corpus_pipeline.STAGES]
    assert all(
        sorted(first_run[name].inputFiles()) == sorted(second_run[name].inputFiles())
        for name in first_run
    )
    assert (
        first_run["sequence_packing"].where("start = 0").count()
        == first_run["source_mix"].count()
        > 0
    )


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "sequence_id", "ids")
        .isEmpty()
    )
