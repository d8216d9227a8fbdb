"""End-to-end tests for each corpus CLI command, with Parquet input and output. All texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.compare import column
from tests.llm.corpus import make_documents
from tests.rows import table
from tickloom.llm.cli import main

FOOTER = "a footer that three documents share"
TEXTS = [
    f"kalo mita\n{FOOTER}",
    f"kalo mita\n{FOOTER}",
    f"lomi taka\n{FOOTER}",
    "дани лода",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns the table in ``result_dir``."""

    def run_command(command, result_dir="out"):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return spark.read.parquet(str(tmp_path / result_dir))

    docs = make_documents(
        spark,
        TEXTS,
        lang=["aa", "aa", "aa", "cc"],
        source=["web", "web", "web", "books"],
    )
    docs.write.parquet(str(tmp_path / "docs"))
    return run_command


def test_identify_language_uses_saved_model(run):
    run("fit-language @docs @model", "model")
    assert column(
        run("identify-language @docs @model @out"), "lang_pred", "doc_id"
    ) == ["aa", "aa", "aa", "cc"]


def test_score_quality_uses_saved_classifier(spark, run, tmp_path):
    spark.range(4).selectExpr("id AS doc_id", "int(id = 3) AS toxic").write.parquet(
        str(tmp_path / "labels")
    )
    run("fit-quality @docs @labels @model --label toxic", "model")
    *negative_scores, positive_score = column(
        run("score-quality @docs @model @out"), "score", "doc_id"
    )
    assert positive_score > max(negative_scores)


@pytest.mark.parametrize(
    "command", ["drop-common-lines @docs @out", "drop-seen-lines @docs @index @out"]
)
def test_drops_duplicate_lines(run, command):
    assert column(run(command), "text", "doc_id") == [
        "kalo mita",
        "kalo mita",
        *TEXTS[2:],
    ]


def test_removes_duplicate_documents_and_passages(run):
    assert column(
        run("drop-near-duplicates @docs @distinct", "distinct"), "doc_id", "doc_id"
    ) == [0, 2, 3]
    assert column(
        run("remove-passages @distinct @out --window 4"), "n_removed", "doc_id"
    ) == [0, 6, 0]


def test_duplicates_share_a_fingerprint(run):
    assert column(
        run("fingerprint @docs @out", "out/neighbours"), "copies", "copies"
    ) == [1, 1, 2]


def test_group_embeddings_respects_threshold(spark, run, tmp_path):
    rows = [
        {"vec_id": vec_id, "embedding": [1.0, y], "label": 0}
        for vec_id, y in enumerate([0.0, 0.4, 9.0])
    ]
    table(
        spark, "vec_id bigint, embedding array<float>, label int", rows
    ).write.parquet(str(tmp_path / "vectors"))
    assert column(
        run("group-embeddings @vectors @out --threshold 0.9"), "component_id", "vec_id"
    ) == [0, 0, 2]


def test_mix_is_written_in_shuffled_order(run, tmp_path):
    mixed_df = run("mix @docs @out web=12 books=1 --total-share 2")
    assert column(mixed_df, "doc_id", "doc_id") == [0, 0, 1, 1, 2, 2, 3, 3]
    assert pq.read_table(tmp_path / "out")["position"].to_pylist() == list(range(8))
    with pytest.raises(ValueError, match="wbe"):
        run("mix @docs @other wbe=1")


def test_shards_and_sequences_respect_size_limits(run):
    sizes = column(
        run("shard @docs @shards --max-bytes 70", "shards/manifest"),
        "n_bytes",
        "n_bytes",
    )
    assert max(sizes) <= 70 and sum(sizes) == len("".join(TEXTS).encode())
    assert (
        max(
            column(run("pack @shards/data @out --max-tokens 8"), "n_tokens", "n_tokens")
        )
        == 8
    )
