"""Tests for stage checkpointing: failed runs resume, and checkpoints from different input are never reused."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import column
from tests.llm.corpus import make_documents
from tickloom.llm.stages import OutputMismatchError, run_stages


@pytest.fixture
def source(spark, tmp_path):
    path = str(tmp_path / "documents")
    make_documents(spark, ["a", None, "b", "c"]).write.parquet(path)
    return path


def with_text(docs):
    return docs.dropna(subset="text")


def test_failed_run_resumes_after_last_completed_stage(spark, source, tmp_path):
    def fail_mid_stage(docs):
        return docs.withColumn(
            "text",
            F.when(F.col("doc_id") == 3, F.raise_error("lost")).otherwise("half"),
        )

    def uppercase_text(docs):
        return docs.withColumn("text", F.upper("text"))

    output_dir = str(tmp_path / "output")
    with pytest.raises(PySparkException, match="lost"):
        run_stages(
            spark, source, {"filter": with_text, "edit": fail_mid_stage}, output_dir
        )
    results = run_stages(
        spark,
        source,
        {"filter": lambda _: pytest.fail("ran twice"), "edit": uppercase_text},
        output_dir,
    )
    assert [column(df, "text", "doc_id") for df in results.values()] == [
        ["a", "b", "c"],
        ["A", "B", "C"],
    ]


def test_rejects_changed_stages_changed_input_and_unrelated_output_contents(
    spark, source, tmp_path
):
    output_dir = str(tmp_path / "output")
    stages = {"filter": with_text}
    run_stages(spark, source, stages, output_dir)
    with pytest.raises(OutputMismatchError):
        run_stages(spark, source, {"earlier": with_text, **stages}, output_dir)
    with pytest.raises(OutputMismatchError):
        run_stages(spark, source, stages, str(tmp_path))
    make_documents(spark, ["d"]).write.mode("append").parquet(source)
    with pytest.raises(OutputMismatchError):
        run_stages(spark, source, stages, output_dir)
