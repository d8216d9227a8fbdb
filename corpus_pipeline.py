"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. If interrupted, rerun the same command to resume from the
last completed stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.dataflow import (
    set_default_arrow_batch_size,
    materialize,
    apply_preserving_columns,
)
from tickloom.llm.language import fit_language_model, filter_by_language_score
from tickloom.llm.lines import drop_common_lines
from tickloom.llm.mixing import sample_mix, plan_mix, cyclic_weights
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.packing import pack_documents, explode_pieces
from tickloom.llm.stages import run_stages
from tickloom.session import get_spark
from tickloom.sources.tables import get_table_path


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identification model on the labelled documents and keep texts it classifies with confidence.

    Texts that are null or contain no letters are dropped. A null or incorrect ``lang`` does not exclude a document.
    """
    set_default_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines shared by three or more documents from all but the last of them, and recompute ``n_chars``.

    A document is dropped only if this removes all its words. Null texts and rows with a null id pass through.
    """

    def deduplicate_lines(projected_df: DataFrame) -> DataFrame:
        return drop_common_lines(projected_df).where(
            (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
        )

    return apply_preserving_columns(
        docs, ["doc_id", "text"], deduplicate_lines
    ).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Group documents by five-word shingle Jaccard similarity of at least 0.8 and keep each group's lowest-id row.

    Documents without words form singleton groups, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the input word count, weighting sources 5, 2, 1, 5, ... in name order with nulls last.

    Each document appears zero, one or two times with its original id. Rows are shuffled within each shard.
    """
    plan = plan_mix(docs, cyclic_weights(5, 2, 1), total_share=1.5, max_epochs=2)
    return apply_preserving_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda projected_df: sample_mix(projected_df, plan),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of at most 2,048 tokens; null text becomes one end token.

    Returns one row per piece, with its token ``ids`` and its position in both the document and the sequence.
    """
    return explode_pieces(pack_documents(docs, max_tokens=2048, end_id=1))


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_common_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage under ``output_dir`` and return all results. Skips completed stages."""
    set_default_arrow_batch_size(spark)
    stages = {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}
    return run_stages(spark, get_table_path(sf_dir, "documents"), stages, output_dir)


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder for the stages' results: a new one, or that of a stopped run",
    )
    args = parser.parse_args()
    for name, df in run_with_checkpoints(get_spark(), args.tables, args.output).items():
        print(f"{args.output}/{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
