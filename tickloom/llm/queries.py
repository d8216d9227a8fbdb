"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding, label). Each query runs its operator over a full table. Text and token id outputs
are reported as digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.dataflow import (
    set_default_arrow_batch_size,
    create_broadcast_df,
    materialize,
    word_count,
)
from tickloom.llm.embeddings import find_embedding_duplicates
from tickloom.llm.language import fit_language_model, identify_language
from tickloom.llm.lines import drop_common_lines
from tickloom.llm.mixing import sample_mix, plan_mix, cyclic_weights
from tickloom.llm.near_duplicates import find_near_duplicate_groups
from tickloom.llm.packing import pack_documents, explode_pieces, pad_sequences
from tickloom.llm.quality import fit_quality_model, score_quality
from tickloom.llm.sharding import read_shards, shard_documents, write_shards
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.sources.tables import get_table_path
from tickloom.workspace import new_workspace_path


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read each document's ``doc_id``, ``text`` and ``columns``. Repartition if cores outnumber partitions."""
    set_default_arrow_batch_size(spark)
    docs = spark.read.parquet(get_table_path(data_dir, "documents")).select(
        "doc_id", "text", *columns
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, F.xxhash64("doc_id"))
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample sources to 150% of the corpus size, weighted 5, 2, 1, 5, ... in name order and capped at two epochs each.

    Returns each document's word count, its source's word count and target, the number of words sampled from it
    (``taken``) and its shard positions (``places``).
    """
    docs = read_documents(spark, data_dir, "source")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    plan = plan_mix(
        doc_sizes,
        cyclic_weights(5, 2, 1),
        total_share=1.5,
        max_epochs=2,
        size=F.col("size"),
    )
    shares = [(share.source, share.size, share.target) for share in plan.shares]
    targets = create_broadcast_df(
        spark, shares, "planned string, source_size long, target double"
    )
    key = F.struct("doc_id", "source").alias("key")
    positions = F.sort_array(
        F.collect_list(F.struct("epoch", "shard", "position"))
    ).alias("places")
    first_positions = (
        sample_mix(doc_sizes, plan)
        .groupBy(key, "epoch", "shard")
        .agg(F.min("position").alias("position"))
    )
    return (
        doc_sizes.select("*", key)
        .join(first_positions.groupBy("key").agg(positions), "key", "left")
        .join(targets, F.col("source").eqNullSafe(F.col("planned")))
        .withColumn("places", F.coalesce("places", F.array()))
        .withColumn("taken", F.size("places") * F.col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            F.to_json("places").alias("places"),
        )
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict the language of all of them."""
    docs = read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words that also occur in a document with a lower id, and hash the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window=50)
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.98, keeping the lowest id per connected component."""
    vectors = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    return find_embedding_duplicates(vectors, threshold=0.98).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at word-bigram Jaccard similarity >= 0.8, keeping the lowest id per connected component."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text, and read back each document's shard assignment."""
    output_dir = new_workspace_path(spark, "shards")
    write_shards(
        shard_documents(spark.read.parquet(get_table_path(data_dir, "documents"))),
        output_dir,
    )
    dataset = read_shards(spark, output_dir)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = dataset.rows.select(
        "doc_id",
        "shard",
        n_bytes.alias("n_bytes"),
        _sha256(F.col("text")).alias("text_sha256"),
    )
    shards = dataset.manifest.selectExpr("shard", "depth", "n_bytes AS shard_bytes")
    return rows.join(shards, "shard").select(
        "doc_id", "shard", "depth", "n_bytes", "shard_bytes", "text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labelled documents and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    model = fit_quality_model(
        docs, spark.read.parquet(get_table_path(data_dir, "labels")).where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, and return the position of each document piece."""
    sequences = pack_documents(
        read_documents(spark, data_dir), max_tokens=2048, end_id=1
    )
    return explode_pieces(
        pad_sequences(sequences, max_tokens=2048), keep=["padding"]
    ).drop("ids")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 20 characters or more that three documents share, except from the last, and digest the rest."""
    cleaned = drop_common_lines(
        read_documents(spark, data_dir), min_chars=20, min_documents=3
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
