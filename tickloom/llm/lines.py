"""Incremental cross-document line deduplication against a ``LineIndex``. No Python runs on the executors.

Texts are split on line feeds, and a null or empty text counts as one empty line. Lines are compared by a 128-bit hash
of their *normalized* form: ASCII whitespace trimmed and A-Z lowercased. Short lines are never removed.

Both operators rewrite ``text`` (nulls are preserved) and add ``n_lines`` (the original count) and ``n_dropped``. Rows
that share a ``doc_id`` count as one document. Rows with a null id keep all their lines and are excluded from document
frequencies.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.dataflow import (
    select_keyed_texts,
    materialize,
    unique_column_name,
    join_document_results,
)
from tickloom.llm.line_index import LineIndex
from tickloom.llm.words import WHITE_SPACE
from tickloom.operators.frames import optimizer_barrier, join_aggregate
from tickloom.workspace import new_workspace_path

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SMALLEST_ID, _LARGEST_ID = -(2**63), 2**63 - 1


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents.

    Only lines with at least ``min_chars`` code points after normalization are considered. The document with the largest
    ``doc_id`` that contains a line keeps all its occurrences of it. Documents are added to a new index in about
    ``batches`` batches in descending id order, which makes that document the line's owner. Occurrences in any other
    document are duplicates, and are counted across all batches. The result does not depend on ``batches``.
    """
    spark = docs.sparkSession
    lines = _hash_lines(docs, min_chars)
    index = LineIndex(spark, new_workspace_path(spark, "line-index"))
    for low, high in reversed(_compute_id_ranges(lines, batches)):
        index.add(lines.where(F.col("doc_id").between(low, high)))
    duplicates = materialize(_exclude_owner_lines(lines, index.entries()), "repeats")
    doc_counts = duplicates.groupBy("hash").agg(
        (F.count_distinct("doc_id") + 1).alias("documents")
    )
    common_hashes = doc_counts.where(F.col("documents") >= min_documents).select("hash")
    return _remove_lines(
        docs, join_aggregate(duplicates, common_hashes, "hash", "left_semi")
    )


def drop_seen_lines(
    batch: DataFrame, index: LineIndex, min_chars: int = 20
) -> DataFrame:
    """Deduplicate the lines of a new batch against all earlier batches, and add them to ``index``.

    A line with at least ``min_chars`` code points after normalization is kept only in the first batch that contains
    it, in the document with the largest id.
    """
    lines = _hash_lines(batch, min_chars)
    return _remove_lines(batch, _exclude_owner_lines(lines, index.add(lines)))


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the line ``number`` and ``hash`` of each normalized line with at least ``min_chars`` code points."""
    lines = select_keyed_texts(docs).select(
        "key", F.posexplode(_split_lines(F.col("text"))).alias("number", "line")
    )
    lines = lines.select(
        "key",
        "number",
        optimizer_barrier(F.btrim("line", F.lit(WHITE_SPACE)).alias("line")),
    )
    # For ASCII input, lower() is equivalent to translate() and much faster.
    is_ascii = F.length("line") == F.octet_length("line")
    normalized = F.when(is_ascii, F.lower("line")).otherwise(
        F.translate("line", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    digest = F.unhex(F.substring(F.sha2(normalized, 256), 1, 32))
    long_lines = lines.where(F.length("line") >= min_chars)
    return materialize(
        long_lines.select("key", "key.doc_id", "number", digest.alias("hash")), "lines"
    )


def _compute_id_ranges(lines: DataFrame, num_ranges: int) -> list[tuple[int, int]]:
    """Split the id space into at most ``num_ranges`` ascending, inclusive ranges with similar line counts."""
    if num_ranges < 1:
        raise ValueError("There must be at least one batch.")
    quantiles = lines.agg(
        F.percentile_approx(
            "doc_id", [i / num_ranges for i in range(num_ranges)], 100 * num_ranges
        )
    )
    starts = sorted({_SMALLEST_ID, *(quantiles.first()[0] or [])[1:]})
    return [
        (start, next_start - 1)
        for start, next_start in pairwise([*starts, _LARGEST_ID + 1])
    ]


def _exclude_owner_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    return lines.join(
        owners.withColumnRenamed("owner", "doc_id"), ["hash", "doc_id"], "left_anti"
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    dropped_col = unique_column_name(docs, "dropped")
    dropped_by_doc = materialize(
        lines_to_drop.groupBy("key").agg(F.collect_set("number").alias("numbers")),
        "dropped-lines",
    )
    dropped_indices = F.col(dropped_col)["numbers"]
    lines = _split_lines(F.col("text"))

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: all_lines[i]), "\n"
        )

    output_columns = {
        # Bind the lines to a lambda argument so the text is split once, rather than once per remaining line.
        "text": F.when(
            dropped_indices.isNull() | F.isnull("text"), F.col("text")
        ).otherwise(F.transform(F.array(lines), join_remaining_lines)[0]),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)).cast("long"),
    }
    return (
        join_document_results(docs, dropped_by_doc, dropped_col)
        .withColumns(output_columns)
        .drop(dropped_col)
    )
