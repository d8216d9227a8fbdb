"""Exact substring deduplication using prefix-partitioned suffix trees (based on Mansour et al., VLDB 2011).

The full suffix tree of the corpus is never built. Suffixes (see ``suffix_tree`` for which are stored) are partitioned
by prefix, and each partition's subtree is built in one task:

1. The initial prefix length is a quarter of the window. A prefix that occurs in only one document cannot yield a
   cross-document duplicate, so its suffixes are pruned before any text is shuffled.
2. Identical excerpts are deduplicated into one leaf, so additional copies of a passage do not enlarge a subtree.
3. Windows in oversized partitions are re-anchored with a longer prefix until every partition fits. At the full window
   length a partition is a single leaf, so this always terminates.
4. The deep internal nodes of each subtree identify the repeated windows. Overlapping windows in a document are merged
   into maximal repeated passages.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    list_array,
    numpy_columns,
    find_run_offsets,
    struct_array,
)
from tickloom.llm.dataflow import (
    Columns,
    select_keyed_texts,
    map_groups,
    map_text_batches,
    materialize,
    unique_column_name,
    with_struct_fields,
    join_document_results,
)
from tickloom.llm.suffix_tree import anchored_excerpts, find_earliest_docs
from tickloom.llm.words import Words, text_slices
from tickloom.operators.frames import join_aggregate, union_all

_EXCERPT_FIELD = "excerpt struct<prefix: long, digest: long>"
_CLEANED_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, length: long>>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_leaves: int = 512
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and matched exactly. Duplicates are detected on the original input, and
    repeats within one document are ignored. Whitespace after a removed word is also removed. Adds ``n_words`` (before
    removal), ``n_removed`` and the maximal ``removed`` passages as ``start`` and ``length`` in words.

    Null texts stay null and have no words. Rows with the same id are not deduplicated against each other. Rows with a
    null id cannot be ordered, so they are left unchanged and do not affect other rows. ``max_leaves`` caps the number
    of leaves per subtree and does not affect the result.
    """
    repeats_col = unique_column_name(docs, "repeats")
    spans = find_repeated_spans(docs, window, max_leaves).select(
        "key", F.struct("start", "length").alias("span")
    )
    joined = join_document_results(
        docs,
        spans.groupBy("key").agg(F.collect_set("span").alias("spans")),
        repeats_col,
    )
    cleaned = F.arrow_udf(_remove_spans, _CLEANED_SCHEMA)(
        "text", F.coalesce(F.col(repeats_col)["spans"], F.array())
    )
    return with_struct_fields(
        joined, cleaned, "text", "n_words", "n_removed", "removed"
    ).drop(repeats_col)


def find_repeated_spans(
    docs: DataFrame, window: int = 50, max_leaves: int = 512
) -> DataFrame:
    """Find the spans (``start``, ``length``) in each document ``key`` whose windows first occur in an ``earlier_doc``.

    Together the spans cover all such windows. They may overlap, and duplicate input rows produce duplicate spans.
    """
    occurrences, leaves = partition_suffixes(docs, window, max_leaves)

    def search_subtrees(batch: pa.RecordBatch) -> Columns:
        anchor_offsets, doc_ids = numpy_columns(batch, "lead", "first_doc")
        rows, offsets, windows, earliest = find_earliest_docs(
            Words.of(batch["text"]), anchor_offsets, doc_ids, window
        )
        passthrough_cols = {
            name: batch[name].take(rows) for name in ("level", "excerpt")
        }
        return {
            **passthrough_cols,
            "offset": offsets,
            "windows": windows,
            "earlier_doc": earliest,
        }

    keyed_leaves = leaves.select(
        "excerpt.prefix", "level", "excerpt", "lead", "first_doc", "text"
    )
    schema = f"level int, {_EXCERPT_FIELD}, offset long, windows long, earlier_doc long"
    subtree_repeats = materialize(
        map_groups(keyed_leaves, "prefix", search_subtrees, schema), "repeats"
    )

    # Propagate from the longest prefixes back to the documents, so each distinct excerpt is resolved only once.
    child_repeats: list[DataFrame] = []
    for level in reversed(range(len(occurrences))):
        repeats = union_all(
            [subtree_repeats.where(F.col("level") == level), *child_repeats]
        )
        matches = (
            occurrences[level]
            .join(repeats.hint("merge"), "excerpt")
            .where("earlier_doc < last_doc")
        )
        spans = matches.selectExpr(
            "key", "start + offset AS start", "windows", "earlier_doc"
        )
        child_repeats = [
            _merge_adjacent_spans(spans).toDF(
                "excerpt", "offset", "windows", "earlier_doc"
            )
        ]
    return spans.select(
        "key", "start", (F.col("windows") + window - 1).alias("length"), "earlier_doc"
    )


def partition_suffixes(
    docs: DataFrame, window: int, max_leaves: int
) -> tuple[list[DataFrame], DataFrame]:
    """Partition suffixes by longer prefixes at each ``level`` until none has over ``max_leaves`` distinct excerpts.

    Returns the occurrences (``key``, ``start``) of each ``excerpt`` per level: within documents at level 0, and within
    the previous level's excerpts after that. Also returns the leaves: each distinct excerpt with its ``text`` and
    ``first_doc``, the lowest id of any document containing it.
    """
    if window < 1 or max_leaves < 1:
        raise ValueError("window and max_leaves must be positive.")
    texts = select_keyed_texts(docs).withColumns(
        {"first_doc": F.col("key.doc_id"), "last_doc": F.col("key.doc_id")}
    )
    occurrences, leaves = [], []
    for level, prefix_words in enumerate(
        sorted({max(1, window * quarters // 4) for quarters in range(1, 5)})
    ):
        suffixes = _shared_suffixes(texts, window, prefix_words)
        occurrences.append(suffixes.select("key", "last_doc", "start", "excerpt"))
        excerpts = _distinct_excerpts(suffixes, texts, window)
        leaves.append(
            excerpts.where(F.col("leaves") <= max_leaves).withColumn(
                "level", F.lit(level)
            )
        )
        texts = excerpts.where(F.col("leaves") > max_leaves).withColumnRenamed(
            "excerpt", "key"
        )
        if texts.isEmpty():
            break
    return occurrences, union_all(leaves)


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent runs of windows within an excerpt that have the same ``earlier_doc``."""
    running_total = F.sum("windows").over(
        Window.partitionBy("key", "earlier_doc").orderBy("start")
    )
    runs = spans.withColumn(
        "skipped", F.col("start") + F.col("windows") - running_total
    )
    aggs = [F.min("start").alias("start"), F.sum("windows").alias("windows")]
    return (
        runs.groupBy("key", "earlier_doc", "skipped").agg(*aggs).select(*spans.columns)
    )


def _shared_suffixes(texts: DataFrame, window: int, prefix_words: int) -> DataFrame:
    """Return the anchored suffixes whose prefix occurs in more than one document, without their text."""

    def extract_suffixes(batch: pa.RecordBatch) -> Columns:
        excerpts = anchored_excerpts(Words.of(batch["text"]), window, prefix_words)
        passthrough_cols = {
            name: batch[name].take(excerpts["row"])
            for name in ("key", "first_doc", "last_doc")
        }
        return {
            **excerpts,
            **passthrough_cols,
            "excerpt": struct_array(
                prefix=excerpts["prefix"], digest=excerpts["digest"]
            ),
        }

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, first_doc long, last_doc long, start int, windows int, lead int, {_EXCERPT_FIELD}"
    suffixes = materialize(
        map_text_batches(
            texts.select("key", "first_doc", "last_doc", "text"),
            extract_suffixes,
            schema,
        ),
        "suffixes",
    )
    suffixes = suffixes.withColumn("prefix", F.col("excerpt.prefix"))
    prefixes = suffixes.groupBy("prefix").agg(
        (F.min("first_doc") < F.max("last_doc")).alias("shared")
    )
    shared = join_aggregate(
        suffixes, prefixes.where("shared").select("prefix"), "prefix", "left_semi"
    )
    return materialize(shared.drop("prefix"), "shared-suffixes")


def _distinct_excerpts(suffixes: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return each distinct excerpt with its ``text`` (from one occurrence) and its prefix's leaf count, ``leaves``."""

    def extract_text(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        spans = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts, windows = numpy_columns(spans, "start", "windows")
        first_word = (
            words.bounds[pc.list_parent_indices(batch["wanted"]).to_numpy()] + starts
        )
        byte_ranges = zip(
            words.starts[first_word].tolist(),
            words.ends[first_word + windows + window - 2].tolist(),
        )
        data = words.data.tobytes()
        return {
            **dict(zip(spans.schema.names, spans.columns)),
            "text": [data[start:end] for start, end in byte_ranges],
        }

    distinct = suffixes.groupBy("excerpt").agg(
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
        F.min(F.struct("key", "start", "windows", "lead")).alias("place"),
    )
    distinct = materialize(
        distinct.select(
            "excerpt.prefix", "excerpt", "first_doc", "last_doc", "place.*"
        ),
        "leaves",
    )
    with_leaf_counts = join_aggregate(
        distinct, distinct.groupBy("prefix").agg(F.count("*").alias("leaves")), "prefix"
    )
    span_struct = F.struct(
        "excerpt", "first_doc", "last_doc", "start", "windows", "lead", "leaves"
    )
    spans_by_key = with_leaf_counts.groupBy("key").agg(
        F.collect_list(span_struct).alias("wanted")
    )
    # Deduplicate on the join key so that duplicate document rows do not emit the same excerpt twice.
    sources = (
        texts.select("key", "text").dropDuplicates(["key"]).join(spans_by_key, "key")
    )
    schema = f"{_EXCERPT_FIELD}, first_doc long, last_doc long, lead int, leaves long, text binary"
    return materialize(
        map_text_batches(sources.select("text", "wanted"), extract_text, schema),
        "excerpts",
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[chunk], spans[chunk])
            for chunk in text_slices(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts = words.bounds[pc.list_parent_indices(spans).to_numpy()] + starts
    is_removed = _range_mask(starts, starts + lengths, len(words.starts))
    word_rows = words.owners

    runs = find_run_offsets(is_removed, word_rows)
    run_starts = runs[:-1][is_removed[runs[:-1]]]
    run_ends = runs[1:][is_removed[runs[:-1]]]
    rows = word_rows[run_starts]
    _, text_offsets = get_bytes_and_offsets(texts)
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends], text_offsets[rows + 1]
    )
    n_bytes = np.diff(text_offsets) - np.bincount(
        rows, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    cleaned = binary_array(
        words.data[~_range_mask(byte_starts, byte_ends, len(words.data))],
        lengths_to_offsets(n_bytes),
    )
    passages = struct_array(
        start=run_starts - words.bounds[rows], length=run_ends - run_starts
    )
    return struct_array(
        text=pc.if_else(
            texts.is_valid(), cleaned.cast(pa.binary()).view(pa.string()), None
        ),
        n_words=words.counts,
        n_removed=np.bincount(rows, run_ends - run_starts, len(texts)).astype(np.int64),
        removed=list_array(passages, np.searchsorted(rows, np.arange(len(texts) + 1))),
    )


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any ``[start, end)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
