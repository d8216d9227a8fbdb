"""Shared DataFrame helpers for the corpus operators: staging, Arrow kernels, skew handling and result joins."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tickloom.llm.words import SLICE_BYTES, Words, text_slices
from tickloom.operators.frames import optimizer_barrier
from tickloom.session import override_settings
from tickloom.workspace import new_workspace_path

Columns = Mapping[str, object]

_STAGING_SETTINGS = {
    # Shuffle files are no longer needed once a step is materialised, so free the executors' disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    # Keep row groups small, even with large rows, to limit memory use and let many tasks read one file.
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 2,
}


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a size. Batches use off-heap memory."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8m")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new Parquet directory, with row groups sized for long texts."""
    with override_settings(df.sparkSession, _STAGING_SETTINGS):
        df.write.options(**_STAGING_OPTIONS).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared workspace and read it back, so it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning. It is deleted when the
    application exits.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, label)
    write_table(df, path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def create_broadcast_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from in-memory rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return rows


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty Arrow batches and cast the columns it yields to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [_as_array(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )

    return df.mapInArrow(apply_and_cast, spark_schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches that hold about ``max_bytes`` in their ``text`` column."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in text_slices(batch["text"], max_bytes)
        )

    return map_batches(df, apply_to_slices, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key``. Callers must limit group sizes.

    Batching many small groups into one call is much cheaper than one call per group.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
                yield func(pa.concat_batches([*pending, batch[:last_group_start]]))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield func(pa.concat_batches(pending))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), apply_to_groups, schema
    )


def make_text_udf(
    func: Callable[[pa.Array], object], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``max_bytes`` of text at a time and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = [
            _as_array(func(texts[chunk]), arrow_type)
            for chunk in text_slices(texts, max_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_to_slices, return_type)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return make_text_udf(lambda texts: Words.of(texts).counts, "long")(text)


def document_key() -> Column:
    """Build a composite key from the document id and text hash, to distinguish rows that share an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text`` for the documents with a non-null id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        document_key().alias("key"), "text"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given fields of ``struct_col`` as columns, evaluating the struct once regardless of downstream use."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.select("*", optimizer_barrier(struct_col.alias(temp_col)))
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str, key: Column | None = None
) -> DataFrame:
    """Left-join ``results`` to ``docs`` on ``key``, adding the matching row as the struct ``output_col``, or null."""
    join_key_col = unique_column_name(docs, f"{output_col}_key")
    keyed_docs = docs.withColumn(join_key_col, document_key() if key is None else key)
    # Force a sort-merge join: results grow with the corpus, and compressed size is a poor estimate of in-memory size.
    result_structs = results.select(F.struct("*").alias(output_col)).hint("merge")
    return keyed_docs.join(
        result_structs, F.col(join_key_col) == F.col(output_col)["key"], "left"
    ).drop(join_key_col)


def apply_preserving_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an ``operator`` that reads ``input_cols``, and return only the columns originally in ``docs``.

    The other columns are passed through in a struct, so they keep their values even if the operator reuses their names.
    """
    columns = {
        name: F.col("`" + name.replace("`", "``") + "`") for name in docs.columns
    }
    passthrough = F.struct(
        *[column for name, column in columns.items() if name not in input_cols]
    )
    result = operator(docs.select(*input_cols, passthrough.alias("others")))
    return result.select(
        *[
            name if name in input_cols else F.col("others")[name].alias(name)
            for name in columns
        ]
    )


def _as_array(values: object, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
