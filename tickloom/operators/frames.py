"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def optimizer_barrier(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a generator expression that is opaque to the optimizer, for use in ``select``.

    This blocks predicate pushdown, so downstream filters reuse the computed values instead of inlining the expressions.
    """
    return F.inline(F.array(F.struct(*columns)))


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, keeping the join eligible for skew join optimization.

    Spark splits skewed partitions only when both sides read directly from a shuffle, so the aggregate is reshuffled.
    """
    return df.join(agg_df.select(optimizer_barrier(*agg_df.columns)), key, how)


def columns_ddl(df: DataFrame) -> str:
    """Return the column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def apply_per_group(
    df: DataFrame, key: Sequence[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. Each group must fit in memory."""
    spark_schema = StructType.fromDDL(schema)
    # Spark passes timestamps in the session time zone but requires the returned ones to be in UTC.
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_and_cast(group: pa.Table) -> pa.Table:
        return func(group).select(arrow_schema.names).cast(arrow_schema)

    return df.groupBy(*key).applyInArrow(apply_and_cast, spark_schema)
