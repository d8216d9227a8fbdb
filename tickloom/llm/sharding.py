"""Size-limited sharding using extendible hashing (Fagin et al., TODS 1979).

A row's *address* is the hash of its key. A bucket holds all addresses that start with its prefix, and splits on the
next bit only when it exceeds the byte limit. Adding rows therefore never moves a document between existing buckets,
and the directory maps each key to a single bucket. Like a file listing, the directory has one entry per shard.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.dataflow import (
    collect_at_most,
    create_broadcast_df,
    materialize,
    unique_column_name,
)
from tickloom.sources.parquet import rebalance_for_write, write_partitioned

DEFAULT_MAX_BYTES = 64 << 20

# Capped because the directory is serialized with every task. At the default limit, this many shards hold about 200 TB.
MAX_SHARDS = 5_000_000

_HASH_BITS = 60
# Number of split levels evaluated in one pass over the addresses.
_BITS_PER_PASS = 10
_SIZING_COLUMNS = ("root", "address", "n_bytes")
_MANIFEST_SCHEMA = "shard string, depth int, prefix long, n_rows long, n_bytes long"


class Bucket(NamedTuple):
    """A hash bucket covering the addresses whose first ``depth`` bits equal ``prefix``."""

    name: str
    depth: int
    prefix: int
    n_rows: int
    n_bytes: int

    @property
    def first_address(self) -> int:
        """The lowest address in this bucket's range."""
        return self.prefix << (_HASH_BITS - self.depth)


@dataclass(frozen=True)
class ShardedDataset:
    """Data ``rows`` with a ``shard`` column, and a ``manifest`` listing each shard's prefix and size."""

    rows: DataFrame
    manifest: DataFrame


def shard_documents(
    docs: DataFrame,
    max_bytes: int = DEFAULT_MAX_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> ShardedDataset:
    """Assign every row to a shard of at most ``max_bytes``, named ``b`` followed by its prefix bits.

    ``size`` is the row size in bytes and defaults to the UTF-8 length of ``text``; a null size counts as 0. Null is
    a valid key. Rows with the same key share a hash, so if together they exceed the limit they are rehashed by a
    generated row id and split into overflow shards such as ``b0110-01``. A shard exceeds the limit only if a single
    row does, in which case that row gets its own shard.
    """
    spark = docs.sparkSession
    size = F.greatest(
        (F.octet_length("text") if size is None else size).cast("long"), F.lit(0)
    )
    shard_col, hash_col, size_col = (
        unique_column_name(docs, stem) for stem in ("bucket", "address", "bytes")
    )
    df = docs.withColumns({hash_col: _hash_key(F.col(key)), size_col: size})
    buckets = _split_buckets(
        materialize(
            df.select(F.lit("b"), hash_col, size_col).toDF(*_SIZING_COLUMNS),
            "addresses",
        ),
        max_bytes,
    )
    df = df.withColumn(shard_col, _lookup_shard(buckets, F.lit("b"), F.col(hash_col)))

    manifest = buckets.get("b", [])
    if oversized := {
        f"{b.name}-": b for b in manifest if b.n_bytes > max_bytes and b.n_rows > 1
    }:
        root = F.concat(F.col(shard_col), F.lit("-"))
        overflow_df = df.where(root.isin(*oversized)).withColumn(
            hash_col, _hash_key(F.monotonically_increasing_id())
        )
        overflow_df = materialize(overflow_df, "overflow")
        sub_buckets = _split_buckets(
            overflow_df.select(root, hash_col, size_col).toDF(*_SIZING_COLUMNS),
            max_bytes,
        )
        df = df.where(~root.isin(*oversized)).union(
            overflow_df.withColumn(
                shard_col, _lookup_shard(sub_buckets, root, F.col(hash_col))
            )
        )
        manifest = [bucket for bucket in manifest if f"{bucket.name}-" not in oversized]
        for name, bucket in oversized.items():
            manifest += [
                child._replace(depth=bucket.depth, prefix=bucket.prefix)
                for child in sub_buckets[name]
            ]
    df = df.withColumn("shard", F.col(shard_col)).drop(shard_col, hash_col, size_col)
    return ShardedDataset(df, create_broadcast_df(spark, manifest, _MANIFEST_SCHEMA))


def write_shards(dataset: ShardedDataset, path: str) -> None:
    """Write Parquet partitioned by shard to ``path/data``, then write ``path/manifest``. Neither may already exist."""
    if dataset.manifest.isEmpty():
        dataset.rows.write.parquet(f"{path}/data")
    else:
        write_partitioned(
            rebalance_for_write(dataset.rows, ["shard"]), f"{path}/data", ["shard"]
        )
    dataset.manifest.write.parquet(f"{path}/manifest")


def read_shards(spark: SparkSession, path: str) -> ShardedDataset:
    """Read a dataset written by ``write_shards``."""
    return ShardedDataset(
        spark.read.parquet(f"{path}/data"),
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest"),
    )


def find_rows(dataset: ShardedDataset, value: object, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` equals ``value``, scanning only the bucket that the value hashes to."""
    lookup_key = F.lit(value).cast(dataset.rows.schema[key].dataType)
    matching_shards = dataset.manifest.where(
        _hash_prefix(_hash_key(lookup_key), F.col("depth")) == F.col("prefix")
    )
    shard_names = [row.shard for row in matching_shards.select("shard").collect()]
    return dataset.rows.where(
        F.col("shard").isin(shard_names) & F.col(key).eqNullSafe(lookup_key)
    )


def _hash_key(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key, key.isNull()), 64 - _HASH_BITS)


def _hash_prefix(address: Column, depth: Column) -> Column:
    return F.call_function("shiftright", address, _HASH_BITS - depth)


def _split_buckets(row_sizes: DataFrame, max_bytes: int) -> dict[str, list[Bucket]]:
    """Split buckets until each fits or cannot be split, and return the leaf buckets per ``root`` in address order."""
    aggs = [F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")]
    aggs += [F.min("low").alias("low"), F.max("high").alias("high")]
    stats = row_sizes.selectExpr(
        "root", "1 AS n_rows", "n_bytes", "address AS low", "address AS high"
    )
    sibling_window = Window.partitionBy("root", "depth", F.shiftright("prefix", 1))
    parent_splits = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    directory: dict[str, list[Bucket]] = {}
    pending, min_depth = stats, 0
    for max_depth in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
        prefix = _hash_prefix(F.col("low"), F.lit(max_depth)).alias("cell")
        should_split = (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
        buckets = (
            pending.groupBy("root", prefix)
            .agg(*aggs)
            .withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            .groupBy(
                "root",
                "depth",
                _hash_prefix(F.col("low"), F.col("depth")).alias("prefix"),
            )
            .agg(*aggs)
            .withColumns(
                {
                    "reached": parent_splits | (F.col("depth") == 0),
                    "splits": should_split,
                }
            )
            .where(
                F.col("reached") & (~F.col("splits") | (F.col("depth") == max_depth))
            )
        )
        oversized = []
        for row in collect_at_most(
            buckets, MAX_SHARDS - sum(map(len, directory.values())), "further shards"
        ):
            if row.splits:
                oversized.append((row.root, row.prefix))
            else:
                name = row.root + (f"{row.prefix:0{row.depth}b}" if row.depth else "")
                bucket = Bucket(name, row.depth, row.prefix, row.n_rows, row.n_bytes)
                directory.setdefault(row.root, []).append(bucket)
        if not oversized:
            break
        oversized_df = create_broadcast_df(
            row_sizes.sparkSession, oversized, "root string, cell long"
        )
        pending = (
            stats.select("*", prefix).join(oversized_df, ["root", "cell"]).drop("cell")
        )
        min_depth = max_depth + 1
    return {
        root: sorted(leaves, key=lambda bucket: bucket.first_address)
        for root, leaves in directory.items()
    }


def _lookup_shard(
    directory: dict[str, list[Bucket]], root: Column, address: Column
) -> Column:
    """Look up an address's bucket name. Binary search on the sorted prefixes avoids a table of 2 ** depth entries."""
    starts = {
        name: np.array([bucket.first_address for bucket in buckets])
        for name, buckets in directory.items()
    }
    names = pa.array(
        [bucket.name for buckets in directory.values() for bucket in buckets],
        pa.string(),
    )
    offsets = dict(zip(starts, np.cumsum([0, *map(len, starts.values())])))

    def lookup_bucket_names(roots: pa.Array, addresses: pa.Array) -> pa.Array:
        encoded = roots.dictionary_encode()
        indices = np.empty(len(roots), np.int64)
        for code, name in enumerate(encoded.dictionary.to_pylist()):
            mask = encoded.indices.to_numpy() == code
            indices[mask] = (
                offsets[name]
                + np.searchsorted(starts[name], addresses.to_numpy()[mask], "right")
                - 1
            )
        return names.take(indices)

    return F.arrow_udf(lookup_bucket_names, "string")(root, address)
