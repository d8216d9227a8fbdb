"""Near-duplicate embedding detection using tiled int8 matrix multiplication with rigorous error bounds.

A unit vector ``x`` is quantised to ``scale * codes`` with int8 codes, and stored with the norm ``e`` of its
quantisation error. By Cauchy-Schwarz, the dot product of two quantised vectors is within ``e_x + e_y + e_x * e_y`` of
their cosine similarity. Quantised tiles are multiplied pairwise, and only the candidate pairs that this bound cannot
prune are verified in double precision. The result is identical to an exhaustive search.

The cost is quadratic in the number of distinct vectors per label, but is distributed over fixed-size tile pairs. These
are processed in batches (*waves*) that pair each tile with a fixed number of others, so shuffle files on the executors
grow only linearly, and losing an executor recomputes at most one batch. Only full-precision vectors with a candidate
match are shuffled to another tile, and tasks emit links as counts and a spanning forest, never as a list of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import merge_labels
from tickloom.llm.dataflow import (
    Columns,
    map_batches,
    materialize,
    unique_column_name,
    join_document_results,
)
from tickloom.operators.frames import (
    apply_per_group,
    columns_ddl,
    empty_frame,
    join_aggregate,
)
from tickloom.operators.graph import connected_components

_MAX_QUANTISED_VALUE = 127
# Exceeds the worst-case rounding error from scaling the integer dot products, even in single precision.
_ROUNDING_TOLERANCE = 1e-6
_ROWS_PER_MATMUL = 256
_GROUP_KEY = ["label", "dimensions"]
_QUANTISED_TILE_SCHEMA = "codes binary, scales binary, errors binary"
_EXACT_TILE_SCHEMA = "nodes binary, copies binary, vectors binary"
_LINKS_SCHEMA = "node long, links long, joined long"


@dataclass(frozen=True)
class QuantisedTile:
    """A tile of int8 vectors. ``scales[i] * codes[i]`` approximates unit vector ``i`` with L2 error ``errors[i]``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "QuantisedTile":
        """Normalise and quantise ``vectors``, which must be finite and non-zero."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - scales[:, None] * codes, axis=1),
        )

    def possibly_above(self, other: "QuantisedTile", threshold: float) -> np.ndarray:
        """Return a boolean mask of the pairs whose cosine similarity may reach ``threshold``."""
        # Use the fast floating-point matrix kernels, with a dtype that represents the integer dot products exactly.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        columns = other.codes.astype(exact_dtype).T
        column_scales = other.scales.astype(exact_dtype)
        max_errors = (1 + self.errors) * (1 + other.errors.max()) - 1
        is_candidate = np.zeros((len(self.codes), len(other.codes)), bool)
        cutoff = threshold - _ROUNDING_TOLERANCE
        for start in range(0, len(is_candidate), _ROWS_PER_MATMUL):
            rows = np.arange(start, min(start + _ROWS_PER_MATMUL, len(is_candidate)))
            products = self.codes[rows].astype(exact_dtype) @ columns
            # Most rows miss the cutoff even with their highest estimate and maximum error, so skip their per-pair bounds.
            may_match = (products * column_scales).max(axis=1) * self.scales[
                rows
            ] + max_errors[rows] >= cutoff
            rows = rows[may_match]
            estimates = products[may_match] * other.scales * self.scales[rows, None]
            is_candidate[rows] = (
                estimates + np.outer(1 + self.errors[rows], 1 + other.errors) - 1
                >= cutoff
            )
        return is_candidate


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    label: str | None = "label",
    tile_rows: int = 2048,
    partners_per_wave: int = 8,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum ``vec_id`` in the row's
    connected component) and ``kept`` (whether the row has that id). With ``label=None`` all rows are compared.

    A row has no links, and is kept, if its id or label is null, or if its vector is null, empty or zero or has a null
    or non-finite element. Vectors of different dimensions are never linked. Identical vectors always are, including
    duplicate rows. Different vectors that share an id are treated as one row with their combined links. The result
    does not depend on ``tile_rows`` or ``partners_per_wave``.
    """
    if tile_rows < 1 or partners_per_wave < 1:
        raise ValueError("tile_rows and partners_per_wave must be positive.")
    group = F.col(label) if label else F.lit(0)
    key = F.when(
        _is_comparable(group),
        F.struct(group.alias("label"), F.col("embedding").alias("vector")),
    )
    keyed = vectors.select(
        key.alias("key"), F.col("vec_id").cast("long").alias("node")
    ).where("key IS NOT NULL")
    distinct_vectors = materialize(
        keyed.groupBy("key").agg(
            F.min("node").alias("node"), F.count("*").alias("copies")
        ),
        "vectors",
    )

    linked_nodes = _find_links_in_batches(
        _build_tiles(distinct_vectors, tile_rows), threshold, partners_per_wave
    )
    results = distinct_vectors.join(linked_nodes, "node", "left").selectExpr(
        "key",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(joined, node) AS component_id",
    )
    result_col = unique_column_name(vectors, "links")
    component_id = F.coalesce(
        F.col(result_col)["component_id"], F.col("vec_id").cast("long")
    )
    output_cols = {
        "n_links": F.coalesce(F.col(result_col)["n_links"], F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("vec_id")),
    }
    return (
        join_document_results(vectors, results, result_col, key)
        .withColumns(output_cols)
        .drop(result_col)
    )


def _is_comparable(label: Column) -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return (
        F.col("vec_id").isNotNull()
        & label.isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _build_tiles(distinct_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each group's vectors into tiles, and store each tile as one row in quantised and exact form."""
    vectors = distinct_vectors.select(
        "key.*", F.size("key.vector").alias("dimensions"), "node", "copies"
    )
    tile_counts = vectors.groupBy(*_GROUP_KEY).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    assigned = join_aggregate(vectors, tile_counts, _GROUP_KEY).withColumn(
        "tile", F.pmod(F.xxhash64("vector"), F.col("tiles"))
    )
    tile_key = [*_GROUP_KEY, "tiles", "tile"]

    def serialize_tile(tile: pa.Table) -> pa.Table:
        values = (
            tile["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(tile), -1)
        )
        # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        exact_arrays = {
            "nodes": tile["node"].to_numpy(),
            "copies": tile["copies"].to_numpy(),
            "vectors": values,
        }
        blobs = {
            name: [array.tobytes()]
            for name, array in (vars(QuantisedTile.of(values)) | exact_arrays).items()
        }
        return pa.table({name: tile[name][:1] for name in tile_key} | blobs)

    schema = f"{columns_ddl(assigned.select(*tile_key))}, {_QUANTISED_TILE_SCHEMA}, {_EXACT_TILE_SCHEMA}"
    return materialize(
        apply_per_group(assigned, tile_key, serialize_tile, schema), "tiles"
    )


def _find_links_in_batches(
    tiles: DataFrame, threshold: float, partners_per_wave: int
) -> DataFrame:
    """Return one row per linked ``node``, with its link count (``links``) and its component's minimum node (``joined``)."""
    linked_nodes = empty_frame(tiles.sparkSession, _LINKS_SCHEMA)
    max_tiles = tiles.agg(F.max("tiles")).first()[0] or 0
    for start_offset in range(0, max_tiles, partners_per_wave):
        new_links = _find_tile_pair_links(
            tiles, range(start_offset, start_offset + partners_per_wave), threshold
        )
        links = materialize(linked_nodes.unionByName(new_links), "links")
        components = connected_components(links.selectExpr("node AS a", "joined AS b"))
        link_counts = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node", "left")
        )
        linked_nodes = link_counts.select(
            "node", "links", F.coalesce("component", "node").alias("joined")
        )
    return linked_nodes


def _find_tile_pair_links(
    tiles: DataFrame, offsets: range, threshold: float
) -> DataFrame:
    """Find the linked nodes in each pair of tiles whose indices differ by one of ``offsets``."""
    tiles = tiles.where(F.col("tiles") > offsets[0])

    def select_join_side(side: str, *fields: str) -> DataFrame:
        return tiles.select(
            *_GROUP_KEY,
            "tiles",
            F.col("tile").alias(f"{side}_tile"),
            F.struct(*fields).alias(side),
        )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(len(batch)):
                is_candidate = _deserialize_quantised_tile(
                    batch["left"][row]
                ).possibly_above(
                    _deserialize_quantised_tile(batch["right"][row]), threshold
                )
                if batch["left_tile"][row] == batch["right_tile"][row]:
                    is_candidate = np.triu(is_candidate, 1)
                if len(rows := np.flatnonzero(is_candidate.any(axis=1))):
                    mask_columns = {
                        "rows": [rows],
                        "marks": [np.packbits(is_candidate[rows], axis=1).tobytes()],
                    }
                    yield {
                        name: batch[name][row : row + 1] for name in pair_key
                    } | mask_columns

    def select_candidate_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            pruned_tiles = [
                {
                    name: values[rows.values.to_numpy()].tobytes()
                    for name, values in _deserialize_exact_tile(left).items()
                }
                for left, rows in zip(batch["left"], batch["rows"])
            ]
            yield {name: batch[name] for name in [*right_key, "marks"]} | {
                "left": pruned_tiles
            }

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for left, right, bitmask in zip(
                batch["left"], batch["right"], batch["marks"]
            ):
                yield _verify_candidates(
                    _deserialize_exact_tile(left),
                    _deserialize_exact_tile(right),
                    _deserialize_array(bitmask, np.uint8),
                    threshold,
                )

    left_key, right_key = (
        [*_GROUP_KEY, "tiles", name] for name in ("left_tile", "right_tile")
    )
    pair_key = [*left_key, "right_tile"]
    quantised_fields = ("codes", "scales", "errors")
    exact_fields = ("nodes", "copies", "vectors")
    first_right_tile, last_right_tile = (
        F.col("left_tile") + offset for offset in (offsets[0], offsets[-1])
    )
    tile_pairs = (
        select_join_side("left", *quantised_fields)
        .where(first_right_tile < F.col("tiles"))
        .withColumn(
            "right_tile",
            F.explode(
                F.sequence(
                    first_right_tile, F.least(last_right_tile, F.col("tiles") - 1)
                )
            ),
        )
        .join(select_join_side("right", *quantised_fields).hint("merge"), right_key)
    )
    candidates = map_batches(
        tile_pairs,
        find_candidates,
        f"{columns_ddl(tile_pairs.select(*pair_key))}, rows array<long>, marks binary",
    )
    with_left_tile = candidates.join(select_join_side("left", *exact_fields), left_key)
    candidate_vectors = map_batches(
        with_left_tile,
        select_candidate_vectors,
        columns_ddl(with_left_tile.select(*right_key, "marks", "left")),
    )
    return map_batches(
        candidate_vectors.join(select_join_side("right", *exact_fields), right_key),
        verify_batches,
        _LINKS_SCHEMA,
    )


def _verify_candidates(
    left: dict[str, np.ndarray],
    right: dict[str, np.ndarray],
    bitmask: np.ndarray,
    threshold: float,
) -> Columns:
    """Check the pairs in ``bitmask`` by exact cosine similarity, and return link counts and component labels."""
    nodes, copies, vectors = (
        np.concatenate([left[name], right[name]])
        for name in ("nodes", "copies", "vectors")
    )
    norms = np.linalg.norm(vectors, axis=1)
    right_start = len(left["nodes"])
    link_counts = np.zeros(len(nodes), np.int64)
    labels = nodes.copy()
    for row, row_mask in enumerate(bitmask.reshape(right_start, -1)):
        neighbours = right_start + np.flatnonzero(np.unpackbits(row_mask))
        neighbours = neighbours[
            vectors[neighbours] @ vectors[row] / (norms[neighbours] * norms[row])
            >= threshold
        ]
        link_counts[row] += copies[neighbours].sum()
        link_counts[neighbours] += copies[row]
        merge_labels(labels, np.append(neighbours, row))
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "links": link_counts[is_linked],
        "joined": labels[is_linked],
    }


def _deserialize_quantised_tile(tile: pa.Scalar) -> QuantisedTile:
    scales = _deserialize_array(tile["scales"], np.float64)
    errors = _deserialize_array(tile["errors"], np.float64)
    return QuantisedTile(
        _deserialize_array(tile["codes"], np.int8).reshape(len(scales), -1),
        scales,
        errors,
    )


def _deserialize_exact_tile(tile: pa.Scalar) -> dict[str, np.ndarray]:
    nodes = _deserialize_array(tile["nodes"], np.int64)
    copies = _deserialize_array(tile["copies"], np.int64)
    return {
        "nodes": nodes,
        "copies": copies,
        "vectors": _deserialize_array(tile["vectors"], np.float64).reshape(
            len(nodes), -1
        ),
    }


def _deserialize_array(blob: pa.Scalar, dtype: type) -> np.ndarray:
    return np.frombuffer(blob.as_py(), dtype)
