"""Tests for embedding near-duplicate detection, checked against the full cosine similarity matrix."""

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    reference_component_ids,
    with_clashing_columns,
)
from tests.rows import INF, NAN, collect_records, table
from tickloom.llm.embeddings import QuantisedTile, find_embedding_duplicates


def make_embeddings(spark, rows):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    return table(spark, "vec_id bigint, embedding array<double>, label int", records)


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def extract_dedup_results(rows):
    return [(row["n_links"], row["component_id"], row["kept"]) for row in rows]


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_similarity_bound_has_no_false_negatives(dimensions):
    vectors = np.random.default_rng(dimensions).standard_cauchy((300, dimensions))
    tile = QuantisedTile.of(vectors)
    similarities = cosine_similarity_matrix(vectors)
    for threshold in np.quantile(similarities, np.linspace(0, 1, 21), method="nearest"):
        assert tile.possibly_above(tile, threshold)[similarities >= threshold].all()


def test_similarity_bound_prunes_pairs_well_below_threshold():
    vectors = np.random.default_rng(0).normal(size=(300, 64))
    tile = QuantisedTile.of(vectors)
    assert (
        cosine_similarity_matrix(vectors)[tile.possibly_above(tile, 0.2)].min() > 0.175
    )


@pytest.mark.parametrize(
    ("tile_rows", "partners", "label"),
    [(2048, 8, None), (25, 8, "label"), (25, 3, "label")],
)
def test_edges_and_components_match_brute_force(spark, tile_rows, partners, label):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))[np.minimum(rng.integers(0, 60, 400), 39)]
    vectors = (centroids + rng.normal(0, 0.15, centroids.shape)) * rng.uniform(
        0.1, 9, (400, 1)
    )
    vectors[rng.integers(0, 400, 40)] = vectors[0]
    labels = rng.integers(0, 2, 400)
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & ~np.eye(400, dtype=bool)
        & ((labels[:, None] == labels) | (label is None))
    )
    component_ids = reference_component_ids(400, np.argwhere(adjacency))
    df = make_embeddings(spark, zip(range(400), vectors.tolist(), labels.tolist()))
    actual = extract_dedup_results(
        collect_records(
            find_embedding_duplicates(df, 0.98, label, tile_rows, partners), "vec_id"
        )
    )
    assert actual == [
        (adjacency[i].sum(), min_id, min_id == i)
        for i, min_id in enumerate(component_ids)
    ]


def test_chain_with_edges_from_different_waves_forms_one_component(spark):
    chain = [(i, [np.cos(0.15 * i), np.sin(0.15 * i)], 0) for i in range(9)]
    df = make_embeddings(spark, [*chain, (9, [1.0, 0.0], 1), (10, [1.0, 0.01], 1)])
    actual = extract_dedup_results(
        collect_records(
            find_embedding_duplicates(df, tile_rows=3, partners_per_wave=1), "vec_id"
        )
    )
    assert actual == [
        (1, 0, True),
        *[(2, 0, False)] * 7,
        (1, 0, False),
        (1, 9, True),
        (1, 9, False),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [-INF, 1.0]] * 2
    rows = [
        (None, [1.0, 2.0], 0),
        *[(i, vector, 0) for i, vector in enumerate(invalid_vectors)],
    ]
    rows += [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0, 0.0], 0),
        (15, [-1.0, -2.0], 0),
    ]
    rows += [
        (20, [1.0, 2.0], 0),
        (20, [1.0, 2.0], 0),
        (21, [1e300, 2e300], 0),
        (22, [1e-300, 2e-300], 0),
    ]
    actual = collect_records(
        find_embedding_duplicates(
            with_clashing_columns(make_embeddings(spark, rows), "kept")
        ),
        "vec_id",
    )
    singletons = [(0, vec_id, True) for vec_id in [None, *range(16)]]
    assert extract_dedup_results(actual) == [
        *singletons,
        (3, 20, True),
        (3, 20, True),
        (3, 20, False),
        (3, 20, False),
    ]
    assert_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert (
        find_embedding_duplicates(make_embeddings(spark, []))
        .select("n_links", "component_id", "kept")
        .isEmpty()
    )
