"""Tests for near-duplicate embedding detection against a brute-force all-pairs baseline. The vectors are random."""

import math

import numpy as np
import pytest

from annalake.llm.embedding_dedup import PivotIndex, embedding_groups
from annalake.llm.queries import embedding_duplicates, read_corpus_table
from tests.llm.corpus import sort_rows, label_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_adjacency(rows) -> np.ndarray:
    vectors = np.array([row[1] for row in rows], np.float32).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(rows), dtype=bool)
    )


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_clusters_chains_and_duplicates_match_brute_force_across_pages(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(200, 16))
    cluster = base_vectors[0] + rng.normal(scale=0.02, size=(150, 16))
    chain = [
        [math.cos(0.15 * step), math.sin(0.15 * step), *[0] * 14] for step in range(12)
    ]
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:5],
            cluster[:5],
            3 * base_vectors[:20],
            chain,
            make_vectors_at_cosine(rng, base_vectors, 0.979),
        ]
    )
    rows = [
        (1000 - i, vector.tolist(), int(i % 50 == 7))
        for i, vector in enumerate(vectors)
    ]

    adjacency = brute_force_adjacency(rows)
    ids = [row[0] for row in rows]
    group_ids = label_connected_components(ids, lambda i, j: adjacency[i, j])
    actual = embedding_groups(
        spark.createDataFrame(rows, SCHEMA), index=PivotIndex(page_size=40)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        zip(
            ids, adjacency.sum(1).tolist(), group_ids, np.equal(ids, group_ids).tolist()
        )
    )


@pytest.mark.parametrize("common_direction", [0, 1.5])
def test_recall_is_high_at_similarity_threshold(spark, common_direction):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2000, 64)) + common_direction
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.9801)]
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    actual = (
        embedding_groups(spark.createDataFrame(rows, SCHEMA))
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    expected = brute_force_adjacency(rows).sum(1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_distance_preserving_sketches_have_full_recall_at_threshold(spark):
    rng = np.random.default_rng(3)
    low_dim_vectors = rng.normal(size=(300, 8))
    # These vectors span fewer dimensions than a sketch has, so only the rounding tolerance prevents missed links.
    vectors = (
        np.vstack(
            [low_dim_vectors, make_vectors_at_cosine(rng, low_dim_vectors, 0.98001)]
        )
        @ np.linalg.qr(rng.normal(size=(64, 8))).Q.T
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    exhaustive_index = PivotIndex(
        described_by=16, listed_under=16, min_shared=1, max_sample_bytes=16 * 64 * 4
    )
    actual = (
        embedding_groups(spark.createDataFrame(rows, SCHEMA), index=exhaustive_index)
        .toArrow()
        .sort_by("vec_id")
    )
    assert actual["n_links"].to_pylist() == brute_force_adjacency(rows).sum(1).tolist()


def test_links_vectors_whose_dimension_is_missing_from_sample(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (2, [1.0, 2.1], 0),
        (3, [1.0, 2.0, 3.0], 0),
        (4, [1.0, 2.0, 3.1], 0),
    ]
    actual = embedding_groups(
        spark.createDataFrame(rows, SCHEMA), index=PivotIndex(max_sample_bytes=1)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    )


def test_links_duplicate_rows_but_not_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *(
            (20, [1.0, 2.0], None),
            (21, [1.0, 2.0], None),
            (None, [1.0, 2.0], 1),
            (22, [1.0, 2.0, 0.0], 1),
        ),
        *(
            (30, [1.0, 2.0], 1),
            (30, [1.0, 2.0], 1),
            (31, [1e38, 2e38], 1),
            (32, [1e-40, 2e-40], 1),
        ),
    ]
    assert sort_rows(
        embedding_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    ) == sort_rows(
        (
            (vec_id, 3, 30, vec_id == 30)
            if vec_id in (30, 31, 32)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id, _, _ in rows
    )


def test_empty_input_with_extra_columns_returns_no_groups(spark, with_clashing_columns):
    assert (
        embedding_groups(
            with_clashing_columns(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )


def test_query_finds_near_duplicates_of_sample_embeddings(
    spark, sample_dir, as_data_dir
):
    rows = (
        read_corpus_table(spark, sample_dir("sf0.01"), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    near_duplicates = make_vectors_at_cosine(
        np.random.default_rng(2), np.array([row.embedding for row in rows]), 0.985
    )
    rows += [
        (row.vec_id + len(rows), vector.tolist(), row.label)
        for row, vector in zip(rows, near_duplicates)
    ]
    data_dir = as_data_dir(spark.createDataFrame(rows, SCHEMA), "embeddings")
    actual = (
        embedding_duplicates(spark, data_dir)
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    expected = brute_force_adjacency(rows).sum(1)
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 0
