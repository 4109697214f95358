"""Test lattice hashing against a brute-force pairwise comparison of random vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewloom.llm import embeddings
from reviewloom.llm.embeddings import embedding_groups
from reviewloom.llm.kernels.lattice import LatticeHash, e8_roots, nearest_e8
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.graphs import connected_components
from tests.llm.samples import table, with_clashing_columns


def vectors(spark, rows: list[tuple]):
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_clashing_columns(table(spark, rows, schema))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def at_cosine(
    draw: np.random.Generator, units: np.ndarray, cosine: float
) -> np.ndarray:
    noise = draw.normal(size=units.shape)
    orthogonal = l2_normalize(
        noise - (noise * units).sum(axis=1, keepdims=True) * units
    )
    return cosine * units + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(11).normal(0, 2, (500, 8))
    roots = e8_roots()
    nearest = nearest_e8(points)
    assert len({tuple(root) for root in roots}) == 240 and set(
        (roots**2).sum(axis=1)
    ) == {2}
    assert not (nearest.sum(axis=1) % 2).any() and not np.ptp(nearest % 1, axis=1).any()
    assert ((points - nearest) @ roots.T).max() <= 1


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(12)
    originals = l2_normalize(rng.normal(size=(1_000, 64)))
    neighbours = map(
        at_cosine, [rng] * 2, np.split(originals, [700]), [0.930001, 0.929999]
    )
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(np.vstack([originals, *neighbours]).tolist())
    ]
    _, link_counts = zip(
        *collect_sorted_rows(
            embedding_groups(vectors(spark, rows)), "vec_id", "n_links"
        )
    )
    assert (
        np.mean(link_counts[:700]) >= 0.98
        and max(link_counts) == 1
        and not any(link_counts[700:1_000])
    )


def test_skewed_cluster_results_are_independent_of_tile_size(spark, monkeypatch):
    rng = np.random.default_rng(13)
    matrix = l2_normalize(rng.normal(size=(450, 24)))
    labels = rng.integers(2, size=450)
    matrix[:150] = at_cosine(rng, matrix[[0] * 150], 0.995)
    matrix[150:170] = matrix[5]
    for i in range(171, 200):
        matrix[i] = at_cosine(rng, matrix[[i - 1]], 0.96)[0]
    labels[170:200] = 0
    adjacency = (matrix @ matrix.T >= 0.93) & (labels == labels[:, None])
    component_ids = [
        members[0]
        for members in connected_components(450, np.argwhere(adjacency).tolist())
    ]
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(450)
    ]

    vectors_df = vectors(
        spark, list(zip(range(450), (3 * matrix).tolist(), labels.tolist()))
    )
    assert_rows(embedding_groups(vectors_df, recall=0.9999), expected)
    monkeypatch.setattr(embeddings, "VECTORS_PER_TILE", 30)
    assert_rows(embedding_groups(vectors_df, recall=0.9999), expected)


def test_skewed_region_replicates_vectors_only_to_probed_tiles(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_TILE", 10)
    matrix = np.random.default_rng(14).normal(size=(2_000, 32))
    lattice = LatticeHash()
    region_df = vectors(
        spark, [(n, vector, 0) for n, vector in enumerate(matrix.tolist())]
    )
    constant_columns = {
        "block": "0",
        "copies": 1,
        "table": 0,
        "length": 32,
        "region": 0,
        "n_rows": 2_000,
    }
    region_df = region_df.selectExpr("vec_id AS node", "vec_id AS rank", "embedding")
    region_df = region_df.withColumns(
        {name: F.lit(value) for name, value in constant_columns.items()}
    )
    tiled_df = embeddings._split_skewed_bundles(embeddings._visits(region_df, lattice))
    tile_counts_df = tiled_df.groupBy(
        "bundle", "asking_piece", "answering_piece"
    ).count()
    tile_sizes = [size for (size,) in collect_sorted_rows(tile_counts_df, "count")]
    # An all-pairs join of the region's 200 chunks would replicate each vector 399 times.
    assert (
        sum(tile_sizes) / len(matrix) <= 2 * (1 + lattice.probes) + 5
        and max(tile_sizes) <= 40
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 1)]
    rows += [(33, [1.0, 2.0, 0.0], 0)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1.0, 2.0], 0)] * 2 + [
        (2, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
    ]
    expected_duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert_rows(
        embedding_groups(vectors(spark, rows)),
        expected_singletons + expected_duplicates,
    )


def test_handles_empty_input_and_rejects_low_threshold(spark):
    assert embedding_groups(vectors(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="too fine"):
        embedding_groups(vectors(spark, []), min_cosine=0.1)
