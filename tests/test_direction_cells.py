"""Tests for cell pruning in a large tile of unit vectors, using synthetic clusters."""

import numpy as np
import pyarrow as pa

from reviewloom.kernels import cells
from reviewloom.kernels.arrays import from_matrix
from reviewloom.operators.search import tiles


def test_cell_index_prunes_most_pairs_without_losing_matches(monkeypatch):
    pair_counts = []
    original_visits = cells._CellIndex._visits
    rng = np.random.default_rng(1)

    def spy_visits(*args):
        for query_batch, item_batch in original_visits(*args):
            pair_counts.append(len(query_batch) * len(item_batch))
            yield query_batch, item_batch

    num_vectors = 12_000
    noise = rng.normal(size=(num_vectors, 8)) * 10.0 ** rng.integers(
        -6, 1, (num_vectors, 1)
    )
    vectors = rng.normal(size=(20, 8))[rng.integers(0, 20, num_vectors)] + noise
    vectors[::11] = vectors[0]
    weights = from_matrix(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    ids = [f"{i:05}" for i in range(num_vectors)]
    depths = rng.choice([0, 1, 6], num_vectors)
    min_scores = rng.choice([-np.inf, 0.9, 1], num_vectors)
    limits = {"depth": depths, "floor": min_scores}
    parts = [
        {"query": ids, "weights": weights, **limits},
        {"item": ids, "weights": weights},
    ]
    tile = pa.concat_tables(map(pa.table, parts), promote_options="default")
    monkeypatch.setattr(cells._CellIndex, "_visits", spy_visits)
    sort_keys = [("query", "ascending"), ("rank", "ascending")]
    assert tiles.COSINE_SCORER(tile).sort_by(sort_keys) == tiles.DENSE_SCORER(
        tile
    ).sort_by(sort_keys)
    assert 0 < sum(pair_counts) < num_vectors**2 / 5
