"""Gram matrices, norms and distance bounds for dense vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.kernels.arrays import to_lists, to_matrix

# Tolerance for score rounding and floating-point error in distance bounds.
DISTANCE_TOLERANCE = 1e-4

# Number of vectors compared against all pivots per batch.
VECTORS_PER_BATCH = 256


def gram_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix, flattened to ``index`` and ``value`` columns."""
    matrices = (to_matrix(batch[0]) for batch in batches)
    gram = np.ravel(sum((matrix.T @ matrix for matrix in matrices), start=0.0))
    yield pa.record_batch({"index": np.arange(len(gram)), "value": gram})


def gram_roots(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``G^(1/2)`` and ``G^(-1/2)``, up to a rotation, for a slightly regularized ``G``.

    A pair's score is bounded by the query's norm under the first transform (``strength``) times
    the item's norm under the second (``reach``).
    """
    eigenvalues, basis = np.linalg.eigh(gram)
    scale = np.sqrt(np.abs(eigenvalues) + 1e-9 * eigenvalues.max() + 1e-100)
    return basis * scale, basis / scale


def transformed_norms(vectors: pa.Array, transform: np.ndarray) -> pa.Array:
    """Return the L2 norm of each vector after multiplying it by ``transform``."""
    return pa.array(np.linalg.norm(to_matrix(vectors) @ transform, axis=1))


def nearest_cells(vectors: pa.Array, pivots: dict[int, np.ndarray]) -> pa.StructArray:
    """Return the ``cell`` and ``angle`` of each unit vector's nearest pivot of equal dimension."""
    cells = np.zeros(len(vectors), np.int32)
    angles = np.zeros(len(vectors))
    for rows, _, cosines in _iter_pivot_cosines(vectors, pivots):
        cells[rows], angles[rows] = cosines.argmax(axis=1), _angle(cosines.max(axis=1))
    return pa.StructArray.from_arrays([cells, angles], ["cell", "angle"])


def find_candidate_cells(
    vectors: pa.Array,
    min_scores: pa.Array,
    pivots: dict[int, np.ndarray],
    radii: dict[int, np.ndarray],
) -> pa.Array:
    """For each unit vector, return the cells that may contain a match meeting its minimum cosine.

    A cell is pruned if the hyperplane between its pivot and the vector's nearest pivot is too far
    away (Lu, Shen, Chen and Ooi, 2012), or if the spherical cap enclosing its members is.
    ``radii`` holds the angular radii of those caps.
    """
    max_angles = _angle(min_scores.to_numpy()) + DISTANCE_TOLERANCE
    chords = 2 * np.sin(np.minimum(max_angles, np.pi) / 2)
    row_indices, cells = [], []
    for rows, centroids, cosines in _iter_pivot_cosines(vectors, pivots):
        nearest_cell = cosines.argmax(axis=1)
        pivot_distances = (
            np.sqrt(np.maximum(2 - 2 * centroids[nearest_cell] @ centroids.T, 0))
            + DISTANCE_TOLERANCE
        )
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        cap_distances = _angle(cosines) - radii.get(centroids.shape[1], np.pi)
        row, cell = np.nonzero(
            (cosine_gaps <= chords[rows, None] * pivot_distances)
            & (cap_distances <= max_angles[rows, None])
        )
        row_indices.append(rows[row])
        cells.append(cell)
    row_indices = np.concatenate(row_indices)
    cells = np.concatenate(cells).astype(np.int32)
    return to_lists(
        cells[np.argsort(row_indices)], np.bincount(row_indices, minlength=len(vectors))
    )


def _iter_pivot_cosines(
    vectors: pa.Array, pivots: dict[int, np.ndarray]
) -> Iterator[tuple]:
    """Yield row indices, pivots and cosine similarities per batch of equal-dimension vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    batch_ids = (
        dims.astype(np.int64) * len(dims) + np.arange(len(dims)) // VECTORS_PER_BATCH
    )
    for batch_id in np.unique(batch_ids):
        rows = np.flatnonzero(batch_ids == batch_id)
        dim = dims[rows[0]]
        centroids = pivots.get(dim, np.zeros((1, dim)))
        yield rows, centroids, to_matrix(vectors.take(rows)) @ centroids.T


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
