"""Connected components of a bounded set of edges."""

import numpy as np
import pyarrow as pa

from reviewloom.kernels.arrays import encode


def merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges, labelling each with its smallest node index."""
    while True:
        src, dst = labels[src], labels[dst]
        unmerged = src != dst
        if not unmerged.any():
            return labels
        src = src[unmerged]
        dst = dst[unmerged]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def label_nodes(edges: pa.Table) -> pa.Table:
    """Map each ``node`` of the edges ``a``, ``b`` to ``label``, its component's representative."""
    edges = edges.sort_by([("a", "ascending"), ("b", "ascending")])
    endpoints, nodes = encode(pa.chunked_array(edges["a"].chunks + edges["b"].chunks))
    labels = merge_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "label": nodes.take(labels)})
