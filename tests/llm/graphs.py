"""Connected components in plain Python."""

from collections.abc import Iterable


def connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[list[int]]:
    """Return the sorted members of each node's component, for nodes 0 to ``n_nodes - 1``."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return [sorted(members) for members in components]
