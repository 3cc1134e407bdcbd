"""Cover tree construction and dual-tree traversal over a block of unit vectors (Beygelzimer, Kakade and Langford,
"Cover Trees for Nearest Neighbor").
"""

from collections.abc import Iterator

import numpy as np

from lendhouse.llm.arrays import concatenate_ranges, run_offsets

LEAF_SIZE = 16

# Distances derived from dot products are imprecise below this value. Every bound is widened by it, so no pair is missed.
DISTANCE_TOLERANCE = 1e-6

_MIN_RADIUS = 100 * DISTANCE_TOLERANCE
_MATMUL_BATCH_ROWS = 128


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert the cosine similarity of two unit vectors to their Euclidean distance."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """A tree whose scale halves at each level. Children cover their parent at their scale and are more than that apart.

    Points are reordered so that each node is a contiguous range, given by `starts` and `sizes`. The first point in the
    range is the centre of both the node and its first child. `radii` holds the exact covering radii. A leaf is stored
    as its own only child.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        nodes = [(0, len(points), cosine_to_distance(points @ points[0]).max())]
        children = []
        for node_index, (start, size, radius) in enumerate(nodes):
            if size <= LEAF_SIZE or radius <= _MIN_RADIUS:
                children.append((node_index, 1))
                continue
            members = self.order[start : start + size]
            # Skip levels at which the node would have a single child.
            assignments, distances = _build_epsilon_net(
                points[members],
                scale=2 ** np.floor(np.log2(radius - DISTANCE_TOLERANCE)),
            )
            sort_order = np.lexsort((assignments != np.arange(size), assignments))
            members[:] = members[sort_order]
            offsets = run_offsets(assignments[sort_order])
            children.append((len(nodes), len(offsets) - 1))
            nodes += zip(
                start + offsets[:-1],
                np.diff(offsets),
                np.maximum.reduceat(distances[sort_order], offsets[:-1]),
            )
        self.points = points[self.order]
        self.starts, self.sizes, self.radii = map(np.array, zip(*nodes))
        self._first_child, self._child_counts = map(np.array, zip(*children))
        self.is_leaf = self._first_child == np.arange(len(nodes))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concatenate_ranges(self._first_child[nodes], self._child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concatenate_ranges(self.starts[nodes], self.sizes[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.starts[nodes]]


def _build_epsilon_net(
    points: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pick centres more than `scale` apart. Return each point's centre (within `scale`) and distance to it."""
    assignments = np.zeros(len(points), np.int64)
    distances = np.zeros(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_MATMUL_BATCH_ROWS]
        covers_later = np.triu(
            cosine_to_distance(points[candidates] @ points[candidates].T) <= scale, 1
        )
        is_centre = np.ones(len(candidates), bool)
        for candidate in np.flatnonzero(covers_later.any(axis=1)):
            if is_centre[candidate]:
                is_centre &= ~covers_later[candidate]
        centres = candidates[is_centre]
        cosines = points[uncovered] @ points[centres].T
        assignments[uncovered], distances[uncovered] = centres[
            cosines.argmax(axis=1)
        ], cosine_to_distance(cosines.max(axis=1))
        uncovered = uncovered[distances[uncovered] > scale]
    return assignments, distances


def find_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each left-right pair with cosine similarity >= `min_cosine` once, in batches of indices and cosines.

    Both trees are traversed together. A pair of nodes is pruned, along with its descendants, if the distance between
    their centres exceeds the threshold distance plus both covering radii.
    """
    max_distance = cosine_to_distance(min_cosine) + 3 * DISTANCE_TOLERANCE
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        right_centres = right.centres(right_nodes)
        right_bounds = right.radii[right_nodes] + max_distance
        for batch in _iter_batches(left_nodes):
            is_candidate = (
                cosine_to_distance(left.centres(batch) @ right_centres.T)
                <= left.radii[batch, None] + right_bounds
            )
            only_leaves = left.is_leaf[batch] & ~(
                is_candidate & ~right.is_leaf[right_nodes]
            ).any(axis=1)
            yield from _compare(
                left,
                batch[only_leaves],
                right,
                right_nodes[is_candidate[only_leaves].any(axis=0)],
                min_cosine,
            )
            for row in np.flatnonzero(is_candidate.any(axis=1) & ~only_leaves):
                stack.append(
                    (
                        left.children(batch[[row]]),
                        right.children(right_nodes[is_candidate[row]]),
                    )
                )


def _compare(
    left: CoverTree,
    left_leaves: np.ndarray,
    right: CoverTree,
    right_leaves: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    right_members = right.members(right_leaves)
    for batch in _iter_batches(left.members(left_leaves)):
        cosines = left.points[batch] @ right.points[right_members].T
        rows, columns = np.nonzero(cosines >= min_cosine)
        if len(rows):
            yield left.order[batch[rows]], right.order[right_members[columns]], cosines[
                rows, columns
            ]


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _MATMUL_BATCH_ROWS]
        for start in range(0, len(values), _MATMUL_BATCH_ROWS)
    )
