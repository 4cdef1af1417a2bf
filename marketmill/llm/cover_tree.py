"""Cover trees over normalized vectors, and a dual-tree traversal for similarity joins.

Distances are chords between unit vectors, so a cosine threshold is a distance threshold and the
triangle inequality holds. See Beygelzimer, Kakade and Langford (2006) and Curtin et al. (2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np

from marketmill.llm.batches import lengths_to_bounds, concat_ranges, run_starts

# Exceeds the rounding error of a chord distance, so bounds alone never decide borderline pairs.
DISTANCE_TOLERANCE = 1e-6
# Smaller subtrees cost more to traverse than pruning saves, so their points attach to the parent.
_MIN_SUBTREE = 16
_NODES_PER_STEP = 512


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows of any magnitude."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """A hierarchy of nested epsilon-nets whose covering radius halves at each level.

    `order` permutes the input rows so that each node covers the slice from its `start` to its
    `end`, centred on the first row. Node 0 is the root; a leaf holds one point and is its own child.
    """

    def __init__(self, vectors: np.ndarray):
        points = normalize_vectors(vectors)
        self.order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        children = []
        for node, (start, end) in enumerate(spans):
            if end - start == 1:
                radii.append(0.0)
                children.append((node, 1))
                continue
            members = self.order[start:end]
            radii.append(
                chord_distance((points[members] @ points[members[0]]).min())
                + DISTANCE_TOLERANCE
            )
            permutation, sizes = _split_into_subtrees(points[members], radii[-1])
            self.order[start:end] = members[permutation]
            children.append((len(spans), len(sizes)))
            bounds = (start + lengths_to_bounds(sizes)).tolist()
            spans.extend(zip(bounds, bounds[1:]))
        self.start, self.end = np.array(spans).T
        self.radius = np.array(radii)
        self.first_child, self.n_children = np.array(children).T
        self.points, self.vectors = (
            points[self.order],
            _rescale_vectors(vectors)[self.order],
        )

    def below(self, nodes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the children of `nodes` in batches, each child with its parent's index in `nodes`."""
        children = concat_ranges(self.first_child[nodes], self.n_children[nodes])
        parents = np.repeat(np.arange(len(nodes)), self.n_children[nodes])
        split_indices = range(_NODES_PER_STEP, len(children), _NODES_PER_STEP)
        return list(
            zip(np.split(children, split_indices), np.split(parents, split_indices))
        )


def find_linked_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose point pairs all meet `min_cosine`, covering each match exactly once.

    A node pair is pruned if its bounding balls are beyond the distance threshold, and emitted whole
    if they are entirely within it. For a self-join, symmetric duplicates are skipped.
    """
    max_distance = chord_distance(min_cosine)
    root = np.zeros(1, int)

    def visit(a: np.ndarray, b: np.ndarray, is_candidate: np.ndarray):
        cosine = left.points[left.start[a]] @ right.points[right.start[b]].T
        search_radius = (
            max_distance
            + left.radius[a].max()
            + right.radius[b].max()
            + DISTANCE_TOLERANCE
        )
        rows, columns = np.divmod(
            np.flatnonzero(is_candidate & (cosine >= 1 - search_radius**2 / 2)), len(b)
        )
        a = a[rows]
        b = b[columns]
        cosine = cosine[rows, columns]
        distance = chord_distance(cosine)
        radius_sum = left.radius[a] + right.radius[b]
        is_near = distance - radius_sum <= max_distance + DISTANCE_TOLERANCE
        if left is right:
            is_near &= left.start[a] <= right.start[b]
        is_linked = is_near & (
            distance + radius_sum <= max_distance - DISTANCE_TOLERANCE
        )
        is_borderline = is_near & ~is_linked & (radius_sum == 0)
        exact_cosine = _cosine_similarity(
            left.vectors[left.start[a[is_borderline]]],
            right.vectors[right.start[b[is_borderline]]],
        )
        is_linked[is_borderline] = exact_cosine >= min_cosine
        yield a[is_linked], b[is_linked]

        should_recurse = is_near & ~is_linked & (radius_sum > 0)
        if should_recurse.any():
            a, rows = np.unique(a[should_recurse], return_inverse=True)
            b, columns = np.unique(b[should_recurse], return_inverse=True)
            is_candidate = np.zeros((len(a), len(b)), bool)
            is_candidate[rows, columns] = True
            for (a_batch, rows), (b_batch, columns) in product(
                left.below(a), right.below(b)
            ):
                if (child_mask := is_candidate[:, columns][rows]).any():
                    yield from visit(a_batch, b_batch, child_mask)

    return ((a, b) for a, b in visit(root, root, np.ones((1, 1), bool)) if len(a))


def _split_into_subtrees(
    points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation grouping points by child, node centre first, and each child's size."""
    if radius < 8 * DISTANCE_TOLERANCE:
        return np.arange(len(points)), np.ones(len(points), int)
    centre_ids = _build_epsilon_net(
        points, 2 ** (np.ceil(np.log2(radius - 2 * DISTANCE_TOLERANCE)) - 1)
    )
    centre_ids = np.where(
        np.bincount(centre_ids)[centre_ids] < _MIN_SUBTREE,
        np.arange(len(points)),
        centre_ids,
    )
    is_leaf = np.bincount(centre_ids)[centre_ids] == 1
    permutation = np.lexsort(
        (centre_ids != np.arange(len(points)), centre_ids, is_leaf & (centre_ids > 0))
    )
    return permutation, np.diff(run_starts(centre_ids[permutation]), append=len(points))


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within `radius`.

    Centres are more than `radius` apart, and point 0 is always a centre.
    """
    min_cosine = 1 - radius**2 / 2
    centre_ids = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_NODES_PER_STEP]
        too_close = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for row in np.flatnonzero(too_close.any(axis=1)):
            if is_centre[row]:
                is_centre &= ~too_close[row]
        new_centres = candidates[is_centre]
        uncovered = np.delete(uncovered, np.flatnonzero(is_centre))
        within_radius = points[uncovered] @ points[new_centres].T >= min_cosine
        is_covered = within_radius.any(axis=1)
        centre_ids[uncovered[is_covered]] = new_centres[
            within_radius[is_covered].argmax(axis=1)
        ]
        uncovered = uncovered[~is_covered]
    return centre_ids


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, so that their squares cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
