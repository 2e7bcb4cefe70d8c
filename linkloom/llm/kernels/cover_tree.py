"""Cover trees over unit vectors, with a dual-tree traversal for finding close pairs."""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linkloom.llm.kernels.arrays import concat_ranges

# Distances computed from dot products have a rounding error of about 1e-8 near zero. Bounds use a wider margin.
_DISTANCE_TOLERANCE = 1e-6


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _distance_to_cosine(distance: np.ndarray) -> np.ndarray:
    """Invert :func:`cosine_to_distance`. Distances over 2, the maximum for unit vectors, map to less than -1."""
    return np.square(distance) * -0.5 + 1


class CoverTree(NamedTuple):
    """A cover tree rooted at node 0. Each node's subtree lies within ``radius`` of its ``centre`` point.

    A node's children are numbered consecutively, and the first shares its parent's centre. A leaf is
    treated as its own only child, so a traversal can stay on it while descending the other tree.
    """

    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    fanout: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, radii: np.ndarray) -> "CoverTree":
        """Build a tree over balls, each given by a unit vector and a radius. Use radius 0 for a plain point."""
        distances = cosine_to_distance(points @ points.T)
        np.fill_diagonal(distances, 0)
        groups = [np.roll(np.arange(len(points)), -distances.max(axis=1).argmin())]
        nodes = []
        for members in groups:
            radius = (distances[members[0], members] + radii[members]).max()
            children = (
                list(_partition_by_centres(members, distances))
                if len(members) > 1
                else []
            )
            nodes.append(
                (
                    members[0],
                    radius,
                    len(groups) if children else len(nodes),
                    len(children) or 1,
                )
            )
            groups.extend(children)
        return cls(points, *map(np.array, zip(*nodes)))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated child indices of ``nodes``."""
        return concat_ranges(self.first_child[nodes], self.fanout[nodes])

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        for field in self:
            np.save(buffer, field)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        buffer = io.BytesIO(data)
        return cls(*(np.load(buffer) for _ in cls._fields))


def _partition_by_centres(
    members: np.ndarray, distances: np.ndarray
) -> Iterator[np.ndarray]:
    """Partition points around centres more than the level's radius apart. Each group starts with its centre.

    Radii are powers of two. Levels at which the first member would still cover all others are skipped.
    """
    max_distance = distances[members[0], members].max()
    if max_distance < _DISTANCE_TOLERANCE:
        yield from members[:, None]
        return
    radius = 2.0
    while radius >= max_distance:
        radius /= 2
    while len(members):
        is_covered = distances[members[0], members] <= radius
        yield members[is_covered]
        members = members[~is_covered]


def find_close_pairs(
    left_tree: CoverTree, right_tree: CoverTree, reach: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left index, right index and centre cosine of each pair of balls with a gap of at most ``reach``.

    Both trees are traversed together. A node pair is pruned, along with its descendants, when the distance
    between its centres exceeds ``reach`` plus both covering radii.
    """
    root = np.zeros(1, np.int64)
    stack, matches = [(root, root)], []
    while stack:
        left_nodes, right_nodes = stack.pop()
        left_children, right_children = left_tree.children(
            left_nodes
        ), right_tree.children(right_nodes)
        cosines = (
            left_tree.points[left_tree.centre[left_children]]
            @ right_tree.points[right_tree.centre[right_children]].T
        )
        is_candidate = cosines >= _distance_to_cosine(
            np.add.outer(
                reach + _DISTANCE_TOLERANCE + left_tree.radius[left_children],
                right_tree.radius[right_children],
            )
        )
        is_leaf = left_tree.fanout[left_children] == 1
        rows, columns = np.nonzero(
            is_candidate & is_leaf[:, None] & (right_tree.fanout[right_children] == 1)
        )
        matches.append(
            (
                left_tree.centre[left_children[rows]],
                right_tree.centre[right_children[columns]],
                cosines[rows, columns],
            )
        )
        is_candidate[rows, columns] = False
        has_candidates = is_candidate.any(axis=1)
        stack.extend(
            (left_children[[row]], right_children[is_candidate[row]])
            for row in np.flatnonzero(has_candidates & ~is_leaf)
        )
        # Batch sibling leaves: one matrix multiplication is cheaper than one iteration per leaf.
        if (is_pending_leaf := has_candidates & is_leaf).any():
            stack.append(
                (
                    left_children[is_pending_leaf],
                    right_children[is_candidate[is_pending_leaf].any(axis=0)],
                )
            )
    return tuple(map(np.concatenate, zip(*matches)))
