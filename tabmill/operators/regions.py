"""A k-d tree that partitions feature space into regions with similar numbers of points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Floating-point tolerance so that a region exactly at the search radius is not pruned.
_ROUNDING_MARGIN = 1 + 1e-12


def _median_split_threshold(values: np.ndarray) -> float:
    """Return a split threshold near the median that leaves both sides non-empty."""
    median = np.median(values)
    is_left = values < median if median == values.max() else values <= median
    left_max = values[is_left].max()
    right_min = values[~is_left].min()
    midpoint = left_max / 2 + right_min / 2
    return midpoint if left_max <= midpoint < right_min else left_max


class Regions:
    """A k-d tree covering all of space, with at most ``capacity`` distinct ``points`` per leaf."""

    def __init__(self, points: np.ndarray, capacity: int) -> None:
        self._cuts: dict[int, tuple[int, float, int]] = {}
        stack = [(0, points)]
        while stack:
            node_id, node_points = stack.pop()
            if len(node_points) <= capacity or (node_points == node_points[0]).all():
                continue
            axis = int(
                np.abs(node_points - np.median(node_points, axis=0))
                .sum(axis=0)
                .argmax()
            )
            threshold = _median_split_threshold(node_points[:, axis])
            left_id = 2 * len(self._cuts) + 1
            self._cuts[node_id] = (axis, threshold, left_id)
            is_left = node_points[:, axis] <= threshold
            stack += [
                (left_id, node_points[is_left]),
                (left_id + 1, node_points[~is_left]),
            ]

    def members(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty region's ID and the indices of its points in ascending order."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_id, indices = stack.pop()
            if not len(indices):
                continue
            if node_id in self._cuts:
                axis, threshold, left_id = self._cuts[node_id]
                is_left = points[indices, axis] <= threshold
                stack += [(left_id, indices[is_left]), (left_id + 1, indices[~is_left])]
            else:
                yield node_id, indices

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the region ID of each point."""
        region_ids = np.zeros(len(points), np.int32)
        for region_id, indices in self.members(points):
            region_ids[indices] = region_id
        return region_ids

    def visitors(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region's ID and the indices of outside points whose radius overlaps it."""
        region_ids = self.locate(points)
        max_squared_distances = squared_radii * _ROUNDING_MARGIN
        stack = [(0, np.arange(len(points)), np.zeros(points.shape))]
        while stack:
            node_id, indices, squared_offsets = stack.pop()
            if node_id not in self._cuts:
                if len(external_indices := indices[region_ids[indices] != node_id]):
                    yield node_id, external_indices
                continue
            axis, threshold, left_id = self._cuts[node_id]
            split_offsets = points[indices, axis] - threshold
            for child_id, offsets in (
                (left_id, split_offsets),
                (left_id + 1, -split_offsets),
            ):
                child_squared_offsets = squared_offsets.copy()
                child_squared_offsets[:, axis] = np.maximum(
                    child_squared_offsets[:, axis], np.maximum(offsets, 0) ** 2
                )
                in_radius = (
                    child_squared_offsets.sum(axis=1) <= max_squared_distances[indices]
                )
                if in_radius.any():
                    stack.append(
                        (child_id, indices[in_radius], child_squared_offsets[in_radius])
                    )
