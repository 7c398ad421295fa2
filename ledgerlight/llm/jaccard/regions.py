"""Pivot selection, Voronoi partitioning and the recursive similarity join within a single task.

Each region's *home* members are matched against all of its members. Splitting a region loses no matches: a home
member moves to the cell of its nearest pivot, and any member that the triangle inequality cannot prove to be more
than ``radius`` from a cell is replicated into it as a non-home member. Members far from all pivots form one extra
cell, the remainder (Jacox and Samet, "Metric space similarity joins", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ledgerlight.llm.jaccard.shingles import ShingleSets
from ledgerlight.llm.support import arrays

PIVOT_SAMPLE_SIZE = 32
MAX_PIVOT_DISTANCE = 0.5
MIN_SPLIT_SIZE = 16
MIN_SPLIT_PROGRESS = 0.1
MAX_MATRIX_CELLS = 1 << 21
# Floating-point tolerance for distance bounds, always applied so that borderline pairs are compared exactly.
EPSILON = 1e-9


class CellAssignments(NamedTuple):
    """Parallel arrays of ``member`` index, assigned ``cell``, ``home`` flag and ``distance`` to the cell's pivot."""

    member: np.ndarray
    cell: np.ndarray
    home: np.ndarray
    distance: np.ndarray


def choose_pivots(sample: ShingleSets) -> list[np.ndarray]:
    """Return one pivot per cluster in ``sample``, made of the shingles found in a majority of the cluster's sets.

    Two pivots in the same cluster would only replicate it into both cells. A cluster's consensus set is also about
    half as far from its members as they are from each other, which tightens the triangle inequality bounds.
    """
    pivots = []
    while len(sample):
        in_cluster = sample.distances(next(iter(sample))) < MAX_PIVOT_DISTANCE
        shingles, counts = np.unique(sample.take(in_cluster).values, return_counts=True)
        pivots.append(shingles[2 * counts > in_cluster.sum()])
        sample = sample.take(~in_cluster)
    return pivots


def assign_to_cells(
    sets: ShingleSets, is_home: np.ndarray, pivots: list[np.ndarray], radius: float
) -> CellAssignments:
    """Assign members to the Voronoi cells of ``pivots``.

    The last cell is the remainder, where every distance is reported as ``MAX_PIVOT_DISTANCE``.

    If ``x`` is a home member of pivot ``p`` and ``y`` is within ``radius`` of ``x``, then ``y`` is within
    ``MAX_PIVOT_DISTANCE + radius`` of ``p``, and ``p`` is at most ``2 * radius`` further from ``y`` than any other pivot.
    """
    distances = np.array([sets.distances(pivot) for pivot in pivots])
    min_distance = distances.min(0)
    home_cell = np.where(
        min_distance <= MAX_PIVOT_DISTANCE, distances.argmin(0), len(pivots)
    )
    in_window = (
        distances
        <= np.minimum(min_distance + 2 * radius, MAX_PIVOT_DISTANCE + radius) + EPSILON
    )
    cell, member = np.nonzero(
        np.vstack([in_window, min_distance >= MAX_PIVOT_DISTANCE - radius - EPSILON])
    )
    distance = np.vstack([distances, np.full(len(sets), MAX_PIVOT_DISTANCE)])[
        cell, member
    ]
    return CellAssignments(
        member, cell, is_home[member] & (cell == home_cell[member]), distance
    )


def find_similar_pairs(
    sets: ShingleSets, is_home: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each match from a home member to another member exactly once, in batches of (source, target) indices."""
    stack = [(np.arange(len(sets)), is_home, True)]
    while stack:
        members, home_mask, can_split = stack.pop()
        region = sets.take(members)
        if can_split and home_mask.sum() >= MIN_SPLIT_SIZE:
            sample = region.take(
                np.flatnonzero(home_mask)[: min(PIVOT_SAMPLE_SIZE, len(members) // 4)]
            )
            assignments = assign_to_cells(
                region, home_mask, choose_pivots(sample), float(1 - threshold)
            )
            for cell in np.unique(assignments.cell[assignments.home]):
                in_cell = assignments.cell == cell
                has_shrunk = in_cell.sum() <= (1 - MIN_SPLIT_PROGRESS) * len(members)
                stack.append(
                    (
                        members[assignments.member[in_cell]],
                        assignments.home[in_cell],
                        has_shrunk,
                    )
                )
        elif home_mask.any():
            intersection = _intersection_sizes(region, home_mask)
            union = region.sizes[home_mask, None] + region.sizes - intersection
            source, target = np.nonzero(
                intersection * threshold.denominator >= union * threshold.numerator
            )
            source = members[home_mask][source]
            target = members[target]
            yield source[source != target], target[source != target]


def _intersection_sizes(sets: ShingleSets, mask: np.ndarray) -> np.ndarray:
    """Count the shingles each set selected by ``mask`` shares with every other set, using incidence matrix products."""
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    row = arrays.segment_ids(sets.sizes)[is_shared]
    column = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    num_columns = np.count_nonzero(counts > 1)
    batch_size = max(1, MAX_MATRIX_CELLS // len(sets))
    intersection = np.zeros((np.count_nonzero(mask), len(sets)), np.int64)
    for start in range(0, num_columns, batch_size):
        in_batch = (column >= start) & (column < start + batch_size)
        incidence = np.zeros(
            (len(sets), min(batch_size, num_columns - start)), np.float32
        )
        incidence[row[in_batch], column[in_batch] - start] = 1
        intersection += (incidence[mask] @ incidence.T).astype(np.int64)
    return intersection
