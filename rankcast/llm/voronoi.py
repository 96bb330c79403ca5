"""Task-level Voronoi partitioning and similarity joins for regions of the Jaccard metric space.

A region has *home* members (assigned to it) and *guests* (replicated into it), and is responsible
for home-home and home-guest pairs. A split assigns every such pair that could match to exactly one
subregion, so links are neither lost nor double-counted.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rankcast.llm.components import union_edges
from rankcast.llm.shingle_sets import Sets, jaccard_distances, overlaps

HOME, GUEST, CORE = range(3)

_MAX_LEAF_MEMBERS = 16
_PIVOTS_PER_TASK = 8
_TILE_MEMBERS = 1024
_ROUNDING_TOLERANCE = 1e-9


def cells(
    pivot_distances: np.ndarray,
    is_home: np.ndarray,
    tie_breakers: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign members to Voronoi cells, returning member-by-pivot home and guest masks.

    Pivots within ``radius`` of the minimum distance count as tied and ``tie_breakers`` picks one,
    which avoids skew when members are all similar or all unrelated. By the triangle inequality, a
    member's matches are then assigned to pivots at most three radii further from it than its
    nearest, so it is only replicated to those cells. A home member is only replicated to cells
    numbered below its own, since matches in higher cells are replicated to its cell.
    """
    excess_distances = pivot_distances - pivot_distances.min(axis=1, keepdims=True)
    cumulative_ties = np.cumsum(excess_distances <= radius, axis=1)
    home_cell = np.argmax(
        cumulative_ties > (tie_breakers % cumulative_ties[:, -1])[:, None], axis=1
    )
    cell_ids = np.arange(pivot_distances.shape[1])
    home_cell = np.where(is_home, home_cell, len(cell_ids))[:, None]
    return cell_ids == home_cell, (cell_ids < home_cell) & (
        excess_distances <= 3 * radius + _ROUNDING_TOLERANCE
    )


def split_region(
    radius: float, with_core: bool, members: pa.Table, pivots: pa.Table
) -> pa.Table:
    """Split a batch of a region's members into one row per target ``cell``, with the new ``role``.

    A region without guests can have a *core*: the members within half a radius of the pivots'
    consensus. Core members all match each other, so they get no home cell and are only replicated
    as guests.
    """
    sets = Sets.from_arrow(members["shingles"])
    pivot_sets = Sets.from_arrow(pivots.sort_by("cell")["shingles"])
    is_core = np.zeros((len(sets), 1), bool)
    if with_core:
        is_core = jaccard_distances(sets, pivot_sets.consensus()) <= max(
            radius / 2 - _ROUNDING_TOLERANCE, 0
        )
    is_home = (members["role"].to_numpy() == HOME) & ~is_core[:, 0]
    home_mask, guest_mask = cells(
        jaccard_distances(sets, pivot_sets), is_home, members["draw"].to_numpy(), radius
    )
    assignments = []
    for role, mask in ((HOME, home_mask), (GUEST, guest_mask), (CORE, is_core)):
        rows, cell_ids = np.nonzero(mask)
        role_members = members.select(["region", "key", "copies", "shingles"]).take(
            rows
        )
        role_members = role_members.append_column(
            "role", pa.array(np.full(len(rows), role, np.int32))
        )
        assignments.append(role_members.append_column("cell", pa.array(cell_ids)))
    return pa.concat_tables(assignments)


def join_regions(
    similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a similarity join on members sorted by ``region`` and ``slice``.

    Every slice contains all home members of its region, and slice 0 handles the home-home pairs.
    Matching pairs are not emitted. Each linked member yields its link count and one representative
    of its component, which is enough to preserve the connected components.
    """
    for members, offsets in _iter_complete_slices(batches):
        links = _LinkAccumulator(members, similarity)
        is_home = members["role"].to_numpy() == HOME
        slice_ids = members["slice"].to_numpy()
        for start, end in pairwise(offsets):
            rows = np.arange(start, end)
            links.join(rows[is_home[rows]], rows[~is_home[rows]], slice_ids[start] == 0)
        linked_rows = np.flatnonzero(links.counts)
        keys = members["key"].combine_chunks()
        root_keys = keys.take(links.roots[linked_rows])
        yield pa.record_batch(
            {
                "node": keys.take(linked_rows),
                "other": root_keys,
                "links": links.counts[linked_rows],
            }
        )


class _LinkAccumulator:
    """Accumulates link counts and union-find roots for the rows of a members table."""

    def __init__(self, members: pa.Table, similarity: Fraction):
        self.sets = Sets.from_arrow(members["shingles"])
        self.copies = members["copies"].to_numpy()
        self.similarity = similarity
        self.counts = np.zeros(len(members), np.int64)
        self.roots = np.arange(len(members))
        self.random = np.random.default_rng(0)

    def join(
        self, home_rows: np.ndarray, guest_rows: np.ndarray, include_home_pairs: bool
    ) -> None:
        """Partition recursively by pivots while that prunes enough pairs, then compare the rest."""
        members = np.concatenate([home_rows, guest_rows])
        if len(home_rows) > _MAX_LEAF_MEMBERS:
            pivots = self.sets.take(
                self.random.choice(home_rows, _PIVOTS_PER_TASK, replace=False)
            )
            home_mask, guest_mask = cells(
                jaccard_distances(self.sets.take(members), pivots),
                np.arange(len(members)) < len(home_rows),
                self.random.integers(2**31, size=len(members)),
                float(1 - self.similarity),
            )
            guest_mask[: len(home_rows)] &= include_home_pairs
            pairs_after_split = home_mask.sum(axis=0) @ (
                guest_mask + home_mask * include_home_pairs / 2
            ).sum(axis=0)
            if pairs_after_split < 0.75 * len(home_rows) * (
                len(guest_rows) + len(home_rows) * include_home_pairs / 2
            ):
                for is_home, is_guest in zip(home_mask.T, guest_mask.T, strict=True):
                    self.join(members[is_home], members[is_guest], include_home_pairs)
                return
        for left_start in range(0, len(home_rows), _TILE_MEMBERS):
            left = home_rows[left_start : left_start + _TILE_MEMBERS]
            for right_start in range(
                left_start if include_home_pairs else len(home_rows),
                len(members),
                _TILE_MEMBERS,
            ):
                self._compare(
                    left,
                    members[right_start : right_start + _TILE_MEMBERS],
                    right_start == left_start,
                )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, is_diagonal_tile: bool
    ) -> None:
        intersection, union = overlaps(self.sets.take(left), self.sets.take(right))
        is_linked = (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )
        if is_diagonal_tile:
            is_linked = np.triu(is_linked, 1)
        self.counts[left] += is_linked @ self.copies[right]
        self.counts[right] += self.copies[left] @ is_linked
        rows, columns = np.nonzero(
            is_linked & (self.roots[left][:, None] != self.roots[right])
        )
        union_edges(self.roots, left[rows], right[columns])


def _iter_complete_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroup batches into tables of complete slices, yielding each with its slice offsets."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        region_ids = table["region"].to_numpy()
        slice_ids = table["slice"].to_numpy()
        offsets = [
            0,
            *np.flatnonzero((np.diff(region_ids) != 0) | (np.diff(slice_ids) != 0)) + 1,
        ]
        if offsets[-1]:
            yield table[: offsets[-1]], offsets
        pending_batches = table[offsets[-1] :].to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, [0, len(table)]
