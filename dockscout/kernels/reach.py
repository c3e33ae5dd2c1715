"""Sum the weights of the points within unit distance of each query point, for one tile's unresolved cell pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dockscout.kernels.arrays import expand_ranges, run_start_mask

# Number of cell pairs split per batch, which bounds the size of temporary arrays.
PAIRS_AT_ONCE = 50_000


class _CellBounds:
    """Selected ``rows`` of a point table, grouped into cells by ``keys``, with each cell's bounding box and weight."""

    def __init__(
        self,
        coords: np.ndarray,
        weights: np.ndarray,
        rows: np.ndarray,
        keys: np.ndarray,
    ):
        order = np.argsort(keys, kind="stable")
        is_cell_start = run_start_mask(keys[order])
        offsets = np.flatnonzero(is_cell_start)
        self._places, self._weights = coords, weights
        self.rows = rows[order]
        self.cell_of_row = np.cumsum(is_cell_start) - 1
        self.keys, self.first_rows = keys[order[offsets]], self.rows[offsets]
        row_coords = coords.take(self.rows, axis=1)
        self.low = np.minimum.reduceat(row_coords, offsets, axis=1)
        self.high = np.maximum.reduceat(row_coords, offsets, axis=1)
        self.weight = np.add.reduceat(weights[self.rows], offsets)

    def halved(self, cells: np.ndarray) -> tuple[_CellBounds, np.ndarray, np.ndarray]:
        """Bisect ``cells`` on their longest axis. Return the child cells and all pairs ``(i, child of cells[i])``."""
        is_selected = np.bincount(cells, minlength=len(self.keys))[self.cell_of_row] > 0
        rows = self.rows[is_selected]
        cell = self.cell_of_row[is_selected]
        axis = (self.high - self.low).argmax(axis=0)[cell]
        axis_coords = self._places[axis, rows]
        is_upper = (
            axis_coords - self.low[axis, cell] > self.high[axis, cell] - axis_coords
        )
        children = _CellBounds(self._places, self._weights, rows, 2 * cell + is_upper)
        child_offsets = np.searchsorted(
            children.keys, 2 * np.arange(len(self.keys) + 1)
        )
        return children, *expand_ranges(child_offsets[cells], child_offsets[cells + 1])


def settle_doubts(spots: pa.Table, doubts: pa.Table) -> pa.Table:
    """Return the neighbor weight ``gained`` from ``spots`` by query points that can still reach their ``missing`` weight.

    The unresolved cell pairs in ``doubts`` are bisected for as long as they affect the result. Counting stops early
    once a point has gained its ``missing`` weight or more than its ``spare`` weight is out of range. Points counted
    elsewhere cannot reverse either outcome.
    """
    coords = np.stack([spots[axis].to_numpy() for axis in "xyz"])
    is_query, cells, weights = (
        spots[name].to_numpy() for name in ("asks", "cell", "weight")
    )
    a, b = (
        _CellBounds(coords, weights, np.flatnonzero(mask), cells[mask])
        for mask in (is_query, ~is_query)
    )
    has_both_cells = np.isin(doubts["a_cell"].to_numpy(), a.keys) & np.isin(
        doubts["b_cell"].to_numpy(), b.keys
    )
    doubts = doubts.filter(has_both_cells).sort_by("a_cell")
    i, j = np.searchsorted(a.keys, doubts["a_cell"].to_numpy()), np.searchsorted(
        b.keys, doubts["b_cell"].to_numpy()
    )

    missing, spare, gained = np.zeros((3, len(spots)), dtype=np.int64)
    for name, per_point in (("missing", missing), ("spare", spare)):
        per_cell = np.zeros(len(a.keys), dtype=np.int64)
        per_cell[i] = doubts[name].to_numpy()
        per_point[a.rows] = per_cell[a.cell_of_row]

    stack = [(a, b, i, j)]
    while stack:
        a, b, i, j = stack.pop()
        if len(i) > PAIRS_AT_ONCE and i[0] < i[-1]:
            split_idx = np.searchsorted(i, (i[0] + i[-1]) // 2, side="right")
            stack += [
                (a, b, i[:split_idx], j[:split_idx]),
                (a, b, i[split_idx:], j[split_idx:]),
            ]
        elif len(i):
            a, pair_idx, i = a.halved(i)
            b, pair_idx, j = b.halved(j[pair_idx])
            i = i[pair_idx]
            all_close, all_far = _classify_box_pairs(a, b, i, j)
            close_weight, far_weight = (
                np.bincount(i[mask], b.weight[j[mask]], len(a.keys))
                for mask in (all_close, all_far)
            )
            gained[a.rows] += close_weight.astype(np.int64)[a.cell_of_row]
            spare[a.rows] -= far_weight.astype(np.int64)[a.cell_of_row]
            is_unresolved = (gained[a.first_rows] < missing[a.first_rows]) & (
                spare[a.first_rows] >= 0
            )
            remaining = np.flatnonzero(is_unresolved[i] & ~all_close & ~all_far)
            remaining = remaining[np.argsort(i[remaining], kind="stable")]
            stack.append((a, b, i[remaining], j[remaining]))

    key_columns = {
        "spot": spots["spot"],
        "a_team": spots["team"],
        "b_team": spots["b_team"],
    }
    return pa.table(key_columns | {"missing": missing, "gained": gained}).filter(
        (gained > 0) & (spare >= 0)
    )


def _classify_box_pairs(
    a: _CellBounds, b: _CellBounds, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the box pairs ``(i, j)`` that are entirely within unit distance, and entirely beyond it."""
    min_dist_sq, max_dist_sq = np.zeros((2, len(i)))
    for a_low, a_high, b_low, b_high in zip(a.low, a.high, b.low, b.high):
        gap_ab = a_low[i] - b_high[j]
        gap_ba = b_low[j] - a_high[i]
        min_dist_sq += np.maximum(np.maximum(gap_ab, gap_ba), 0) ** 2
        max_dist_sq += np.minimum(gap_ab, gap_ba) ** 2
    return max_dist_sq <= 1, min_dist_sq > 1
