"""Cut the region of a tract into square cells that each hold few of its edges.

Cells come in sizes a factor of eight apart. A tract starts on the size that
suits its own extent, and only cells with many edges are cut further, so small
cells lie along dense boundaries and nowhere else.

A ray cast from a point to the right must count every edge it crosses, however
far away. A cell still keeps only the edges that touch it: those that pass right of
it are crossed or not by the height of the point alone, so they shrink to the
heights at which their count turns odd or even. Neighbouring edges cancel out,
which leaves no more heights than the cell has edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

STEP = 3  # powers of two between one size of cells and the next
CELLS_ACROSS = 12  # cells of the first size across a tract, within a factor of 2 ** (STEP / 2)
MOST_EDGES = 32  # edges after which a cell is cut further
FINEST = 30  # cells of 2 ** -30 degrees are not cut, since their edges all but meet in a point


class Region(NamedTuple):
    """What one polygon has in a cell: a point is inside if ``inside`` plus its crossings and the heights above it is odd."""

    edges: np.ndarray  # rows of ax, ay, bx, by
    heights: np.ndarray
    inside: bool


def first_level(edges: np.ndarray) -> int:
    """The size to start with, as cells per degree in powers of two."""
    extent = max(np.ptp(edges[:, 0::2]), np.ptp(edges[:, 1::2]))
    wanted = math.log2(CELLS_ACROSS / extent) if extent > 0 else 0
    return min(STEP * round(wanted / STEP), FINEST)


def odd_values(values: np.ndarray) -> np.ndarray:
    """The distinct values that occur an odd number of times."""
    distinct, count = np.unique(values, return_counts=True)
    return distinct[count % 2 == 1]


def passes(edges: np.ndarray, left: float, low: float, right: float, high: float) -> np.ndarray:
    """1 for edges whose line passes a cell on its right, -1 on its left, 0 if it may touch the cell."""
    ax, ay, bx, by = edges.T[:, :, None]
    x, y = np.array([left, left, right, right]), np.array([low, high, low, high])
    one, other = (bx - ax) * (y - ay), (by - ay) * (x - ax)
    doubt = 1e-12 * (np.abs(one) + np.abs(other)).max(1)
    area = (one - other) * np.where(by > ay, 1, -1)
    return np.where(area.min(1) > doubt, 1, np.where(area.max(1) < -doubt, -1, 0))


def cut(regions: list[Region], level: int, columns: range, rows: range) -> Iterator[tuple[int, int, list[Region]]]:
    """Column, row and regions of the cells of one size that any polygon reaches."""
    side = 2.0**-level
    for row in rows:
        low, high = row * side, (row + 1) * side
        band = []
        for edges, heights, inside in regions:
            y = edges[:, 1::2]
            near = edges[(y.max(1) >= low) & (y.min(1) < high)] if len(edges) else edges
            inside ^= bool(np.count_nonzero(heights >= high) % 2)
            heights = heights[(heights > low) & (heights < high)]
            if len(near) or len(heights) or inside:
                band.append((near, near[:, 0::2].min(1), near[:, 0::2].max(1), heights, inside))
        for column in columns if band else ():
            left, right = column * side, (column + 1) * side
            found = []
            for near, least, most, heights, inside in band:
                past = least >= right
                around = np.flatnonzero((most >= left) & ~past)
                side_of = passes(near[around], left, low, right, high)
                past[around[side_of > 0]] = True
                ends = near[past, 1::2].ravel()
                within = inside ^ bool(np.count_nonzero(ends >= high) % 2)
                ends = ends[(ends > low) & (ends < high)]
                turns = odd_values(np.concatenate([heights, ends])) if len(ends) else heights
                own = near[around[side_of == 0]]
                if len(own) or len(turns) or within:
                    found.append(Region(own, turns, within))
            if found:
                yield column, row, found


def tract_cells(polygons: list[np.ndarray], level: int | None = None, most_edges: int = MOST_EDGES) -> Iterator[tuple[int, int, int, list[Region] | None]]:
    """Level, column, row and regions of all cells of a tract, given the edges of its polygons.

    Regions are None where the whole cell belongs to the tract. Cells do not overlap.
    """
    edges = np.concatenate(polygons)
    level = first_level(edges) if level is None else level
    scaled = np.floor(edges * 2.0**level).astype(np.int64)
    columns, rows = (range(int(scaled[:, i::2].min()), int(scaled[:, i::2].max()) + 1) for i in (0, 1))
    open_cells = [([Region(p, np.empty(0), False) for p in polygons], level, columns, rows)]
    while open_cells:
        regions, level, columns, rows = open_cells.pop()
        for column, row, found in cut(regions, level, columns, rows):
            if any(r.inside and not len(r.edges) and not len(r.heights) for r in found):
                yield level, column, row, None
            elif sum(len(r.edges) for r in found) > most_edges and level + STEP <= FINEST:
                finer = [range(at << STEP, (at + 1) << STEP) for at in (column, row)]
                open_cells.append((found, level + STEP, *finer))
            else:
                yield level, column, row, found
