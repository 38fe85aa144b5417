"""Vectorised graph algorithms for the zero-indexed nodes of a single tile or block."""

from __future__ import annotations

import numpy as np

from terrafold.kernels.arrays import EIGHT_NEIGHBOURS, shift_grid

UNREACHED = 1 << 30


def find_terminal_nodes(successor: np.ndarray) -> np.ndarray:
    """Return the terminal node of each node's path. A terminal node is its own successor."""
    while not np.array_equal(next_successor := successor[successor], successor):
        successor = next_successor
    return successor


def break_cycles(successor: np.ndarray) -> np.ndarray:
    """Return a copy of `successor` in which the lowest-indexed node of each cycle is terminal."""
    min_node = np.arange(len(successor))
    jump = successor
    for _ in range(len(successor).bit_length()):
        min_node = np.minimum(min_node, min_node[jump])
        jump = jump[jump]
    acyclic = successor.copy()
    acyclic[min_node[jump]] = min_node[jump]
    return acyclic


def accumulate_upstream(
    successor: np.ndarray, weights: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """Aggregate each node's weight with the weights of all its upstream nodes.

    Uses pointer jumping: each node sends its running total 1, 2, 4, ... steps downstream, while such a node exists.
    """
    totals = weights.copy()
    jump = np.where(successor == np.arange(len(successor)), -1, successor)
    active = np.flatnonzero(jump >= 0)
    while len(active):
        combine.at(totals, jump[active], totals[active])
        jump[active] = jump[jump[active]]
        active = active[jump[active] >= 0]
    return totals


def find_successors(
    node_ids: np.ndarray, next_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of `next_ids` in the unique `node_ids` (a node's own index if missing) and a match mask."""
    order = np.argsort(node_ids)
    candidates = order[
        np.searchsorted(node_ids[order], next_ids).clip(max=len(node_ids) - 1)
    ]
    found = node_ids[candidates] == next_ids
    return np.where(found, candidates, np.arange(len(node_ids))), found


def component_labels(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given edge endpoints `a` and `b`."""
    label = np.arange(node_count)
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        label = find_terminal_nodes(label)
        unmerged = label[a] != label[b]
        a, b = label[a[unmerged]], label[b[unmerged]]
    return label


def label_regions(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return labels for a mask's 4-connected regions (-1 outside it) and the flat index of each region's first cell."""
    # Each horizontal run of cells is a node; runs that touch in adjacent rows share an edge.
    starts = mask & ~np.pad(mask, ((0, 0), (1, 0)))[:, :-1]
    run = np.cumsum(starts).reshape(mask.shape) - 1
    touching = mask[:-1] & mask[1:] & (starts[:-1] | starts[1:])
    first_run = component_labels(
        np.count_nonzero(starts), run[:-1][touching], run[1:][touching]
    )
    first_runs, region_of_run = np.unique(first_run, return_inverse=True)
    return (
        np.append(region_of_run, -1)[np.where(mask, run, -1)],
        np.flatnonzero(starts)[first_runs],
    )


def propagate_distances(values: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """Relax the `initial` distances (`UNREACHED` if unknown) across 8-connected cells of equal value, at unit cost."""
    padded = np.pad(initial.astype(np.int32), 1)
    propagate_distances_in_place(
        padded,
        np.flatnonzero(np.pad(initial < UNREACHED, 1)),
        np.pad(values, 1).ravel(),
    )
    return shift_grid(padded)


def propagate_distances_in_place(
    padded: np.ndarray, frontier: np.ndarray, z: np.ndarray | None = None
) -> None:
    """Propagate distances from the flat indices in `frontier`, only between cells of equal `z` if it is given.

    A distance of 0 cannot decrease, so such cells act as barriers. The grid must be zero-padded.
    """
    distances = padded.ravel()
    offsets = np.array(EIGHT_NEIGHBOURS) @ (padded.shape[1], 1)
    # The frontier holds the cells whose distance just decreased.
    while len(frontier):
        neighbours = frontier[:, None] + offsets
        is_shorter = distances[neighbours] > distances[frontier, None] + 1
        source, direction = np.nonzero(
            is_shorter
            if z is None
            else is_shorter & (z[neighbours] == z[frontier, None])
        )
        improved = neighbours[source, direction]
        np.minimum.at(distances, improved, distances[frontier[source]] + 1)
        improved.sort()
        frontier = improved[np.diff(improved, prepend=-1) != 0]


def merge_basins(
    a: np.ndarray, b: np.ndarray, height: np.ndarray, is_local: np.ndarray, drain: int
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a spill graph, preserving the level at which each node spills to `drain`.

    Water leaves a node over its lowest edge, so that edge can be contracted (a Boruvka step). Only `is_local`
    nodes, whose edges are all in the input, merge, and only with each other or the drain. Returns `root` and
    `min_level`: a node's spill level is the greater of its `min_level` and the spill level of its `root`.
    """
    nodes = np.arange(len(is_local))
    can_absorb = is_local | (nodes == drain)
    order = np.lexsort((~(can_absorb[a] & can_absorb[b]), height))
    a, b, height = a[order], b[order], height[order]
    root = nodes
    min_level = np.full(len(is_local), -np.inf)
    while True:
        min_edge = np.full(len(is_local), len(a))
        for endpoints in (a, b):
            np.minimum.at(min_edge, endpoints, np.arange(len(a)))
        source = np.flatnonzero(is_local & (min_edge < len(a)))
        edge = min_edge[source]
        target = a[edge] + b[edge] - source
        is_pair_root = is_local[target] & (min_edge[target] == edge) & (source < target)
        merges = can_absorb[target] & ~is_pair_root
        if not merges.any():
            return root, min_level
        parent = nodes.copy()
        merge_height = np.full(len(is_local), -np.inf)
        parent[source[merges]], merge_height[source[merges]] = (
            target[merges],
            height[edge[merges]],
        )
        parent = find_terminal_nodes(parent)
        root, min_level = parent[root], np.maximum(min_level, merge_height[root])
        a, b = parent[a], parent[b]
        unmerged = a != b
        a = a[unmerged]
        b = b[unmerged]
        height = height[unmerged]
