"""Test graph operators on random graphs partitioned across many blocks."""

import numpy as np
import pytest

from terrafold.operators import graphs, linear
from terrafold.operators.graphs import NO_NODE
from tests.support import assert_same_rows, frame, to_pandas


@pytest.fixture(params=[10_000, 20])
def max_rows(request, largest_group):
    """Yield a row limit that fits the whole graph or only one block, then assert that no task exceeded it."""
    max_group_size = largest_group(graphs)
    yield request.param
    assert 0 < max_group_size.value <= request.param


@pytest.fixture
def random():
    return np.random.default_rng(0)


@pytest.fixture
def nodes(random) -> list[int]:
    """Return cell IDs along a random walk, so that consecutive nodes tend to share a block."""
    cols, rows = 500_000 + np.cumsum(random.integers(-900, 1000, (2, 300)), axis=1)
    return (rows * 2**26 + cols).tolist()


def test_accumulates_path_weights_and_breaks_each_cycle_once(
    spark, random, nodes, max_rows
):
    successors = {
        node: nodes[n - random.integers(1, 4)] if n % 60 > 3 else NO_NODE
        for n, node in enumerate(nodes)
    }
    for cycle in (nodes[200:270], nodes[280:282], nodes[290:291]):
        successors |= dict(zip(cycle, cycle[-1:] + cycle[:-1]))
    rows = [(node, successors[node], node % 5) for node in nodes]
    actual = to_pandas(
        graphs.accumulate_paths(
            frame(spark, rows, "node long, next long, weight long"), max_rows
        )
    )
    sinks, sink_by_node, totals = set(actual["last"]), {}, dict.fromkeys(nodes, 0)
    assert len([sink for sink in sinks if successors[sink] != NO_NODE]) == 3
    for start in nodes:
        path = [start]
        while path[-1] not in sinks:
            path.append(successors[path[-1]])
            assert len(path) <= len(nodes)
        sink_by_node[start] = path[-1]
        totals |= {node: totals[node] + start % 5 for node in path}
    assert_same_rows(
        actual,
        [(node, successors[node], sink_by_node[node], totals[node]) for node in nodes],
    )


def test_spill_levels_match_brute_force(spark, random, nodes, max_rows):
    pairs = [
        *zip(nodes, nodes[1:]),
        *zip(nodes[::2], nodes[5::2]),
        *((node, NO_NODE) for node in nodes[::120]),
    ]
    edges = [(a, b, float(random.integers(0, 12))) for a, b in pairs]
    levels = dict.fromkeys(nodes, np.inf) | {NO_NODE: -np.inf}
    for _ in nodes:
        for a, b, height in edges:
            levels[a], levels[b] = min(levels[a], max(height, levels[b])), min(
                levels[b], max(height, levels[a])
            )
    actual = graphs.compute_spill_levels(
        frame(spark, edges, "a long, b long, height double"), max_rows
    )
    assert_same_rows(actual, [(node, levels[node]) for node in nodes])


@pytest.mark.parametrize("max_entries", [10_000, 3])
def test_linear_solver_matches_numpy(spark, random, max_entries):
    factor = random.normal(0, 1, (4, 4))
    rhs = np.array([1.0, -2.0, 0.0, 3.0])
    matrix = factor @ factor.T + np.eye(4)
    half_entries = [(i, j, entry / 2) for (i, j), entry in np.ndenumerate(matrix)]
    entries_df = frame(spark, 2 * half_entries, "i long, j long, entry double")
    rhs_df = frame(
        spark,
        [(i, value) for i, value in enumerate(rhs) if value],
        "i long, load double",
    )
    assert_same_rows(
        linear.solve(entries_df, rhs_df, 1e-10, max_entries),
        enumerate(np.linalg.solve(matrix, rhs)),
    )


def test_large_tridiagonal_system_needs_few_shuffles(spark, calls):
    matrix = 2 * np.eye(300) - np.eye(300, k=1) - np.eye(300, k=-1)
    entries_df = frame(
        spark,
        [(i, j, matrix[i, j]) for i, j in np.argwhere(matrix)],
        "i long, j long, entry double",
    )
    cogroup_calls = calls(linear, "map_cogroups")
    actual = linear.solve(
        entries_df,
        frame(spark, [(7, 1.0)], "i long, load double"),
        1e-7,
        max_entries=450,
    )
    assert_same_rows(actual, enumerate(np.linalg.inv(matrix)[7]), atol=1e-4)
    assert len(cogroup_calls) <= 6
