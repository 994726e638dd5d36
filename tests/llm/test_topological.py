"""Test topological depths against a reference implementation that removes one graph level at a time."""

from random import Random
from unittest.mock import Mock

import pytest

from entiloom.llm import topological
from entiloom.llm.topological import INFINITE_DEPTH, compute_dependency_depths
from tests.support.compare import assert_rows_equal

EDGE_SCHEMA = "graph int, node int, needed int"


def reference_depths(edges: set[tuple]) -> list[tuple]:
    depths, depth = {}, 1
    while edges:
        unresolved = {(graph, node) for graph, node, _ in edges}
        remaining_edges = {
            (graph, node, dependency)
            for graph, node, dependency in edges
            if (graph, dependency) in unresolved
        }
        depths |= dict.fromkeys(
            unresolved, INFINITE_DEPTH if remaining_edges == edges else depth
        )
        edges, depth = set() if remaining_edges == edges else remaining_edges, depth + 1
    return [(*node, depth) for node, depth in depths.items()]


@pytest.fixture
def passes(monkeypatch) -> Mock:
    monkeypatch.setattr(
        topological, "_extended", spy := Mock(wraps=topological._extended)
    )
    return spy


@pytest.mark.parametrize("row_edges", [0, 1_024])
def test_random_graphs_with_and_without_cycles(spark, monkeypatch, row_edges):
    monkeypatch.setattr(topological, "ROW_EDGES", row_edges)
    rng, edges = Random(0), set()
    for graph in range(120):
        pairs = (rng.choices(range(14), k=2) for _ in range(rng.randrange(1, 24)))
        edges |= {
            (graph, *(pair if graph % 3 == 0 else sorted(pair))) for pair in pairs
        }
    expected = reference_depths(edges)
    assert {1, 5, INFINITE_DEPTH} < {depth for *_, depth in expected}
    assert_rows_equal(
        compute_dependency_depths(spark.createDataFrame(list(edges), EDGE_SCHEMA)),
        expected,
    )


def test_small_deep_graph_needs_no_iterations(spark, passes):
    edges = {(0, node, node - offset) for node in range(2, 500) for offset in (1, 2)}
    assert_rows_equal(
        compute_dependency_depths(spark.createDataFrame(list(edges), EDGE_SCHEMA)),
        reference_depths(edges),
    )
    assert not passes.called


def test_long_chains_and_cycles_converge_in_logarithmic_iterations(spark, passes):
    chain = [(0, node + 1, node) for node in range(4_000)]
    cycle = [(1, node, (node + 1) % 2_000) for node in range(2_000)]
    expected = [
        (graph, node, INFINITE_DEPTH if graph else node)
        for graph, node, _ in chain + cycle
    ]
    assert_rows_equal(
        compute_dependency_depths(spark.createDataFrame(chain + cycle, EDGE_SCHEMA)),
        expected,
    )
    assert 0 < passes.call_count <= 13


def test_empty_edges_return_no_rows(spark):
    assert compute_dependency_depths(spark.createDataFrame([], EDGE_SCHEMA)).isEmpty()
