"""Connected components by randomised contraction.

Each pass merges every node into its lowest-hash neighbour, which shrinks the graph by a constant
factor on average, even for long chains (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020).
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from entiloom.functions.arrow import values_of
from entiloom.operators.skew import lookup_join
from entiloom.store.scratch import materialize

# At or below this edge count, single-task union-find is faster than further contraction passes.
UNION_FIND_MAX_EDGES = 250_000


def connected_components(
    edges: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for every node in the edge list ``(a, b)``, where both columns are strings.

    ``component`` is a representative node, shared by all nodes in the component.
    """
    remaining = materialize(edges.filter("a != b").distinct(), "edges")
    leaders_by_pass = []
    while remaining.count > union_find_max_edges:
        leaders = materialize(
            _find_leaders(remaining.rows, seed=len(leaders_by_pass)), "leaders"
        ).rows
        remaining = materialize(_contract_edges(remaining.rows, leaders), "edges")
        leaders_by_pass.append(leaders)
    components = remaining.rows.coalesce(1).mapInArrow(
        _union_find, "node string, component string"
    )
    for leaders in reversed(leaders_by_pass):
        leader_components = materialize(
            components, "components"
        ).rows.withColumnRenamed("node", "leader")
        components = lookup_join(
            leaders, leader_components, ["leader"], "left", spread_by="node"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the lowest-hash node among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        edges = lookup_join(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            "inner",
            other_endpoint,
        )
    return (
        edges.filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(values_of(batch["a"]), values_of(batch["b"])):
            parents[find_root(a)] = find_root(b)
    nodes = list(parents)
    columns = [
        pa.array(nodes, pa.string()),
        pa.array([find_root(node) for node in nodes], pa.string()),
    ]
    yield pa.record_batch(columns, names=["node", "component"])
