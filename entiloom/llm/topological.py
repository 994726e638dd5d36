"""Compute topological depths in many independent dependency graphs using only built-in functions.

A node's depth is the length of its longest dependency chain, so sorting by depth places every node
after its dependencies. Nearly all graphs are small and are processed within a single row after one
shuffle. Larger graphs stay distributed and are contracted iteratively.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from entiloom.operators.skew import lookup_join
from entiloom.store.scratch import materialize

# Sentinel depth for a node that is part of a cycle or depends on one.
INFINITE_DEPTH = 2**31 - 2
# Maximum number of edges collected into one row. The cost per row is quadratic in the edge count.
ROW_EDGES = 1_024


def compute_dependency_depths(edges: DataFrame) -> DataFrame:
    """Compute ``graph, node, depth`` from distinct, non-null edges ``graph, node, needed``.

    Nodes without dependencies have depth 0 and are omitted. ``edges`` is read several times.
    """
    edge_counts = edges.groupBy("graph").count()
    large_graphs = materialize(
        edge_counts.filter(col("count") > ROW_EDGES).select("graph"), "large-graphs"
    )
    if not large_graphs.count:
        return _compute_depths_in_row(edges)
    small_graph_edges, large_graph_edges = (
        lookup_join(edges, large_graphs.rows, ["graph"], how, "node")
        for how in ("left_anti", "left_semi")
    )
    return _compute_depths_in_row(small_graph_edges).union(
        _compute_depths_by_contraction(large_graph_edges)
    )


def _compute_depths_in_row(edges: DataFrame) -> DataFrame:
    """Resolve one layer per step, as in Kahn's algorithm. Depths start infinite and stay so if blocked by a cycle."""

    def get_dependency_indices(node: Column) -> Column:
        outgoing_edges = F.filter("edges", lambda edge: edge["node"] == node)
        return transform(
            outgoing_edges,
            lambda edge: array_position("nodes", edge["needed"]).cast("int") - 1,
        )

    def update_depths(depths: Column, _: Column) -> Column:
        def compute_depth(indices: Column) -> Column:
            max_depth = array_max(transform(indices, lambda index: get(depths, index)))
            return least(coalesce(max_depth, lit(0)) + 1, lit(INFINITE_DEPTH))

        return transform("needs", compute_depth)

    graphs = edges.groupBy("graph").agg(
        collect_list(struct("node", "needed")).alias("edges")
    )
    # explode(array(...)) stops Catalyst from recomputing these arrays in every step.
    graphs = graphs.withColumn("nodes", explode(array(array_distinct("edges.node"))))
    graphs = graphs.select(
        "graph",
        "nodes",
        explode(array(transform("nodes", get_dependency_indices))).alias("needs"),
    )
    depths = aggregate(
        "nodes",
        array_repeat(lit(INFINITE_DEPTH), size("nodes")).cast("array<int>"),
        update_depths,
    )
    return graphs.select(
        "graph", inline(arrays_zip("nodes", depths)).alias("node", "depth")
    )


def _compute_depths_by_contraction(edges: DataFrame) -> DataFrame:
    """Compute depths by repeatedly extending paths through nodes that have at most one open path.

    A path goes from ``node`` to ``needed`` in ``length`` steps and is closed (``needed`` is null) once
    it cannot be extended. Each pass halves chains and removes at least one layer from any other
    graph, so if a pass resolves no nodes, the remaining ones must be blocked by a cycle.
    """
    paths = edges.select(
        "graph", "node", "needed", lit(1).cast("bigint").alias("length")
    )
    unresolved_count = None
    while True:
        node_stats = paths.groupBy("graph", "node").agg(
            count("needed").alias("open"),
            F.max("length").alias("longest"),
            F.max(struct("needed", "length")).alias("onward"),
        )
        nodes = materialize(
            node_stats, "graph-nodes", waiting=count_if(col("open") > 0)
        )
        if nodes.measures["waiting"] in (0, unresolved_count):
            return nodes.rows.selectExpr(
                "graph",
                "node",
                f"int(if(open > 0, {INFINITE_DEPTH}, longest)) AS depth",
            )
        paths = materialize(_extended(paths, nodes.rows), "graph-paths").rows
        unresolved_count = nodes.measures["waiting"]


def _extended(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Extend each eligible path along its end node's open path, and add a closed copy along that node's longest path."""

    def extend_path(target: Column, extra_length: Column) -> Column:
        length = least(
            col("length") + coalesce(extra_length, lit(0)), lit(INFINITE_DEPTH)
        )
        return struct(target.alias("needed"), length.alias("length"))

    end_nodes = nodes.withColumnRenamed("node", "needed")
    open_paths = lookup_join(
        paths.filter("needed IS NOT NULL"),
        end_nodes,
        ["graph", "needed"],
        "left",
        "node",
    )
    extensions = array(
        extend_path(col("onward.needed"), col("onward.length")),
        extend_path(lit(None), col("longest")),
    )
    next_paths = when(
        col("open") > 1, array(extend_path(col("needed"), lit(0)))
    ).otherwise(extensions)
    extended = open_paths.select("graph", "node", inline(next_paths)).union(
        paths.filter("needed IS NULL")
    )
    return extended.groupBy("graph", "node", "needed").agg(
        F.max("length").alias("length")
    )
