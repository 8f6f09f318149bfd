"""Connected components by iterative graph contraction, using the same plan regardless of graph size."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import broadcast_if_small, join_dimension
from tablewarden.operators.tasks import Batches, map_batches
from tablewarden.session import checkpoint_and_count, max_group_rows, spool


def with_component_id(df: DataFrame, nodes_sql: str, output_column: str) -> DataFrame:
    """Add a component ID shared by rows transitively linked by common nodes. ``nodes_sql`` yields an array of bigints."""
    df = df.selectExpr("*", f"{nodes_sql}[0] AS _node")
    labels = connected_components(
        df.selectExpr("_node AS a", f"explode({nodes_sql}) AS b")
    )
    labelled_df = join_dimension(df, labels.toDF("_node", "_component"), ["_node"])
    return labelled_df.selectExpr(
        "* EXCEPT (_node, _component)", f"nvl(_component, _node) AS {output_column}"
    )


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another by ``edges``, which are ``(a, b)`` bigint pairs.

    Each task contracts its edges to star graphs, ``max_group_rows`` edges at a time. A node in several stars merges
    into the centre with the lowest hash, and the contracted graph is labelled recursively (Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). A node's edges may span many tasks.
    """
    to_stars = partial(_contract_to_stars, max_edges=max_group_rows(edges.sparkSession))
    stars = spool(
        map_batches(
            edges.filter("a <> b").hint("rebalance", "a"),
            to_stars,
            "node bigint, centre bigint",
        )
    )
    node_centres = stars.groupBy("node").agg(
        F.expr(f"min_by(centre, xxhash64(centre, {level})) AS merged"),
        F.expr("min(centre) < max(centre) AS is_shared"),
    )
    node_mapping, n_nodes, n_shared = checkpoint_and_count(
        node_centres, "count(*)", "count_if(is_shared)"
    )
    node_mapping = node_mapping.drop("is_shared")
    if not n_shared:
        return node_mapping.toDF("node", "component")

    for endpoint, alias in (("node", "b"), ("centre", "a")):
        stars = join_dimension(
            stars,
            broadcast_if_small(node_mapping.toDF(endpoint, alias), n_nodes),
            [endpoint],
            "inner",
        )
    contracted_edges = stars.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    labels = connected_components(contracted_edges, level + 1).toDF(
        "merged", "component"
    )
    return join_dimension(node_mapping, labels, ["merged"]).selectExpr(
        "node", "nvl(component, merged) AS component"
    )


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``a[i]``-``b[i]`` and, for each, the smallest node in its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _contract_to_stars(batches: Batches, max_edges: int) -> Batches:
    def contract_edges(edges: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(find_component_roots(*edges)), names=["node", "centre"]
        )

    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
        )
        while edge_buffer.shape[1] >= max_edges:
            yield contract_edges(edge_buffer[:, :max_edges])
            edge_buffer = edge_buffer[:, max_edges:]
    if edge_buffer.size:
        yield contract_edges(edge_buffer)
