"""Breadth-first traversal of dependency graphs of any depth, computing the minimum hop count to each node."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.keys import key_text
from tablewarden.operators.components import with_component_id
from tablewarden.operators.joins import broadcast_if_small, join_dimension, union_all
from tablewarden.operators.ordered import split_skewed_groups
from tablewarden.operators.tasks import Batches, map_batches, iter_tuples
from tablewarden.session import checkpoint, checkpoint_and_count, max_group_rows, spool

FIRST_SPLIT = 4


def compute_dependency_hops(
    accesses: DataFrame, key: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Return ``(node, hops)`` for ``sources`` and every node that transitively depends on one of them.

    Each row of ``accesses`` records that ``node`` accessed ``key`` at ``seq``. A node depends on all nodes that accessed
    one of its keys earlier. These edges are never materialised, since a hot key would have quadratically many: each BFS
    level needs only the previous level's earliest access per key. The graph is written once, and each hop checkpoints
    only those keys and the new frontier. At ``FIRST_SPLIT`` hops, and each time the hop count doubles, the remaining
    graph is split into connected components, and those that fit in one task are resolved in parallel.
    """
    seq_ranges = accesses.groupBy(F.expr(f"{key_text(*key)} AS key"), "node").agg(
        F.expr("min(seq) AS first_seq"), F.expr("max(seq) AS last_seq")
    )
    shared_keys = seq_ranges.groupBy("key").count().filter("count > 1")
    graph = spool(
        join_dimension(seq_ranges, shared_keys, ["key"], "semi").sortWithinPartitions(
            "key"
        )
    )
    frontier, n_frontier = checkpoint_and_count(sources.selectExpr("node", "0 AS hops"))
    results = [frontier]
    levels = [frontier]
    n_visited = n_frontier
    while n_frontier:
        hops = len(levels)
        visited = broadcast_if_small(union_all(levels), n_visited)
        if hops >= FIRST_SPLIT and hops.bit_count() == 1:
            remaining_graph = join_dimension(graph, visited, ["node"]).filter(
                f"nvl(hops = {hops - 1}, true)"
            )
            resolved_df, graph = _resolve_small_components(checkpoint(remaining_graph))
            results.append(resolved_df)
            if graph is None:
                break
        frontier_accesses = join_dimension(
            graph, broadcast_if_small(frontier, n_frontier), ["node"], "semi"
        )
        first_accesses = checkpoint_and_count(
            frontier_accesses.groupBy("key").agg(F.expr("min(first_seq) AS since"))
        )
        dependants = join_dimension(
            graph, broadcast_if_small(*first_accesses), ["key"], "inner"
        ).filter("last_seq > since")
        new_nodes = join_dimension(dependants, visited, ["node"], "anti").selectExpr(
            "node", f"{hops} AS hops"
        )
        frontier, n_frontier = checkpoint_and_count(new_nodes.distinct())
        results.append(frontier)
        levels.append(frontier)
        n_visited += n_frontier
    return union_all(results)


def _resolve_small_components(graph: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return hop counts for reachable nodes in components that fit in one task, and the remaining graph or None."""
    spark = graph.sparkSession
    components_df, n_rows = checkpoint_and_count(
        with_component_id(graph, "array(xxhash64(node), xxhash64(key))", "_part")
    )
    small_df, large_df = split_skewed_groups(components_df, ["_part"])
    n_partitions = max(
        n_rows // max_group_rows(spark), spark.sparkContext.defaultParallelism
    )
    resolved_df = map_batches(
        small_df.repartition(n_partitions, "_part"),
        _bfs_remaining_graph,
        "node bigint, hops int",
    )
    return resolved_df, None if large_df is None else large_df.drop("_part", "hops")


def _bfs_remaining_graph(batches: Batches) -> Batches:
    """Run a breadth-first search from the current frontier, popping each key's dependent nodes at most once."""
    keys_by_node = defaultdict(list)
    pending_by_key = defaultdict(list)
    hops = {}
    for batch in batches:
        for node, key, first_seq, last_seq, known_hops in iter_tuples(
            batch, "node", "key", "first_seq", "last_seq", "hops"
        ):
            keys_by_node[node].append((key, first_seq))
            pending_by_key[key].append((last_seq, node))
            if known_hops is not None:
                hops[node] = known_hops
    for nodes in pending_by_key.values():
        nodes.sort()

    queue, new_nodes = deque(hops), []
    while queue:
        node = queue.popleft()
        for key, since_seq in keys_by_node[node]:
            while pending_by_key[key] and pending_by_key[key][-1][0] > since_seq:
                _, dependant = pending_by_key[key].pop()
                if dependant not in hops:
                    hops[dependant] = hops[node] + 1
                    queue.append(dependant)
                    new_nodes.append(dependant)
    if new_nodes:
        yield pa.record_batch(
            {
                "node": new_nodes,
                "hops": pa.array([hops[n] for n in new_nodes], pa.int32()),
            }
        )
