"""Graph algorithms implemented as iterative joins, with an iteration count logarithmic in the path length.

Each iteration is materialized in the shared scratch folder, which truncates the query plan and limits recomputation
after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import lookup_join
from cupel.session import get_max_rows_per_slice
from cupel.sources.scratch import MaterializedResult, store

_STRIDES_PER_LINK = 64


def shortest_paths(
    links: DataFrame, scope: Sequence[str], source: str, target: str
) -> DataFrame:
    """Compute the minimum hop count from each node to every other reachable node in the same ``scope``.

    Uses path doubling: once all paths of up to k edges are known, any longer shortest path has a prefix of exactly
    k edges. Extending only those prefixes by a known path doubles k. Cycles are allowed.
    """
    paths = _init_paths(links, scope, source, target)
    depth = 1
    while not (frontier := paths.frame.filter(F.col("distance") == depth)).isEmpty():
        paths = _extend_paths(paths, frontier, paths.frame)
        depth = 2 * depth
    return paths.frame


def shortest_paths_from(
    start_nodes: DataFrame,
    links: DataFrame,
    scope: Sequence[str],
    source: str,
    target: str,
) -> DataFrame:
    """Return the rows of :func:`shortest_paths` whose ``scope`` and ``source`` appear in ``start_nodes``.

    Runs a breadth-first search from the start nodes. On long chains it also doubles its step size using precomputed
    shortcut paths, but only while their number stays within a fixed multiple of the edge count. This avoids
    materializing all pairs of nodes connected through a high-degree node.
    """
    shortcuts = _init_paths(links, scope, source, target)
    max_shortcuts = _STRIDES_PER_LINK * shortcuts.rows
    paths = store(
        lookup_join(
            shortcuts.frame,
            start_nodes.select(*scope, source),
            [*scope, source],
            "left_semi",
        )
    )
    depth = step_size = 1
    while not (frontier := paths.frame.filter(F.col("distance") == depth)).isEmpty():
        longest_shortcuts = shortcuts.frame.filter(F.col("distance") == step_size)
        if (
            depth >= 4 * step_size
            and shortcuts.rows + _count_extensions(longest_shortcuts, shortcuts.frame)
            <= max_shortcuts
        ):
            shortcuts = _extend_paths(shortcuts, longest_shortcuts, shortcuts.frame)
            step_size = 2 * step_size
        paths = _extend_paths(paths, frontier, shortcuts.frame)
        depth = depth + step_size
    return paths.frame


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its connected ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each
    node is merged into a representative, the node with the lowest hash among itself and its neighbors. This shrinks
    the graph by a constant factor per iteration.
    """
    graph = _simplify_graph(
        edges.select(F.col(left).alias("node"), F.col(right).alias("other"))
    )
    contractions: list[MaterializedResult] = []
    while graph.rows:
        leaders = store(_choose_leaders(graph.frame, seed=len(contractions)))
        contractions.append(leaders)
        partly_relabeled = lookup_join(graph.frame, leaders, ["node"]).selectExpr(
            "other AS node", "leader AS other"
        )
        graph = _simplify_graph(
            lookup_join(partly_relabeled, leaders, ["node"]).selectExpr(
                "leader AS node", "other"
            )
        )

    # Propagate component labels from leaders to their nodes, in reverse contraction order.
    labels = graph.frame.selectExpr("node", "other AS component")
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        if leaders.rows > get_max_rows_per_slice(edges.sparkSession):
            joined = lookup_join(leaders.frame, leader_labels, ["leader"])
        else:
            joined = leaders.frame.join(leader_labels, "leader", "left")
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _init_paths(
    links: DataFrame, scope: Sequence[str], source: str, target: str
) -> MaterializedResult:
    non_loop_edges = links.filter(F.col(source) != F.col(target))
    return store(
        non_loop_edges.select(*scope, source, target)
        .distinct()
        .withColumn("distance", F.lit(1))
    )


def _extend_paths(
    paths: MaterializedResult, prefixes: DataFrame, suffixes: DataFrame
) -> MaterializedResult:
    """Join ``prefixes`` to ``suffixes`` and merge into ``paths``, keeping the minimum distance per node pair."""
    *scope, source, target, _ = paths.frame.columns
    # Both sides are plain scans, so adaptive query execution can split the skewed partition of a high-degree node.
    renamed_prefixes = prefixes.toDF(*scope, source, "_via", "_before")
    joined = renamed_prefixes.join(
        suffixes.withColumnRenamed(source, "_via"), [*scope, "_via"]
    )
    extended = joined.filter(F.col(source) != F.col(target)).select(
        *scope, source, target, F.expr("_before + distance")
    )
    return store(
        paths.frame.union(extended)
        .groupBy(*scope, source, target)
        .agg(F.min("distance").alias("distance"))
    )


def _count_extensions(prefixes: DataFrame, suffixes: DataFrame) -> float:
    """Count the candidate paths that :func:`_extend_paths` would generate, using only node degrees."""
    *scope, source, target, _ = prefixes.columns
    in_degrees = prefixes.groupBy(*scope, F.col(target).alias("_via")).agg(
        F.count("*").alias("arriving")
    )
    out_degrees = suffixes.groupBy(*scope, F.col(source).alias("_via")).agg(
        F.count("*").alias("leaving")
    )
    return (
        in_degrees.join(out_degrees, [*scope, "_via"])
        .agg(F.expr("sum(double(arriving) * leaving)"))
        .first()[0]
        or 0
    )


def _simplify_graph(edges: DataFrame) -> MaterializedResult:
    """Remove self-loops and deduplicate undirected edges."""
    canonical_edges = edges.filter("node <> other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return store(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.selectExpr("array(node, other) AS ends")
    candidates = endpoints.withColumn("node", F.explode("ends")).withColumn(
        "candidate", F.explode("ends")
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias("leader")
    )
