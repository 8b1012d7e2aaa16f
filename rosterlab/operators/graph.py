"""Iterative join-based reachability and connected components, checkpointed every iteration."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, every, expr

from rosterlab.operators.joins import row_size_expr
from rosterlab.operators.skew import spread_join
from rosterlab.session import (
    get_max_broadcast_bytes,
    get_max_task_rows,
    run_concurrently,
)
from rosterlab.sources.buckets import BucketedTable
from rosterlab.sources.scratch import Workspace, materialize


def compute_group_distances(
    memberships: DataFrame, seeds: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Run a breadth-first search over groups that share members.

    Returns one row of `group_col`, `hops` per reachable group. `memberships` must hold distinct
    pairs, and a group with a member in `seeds` is one hop away. The search traverses
    group -> member -> group, which avoids a quadratic self-join on high-degree members.

    Shared memberships form the edges. They are bucketed by group and by member so that a small
    frontier scans few of them, and compacted to the unvisited edges once half have been visited.
    """
    spark = memberships.sparkSession
    shared_members = memberships.groupBy(member_col).count().filter("count > 1")
    edges = spread_join(
        memberships,
        shared_members,
        [member_col],
        [group_col],
        "left_semi",
        shared_members,
    )
    # The byte size of a group's memberships bounds both broadcasts needed to expand that group.
    group_sizes = memberships.groupBy(group_col).agg(
        expr(f"sum({row_size_expr(edges)}) AS n_bytes")
    )
    edges = materialize(spread_join(edges, group_sizes, [group_col], [member_col]))

    def bucket_edges(df: DataFrame) -> list:
        writers = (partial(BucketedTable, df, [key]) for key in (group_col, member_col))
        total_bytes = (
            df.select(group_col, "n_bytes")
            .distinct()
            .selectExpr("coalesce(sum(n_bytes), 0)")
        )
        return run_concurrently(spark, *writers, lambda: total_bytes.first()[0])

    by_group, by_member, bytes_stored = bucket_edges(edges)
    next_frontier = group_sizes.join(
        memberships.join(seeds, member_col, "left_semi"), group_col, "left_semi"
    )
    frontiers: list[DataFrame] = []
    bytes_visited = 0
    while True:
        frontier = materialize(next_frontier)
        frontiers.append(frontier)
        n_bytes = frontier.selectExpr("sum(n_bytes)").first()[0]
        if n_bytes is None:
            break
        if 2 * bytes_visited > bytes_stored:
            unvisited = by_group.rows.join(
                reduce(DataFrame.union, frontiers[:-1]), group_col, "left_anti"
            )
            (by_group, by_member, bytes_stored), bytes_visited = (
                bucket_edges(unvisited),
                0,
            )
        bytes_visited += n_bytes
        prepare_keys = (
            broadcast
            if n_bytes <= get_max_broadcast_bytes(spark)
            else DataFrame.distinct
        )
        members = by_group.matching(prepare_keys(frontier.select(group_col))).select(
            member_col
        )
        # Every neighbour is either unvisited, in the current frontier or in the previous one.
        neighbours = by_member.matching(prepare_keys(members))
        visited = reduce(DataFrame.union, frontiers[-2:]).selectExpr(
            group_col, "n_bytes", "false"
        )
        next_frontier = (
            neighbours.selectExpr(group_col, "n_bytes", "true AS is_new")
            .union(visited)
            .groupBy(group_col, "n_bytes")
            .agg(every("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
    distances = (
        frontier.selectExpr(group_col, f"{n} AS hops")
        for n, frontier in enumerate(frontiers, 1)
    )
    return reduce(DataFrame.union, distances)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node id in its component. Roots are omitted.

    `edges` has two columns of node ids. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): a path shrinks by a
    constant factor per iteration, and the number of edges never grows.
    """
    src, dst = edges.columns
    workspace = Workspace(edges.sparkSession)
    current_edges = workspace.store(
        edges.filter(f"{src} != {dst}")
        .selectExpr(f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root")
        .distinct()
    )
    while (stats := _get_graph_stats(current_edges)).is_tangled:
        is_skewed = stats.degree > get_max_task_rows(edges.sparkSession)
        previous_edges = current_edges
        current_edges = workspace.store(
            _small_star(_large_star(current_edges, is_skewed), is_skewed)
        )
        workspace.release(previous_edges)
    return current_edges


def _with_min_root(edges: DataFrame, join_key: str, is_skewed: bool) -> DataFrame:
    """Add the `least_root` of each edge's `join_key` endpoint, using a skew join if `is_skewed`."""
    min_roots = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least_root")
    )
    if is_skewed:
        return spread_join(edges, min_roots, [join_key], edges.columns, "left")
    return edges.join(min_roots, join_key, "left")


def _large_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it has a smaller one."""
    joined = _with_min_root(edges, "root", is_skewed)
    return joined.selectExpr("node", "coalesce(least_root, root) AS root")


def _small_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node and all of its roots to the minimum of those roots."""
    return (
        _with_min_root(edges, "node", is_skewed)
        .selectExpr("IF(root = least_root, node, root) AS node", "least_root AS root")
        .distinct()
    )


def _get_graph_stats(edges: DataFrame) -> Row:
    """Return the maximum `degree` and `is_tangled`: whether a non-root node has multiple edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    nodes = endpoints.groupBy("id").agg(
        expr("any(has_root) AS has_root"), expr("count(*) AS n")
    )
    return nodes.selectExpr(
        "max(n) AS degree", "any(has_root AND n > 1) AS is_tangled"
    ).first()
