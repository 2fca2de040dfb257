"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.frames import union_all
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import Measured, materialize, materialize_with_size


def _find_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: whichever of the node and its neighbours sorts first.

    Iterations alternate between ordering by id, which contracts a star around its smallest node in
    one step, and ordering by a fresh hash, which shortens any path by a constant factor.
    """

    def sort_key(node_col: str) -> Column:
        return (
            F.xxhash64(node_col, F.lit(iteration)) if iteration % 2 else F.col(node_col)
        )

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", sort_key("leader")).alias("leader"))
    )


def _relabel(
    df: DataFrame, node_col: str, other_col: str, leaders: Measured
) -> DataFrame:
    labels = leaders.select(
        F.col("node").alias(node_col), F.col("leader").alias("_label")
    )
    joined_df = lookup_join(df, labels, [node_col], "left", spread_by=[other_col])
    return joined_df.select(F.coalesce("_label", node_col).alias(node_col), other_col)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return node and component (the id of one member) for every endpoint of the edges (a, b).

    Each iteration merges nodes into their leaders, so the graph never grows (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges = materialize_with_size(edges_df)
    leader_history = []
    while not leader_history or remaining_edges.rows:
        leaders = materialize_with_size(
            _find_leaders(remaining_edges.frame, len(leader_history))
        )
        leader_history.append(leaders)
        contracted_df = _relabel(
            _relabel(remaining_edges.frame, "a", "b", leaders), "b", "a", leaders
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        remaining_edges = materialize_with_size(
            contracted_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )

    labels = leader_history.pop()
    for prev_leaders in reversed(leader_history):
        labels = replace(
            prev_leaders, frame=_relabel(prev_leaders.frame, "leader", "node", labels)
        )
    return labels.frame.select("node", F.col("leader").alias("component"))


def _initial_walks(links: Measured) -> DataFrame:
    """Start a walk at each node with a `next`. Unresolved walks point to another such node."""
    targets = links.select(
        F.col("node").alias("next"), F.isnull("next").alias("reaches_root")
    )
    linked_df = links.frame.filter("next IS NOT NULL")
    reaches_root = F.col("reaches_root")
    return lookup_join(linked_df, targets, ["next"], "left", spread_by=["node"]).select(
        "node",
        F.when(reaches_root, F.col("next")).otherwise(F.col("node")).alias("last"),
        reaches_root.eqNullSafe(True).cast("bigint").alias("depth"),
        "next",
        F.when(reaches_root, "rooted")
        .when(reaches_root.isNull(), "dangling")
        .alias("state"),
    )


def follow_links(links_df: DataFrame) -> DataFrame:
    """Follow `next` pointers from each unique `node` until one is null or refers to no node.

    Returns node, state (rooted, dangling or cyclic) and, unless cyclic, the `last` node and its
    `depth`. Uses pointer jumping: each iteration joins unresolved walks to the walks starting at
    their `next` node, doubling their length. If an iteration resolves none, the rest are cyclic.
    """
    nodes = materialize_with_size(links_df)
    initial_walks = materialize_with_size(_initial_walks(nodes))
    is_unresolved = F.col("state").isNull()
    walks_df = initial_walks.frame
    resolved_dfs = []
    prev_unresolved_count = None
    while (unresolved_count := walks_df.filter(is_unresolved).count()) not in (
        0,
        prev_unresolved_count,
    ):
        next_walks = replace(
            initial_walks, frame=union_all([walks_df, *resolved_dfs])
        ).select(
            F.col("node").alias("next"),
            F.struct("last", "depth", "next", "state").alias("onward"),
        )
        depth = (F.col("depth") + 1 + F.col("onward.depth")).alias("depth")
        extended_df = lookup_join(
            walks_df.filter(is_unresolved), next_walks, ["next"], spread_by=["node"]
        ).select("node", "onward.last", depth, "onward.next", "onward.state")
        resolved_dfs.append(walks_df.filter(~is_unresolved))
        walks_df = materialize(extended_df)
        prev_unresolved_count = unresolved_count

    roots_df = nodes.frame.filter("next IS NULL").selectExpr(
        "node", "'rooted' AS state", "node AS last", "0L AS depth"
    )
    cyclic_df = walks_df.filter(is_unresolved).select(
        "node", F.lit("cyclic").alias("state")
    )
    return union_all(
        [roots_df, cyclic_df, walks_df.filter(~is_unresolved), *resolved_dfs]
    ).drop("next")
