"""Graph algorithms over links between names. The iteration count is logarithmic in the length of the longest chain."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    explode,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from boothplan.operators.joins import hint_shuffle_hash
from boothplan.scratch import materialize
from boothplan.session import get_shuffle_partitions


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], should_continue: Column
) -> DataFrame:
    """Repeat ``step`` while the aggregate ``should_continue`` holds, materializing each result to truncate lineage."""
    while True:
        state = materialize(step(state), "links")
        if not state.agg(should_continue).first()[0]:
            return state


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Follow ``node -> successor`` edges, at most one per node, to the terminal node of each chain.

    Returns ``node``, ``chain_end`` and ``hops``. The last two are null if the path runs into a cycle.

    Uses pointer jumping, which doubles each node's lookahead per iteration. If a finite path is longer than the
    lookahead, some node on it resolves in the next iteration. So once an iteration resolves no new nodes, all
    remaining paths lead into cycles.
    """

    def jump_pointers(paths: DataFrame) -> DataFrame:
        next_paths = paths.selectExpr(
            "node AS reached", "struct(reached, hops, arrived) AS onward"
        )
        return paths.join(hint_shuffle_hash(next_paths), "reached", "left").selectExpr(
            "node",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.arrived, true) AS arrived",
            "coalesce(onward.arrived, true) AND NOT arrived AS just_arrived",
        )

    initial_paths = successors.selectExpr(
        "node", "successor AS reached", "1L AS hops", "false AS arrived"
    )
    paths = _iterate_until_converged(
        materialize(initial_paths, "links"),
        jump_pointers,
        expr("any(just_arrived) AND NOT every(arrived)"),
    )
    return paths.selectExpr(
        "node",
        "if(arrived, reached, NULL) AS chain_end",
        "if(arrived, hops, NULL) AS hops",
    )


def with_min_neighbour(links: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of the node and all its neighbours, to each ``node -> neighbour`` edge.

    Edges are salted by neighbour to spread high-degree nodes across all tasks. Only the partial minimum of each
    salt is shuffled to compute the per-node minimum.
    """
    salted_links = links.withColumn(
        "salt",
        pmod(xxhash64("neighbour"), lit(get_shuffle_partitions(links.sparkSession))),
    )
    min_neighbour = F.min(F.min("neighbour")).over(Window.partitionBy("node"))
    node_minimums = salted_links.groupBy("node", "salt").agg(
        least("node", min_neighbour).alias("smallest")
    )
    return salted_links.join(hint_shuffle_hash(node_minimums), ["node", "salt"]).drop(
        "salt"
    )


def _contract_stars(links: DataFrame) -> DataFrame:
    bidirectional_links = links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    large_stars = (
        with_min_neighbour(bidirectional_links)
        .filter("neighbour > node")
        .selectExpr(
            "neighbour AS node", "smallest AS neighbour", "smallest != node AS moved"
        )
        .groupBy("node", "neighbour")
        .agg(bool_or("moved").alias("moved"))
    )
    return with_min_neighbour(large_stars).selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node",
        "smallest AS neighbour",
        "moved OR neighbour != smallest AS moved",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the undirected ``node, neighbour`` edges with the smallest node in its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until no edge changes. Neighbours are aggregated rather than collected into lists, so there
    is no limit on node degree.
    """
    stars = _iterate_until_converged(
        links.filter("node != neighbour"), _contract_stars, bool_or("moved")
    )
    nodes = links.select(explode(array("node", "neighbour")).alias("node")).distinct()
    return nodes.join(hint_shuffle_hash(stars), "node", "left").selectExpr(
        "node", "coalesce(neighbour, node) AS component"
    )
