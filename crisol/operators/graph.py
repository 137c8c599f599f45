"""Root finding and connected components, with iteration counts logarithmic in path length."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.operators.skew import lookup
from crisol.sources.workspace import CheckpointResult, checkpoint_with_stats


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following its ``parent`` pointers.

    Every parent must itself be a node. The result has ``node``, its root as ``end`` and its depth
    as ``steps``. Both are null for nodes on or leading into a cycle.

    Pointer jumping doubles the distance covered in each iteration. Depths are contiguous, so once
    an iteration resolves no new nodes, the remaining ones can never reach a root.
    """
    initial_state = parent_links.selectExpr(
        "node",
        "coalesce(parent, node) AS ahead",
        "bigint(parent IS NOT NULL) AS steps",
        "parent IS NULL AS arrived",
    )
    state = checkpoint_with_stats(initial_state, count_where="NOT arrived")
    while state.n_counted:
        state = checkpoint_with_stats(_jump_pointers(state), count_where="just_arrived")
    return state.rows.selectExpr(
        "node",
        "IF(arrived, ahead, NULL) AS end",
        "IF(arrived, int(steps), NULL) AS steps",
    )


def _jump_pointers(state: CheckpointResult) -> DataFrame:
    """Advance each pointer to its target's target. A root points to itself at distance zero."""
    next_hops = state.rows.selectExpr(
        "node AS ahead", "ahead AS further", "steps AS more_steps", "arrived AS arrives"
    )
    return lookup(
        state.rows,
        next_hops,
        ["ahead"],
        "inner",
        spread_by=["node"],
        table_bytes=state.n_bytes,
    ).selectExpr(
        "node",
        "further AS ahead",
        "steps + more_steps AS steps",
        "arrives AS arrived",
        "arrives AND NOT arrived AS just_arrived",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the minimum node of its ``component``.

    Isolated nodes and the minimum node of each component are omitted. Small-star and large-star
    steps alternate until neither changes an edge, leaving one star per component (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014). No step collects a node's
    adjacency list.
    """
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    graph = checkpoint_with_stats(directed_edges)
    steps = cycle([_small_star, _large_star])
    n_unchanged_steps = 0
    while n_unchanged_steps < 2:
        graph = checkpoint_with_stats(next(steps)(graph), count_where="moved")
        n_unchanged_steps = 0 if graph.n_counted else n_unchanged_steps + 1
    return graph.rows.selectExpr("high AS node", "low AS component")


def _small_star(graph: CheckpointResult) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        _with_min_neighbour(graph, of="high", spread_by="low")
        .selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "low <> least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _large_star(graph: CheckpointResult) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    return _with_min_neighbour(graph, of="low", spread_by="high").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _with_min_neighbour(graph: CheckpointResult, of: str, spread_by: str) -> DataFrame:
    """Add the minimum neighbour of endpoint ``of`` as ``least``, or null if none is smaller."""
    min_neighbours = graph.rows.groupBy(F.col("high").alias(of)).agg(
        F.min("low").alias("least")
    )
    return lookup(
        graph.rows,
        min_neighbours,
        [of],
        "left",
        spread_by=[spread_by],
        table_bytes=graph.n_bytes,
    )
