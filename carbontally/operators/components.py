"""Connected components, with an iteration count that grows logarithmically with path length.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014. No step collects adjacency lists: each needs only a node's minimum
neighbour.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    ``src`` and ``dst`` are SQL expressions of the same orderable type. Root nodes have no row of
    their own in the result.
    """
    edges = df.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    edges = checkpoint(edges.filter("high <> low").distinct())
    steps = cycle((_large_star, _small_star))
    while not (unconverged := checkpoint(_find_unconverged_nodes(edges))).isEmpty():
        edges = checkpoint(next(steps)(edges, unconverged).distinct())
    return edges.toDF("node", "root")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each node that is not yet a root or a leaf, with its smallest neighbour."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
    return (
        endpoints.groupBy("node")
        .agg(expr("min(smaller) AS parent"), expr("count(*) AS degree"))
        .filter("parent IS NOT NULL AND degree > 1")
        .drop("degree")
    )


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's smallest neighbour."""
    return lookup_join(
        edges, parents.toDF("low", "parent"), ["low"], "left"
    ).selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    return lookup_join(
        edges, parents.toDF("high", "parent"), ["high"], "left"
    ).selectExpr("IF(low > parent, low, high) AS high", "coalesce(parent, low) AS low")
