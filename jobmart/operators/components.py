"""Connected components by alternating large-star and small-star joins."""

from pyspark.sql import DataFrame

from jobmart.functions.expressions import aliased_exprs
from jobmart.operators.joins import salted_join
from jobmart.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the smallest node reachable from it, as `component`.

    Takes two columns of any orderable type. Each iteration reconnects edges to smaller nodes,
    never increasing the edge count, until every component is a star; a chain of n nodes takes about
    log n iterations. Minima are aggregated map-side, and joins are salted for high-degree nodes.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    edges = checkpoint(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.select("low").distinct().selectExpr("low AS high", "low")
    return edges.union(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether each node has either a single edge to a smaller node or only larger neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        *aliased_exprs(hangs="any(hangs)", degree="count(*)")
    )
    return nodes.filter("hangs AND degree > 1").isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_exprs(smallest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, "low", ["high"], "left")
    return checkpoint(
        joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _smallest_neighbours(edges), "high", ["low"])
    new_edges = joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )
    return checkpoint(new_edges.distinct())
