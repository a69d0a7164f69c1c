"""Connected components of a graph represented as an edge list."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mintmark.execution import Keep, materialize
from mintmark.operators.joins import join_lookup


def find_connected_components(
    edges: DataFrame, checkpoint: Keep = partial(materialize, label="links")
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has two node columns. The large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), alternate until the graph is a star forest. The number of iterations is roughly
    logarithmic in the length of the longest path, and the edge count never grows. Neighbours are aggregated rather
    than collected into lists, so node degree is not limited. ``checkpoint`` materialises each iteration.
    """
    src_col, dst_col = edges.columns
    graph = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    while True:
        graph = checkpoint(graph.where("node != root").distinct())
        if _is_star_forest(graph):
            return graph
        graph = _small_star(_large_star(graph))


def _get_min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Reconnect each edge's larger endpoint to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours = _get_min_neighbours(graph).withColumnRenamed("node", "root")
    return join_lookup(graph, min_neighbours, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges_with_min = join_lookup(graph, _get_min_neighbours(graph), "node")
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = graph.selectExpr(
        "stack(2, node, true, root, false) AS (member, is_leaf)"
    )
    return (
        endpoints.groupBy("member")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )
