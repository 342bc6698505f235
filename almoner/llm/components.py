"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.expressions import make_struct
from almoner.llm.frames import with_group_aggregates
from almoner.session import store


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = F.col("node"), F.col("root")
    return edges.select(
        F.inline(
            F.array(
                make_struct(centre=node, other=root),
                make_struct(centre=root, other=node),
            )
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], ["other"], lowest=F.min("other")
    )
    larger_neighbours = neighbours.filter(F.col("other") > F.col("centre"))
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("centre", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    neighbours = with_group_aggregates(edges, ["node"], ["root"], lowest=F.min("root"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("edges"), F.min("other").alias("lowest"))
    )
    is_unconverged = (F.col("edges") > 1) & (F.col("lowest") < F.col("centre"))
    return degrees.filter(is_unconverged).count() == 0


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable over ``input_edges`` (``left``, ``right``).

    Roots have no row of their own. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    The edge count never grows, and each iteration is stored, so losing an executor costs only one iteration.
    """
    left, right = F.col("left"), F.col("right")
    edges = input_edges.filter(left != right).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    edges = store(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = store(_small_star(_large_star(edges)), "links")
    return edges
