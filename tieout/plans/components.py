"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. This removes
a constant fraction of the nodes regardless of graph topology, so even a long chain converges in a logarithmic number
of iterations, each on a smaller table than the last.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.plans.joins import lookup_join
from tieout.plans.staging import Staged, materialize_small, measure


def with_connected_component(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add a ``component`` column holding a representative node of the connected component of each row's ``node``.

    ``memberships`` has the columns ``node`` and ``link``; all nodes that share a link are connected. Each gets an
    edge to the link's minimum node, forming a star instead of a clique, so a link with n nodes produces n edges.
    """
    hubs = (
        memberships.groupBy("link")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b != last")
    )
    edges = lookup_join(memberships, hubs.drop("last"), ["link"]).withColumnRenamed(
        "node", "a"
    )
    return with_connected_component_from_edges(df, edges)


def with_connected_component_from_edges(
    df: DataFrame, input_edges: DataFrame
) -> DataFrame:
    """Add ``component`` as in ``with_connected_component``, from an edge list with columns ``a`` and ``b``."""
    edges = _stage_edges(input_edges)
    labelled = df.withColumn("component", F.col("node"))
    iterations = count()
    while edges.row_count:
        # Each merge corresponds to a distinct edge, so the size of the edge table bounds the size of the merges.
        merges = edges.narrowed(
            materialize_small(_find_node_merges(edges.rows, next(iterations)))
        )
        labelled = _merged(labelled, "component", merges)
        edges = _stage_edges(_merged(_merged(edges.rows, "a", merges), "b", merges))
    return labelled


def _stage_edges(edges: DataFrame) -> Staged:
    return measure(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_node_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Return this iteration's node merges as source (``_from``) and target (``_into``) pairs."""

    def build_priority(node_col: str) -> Column:
        return F.expr(
            f"struct(xxhash64({iteration}, {node_col}) AS draw, {node_col} AS node)"
        )

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (_from, neighbour)")
        .groupBy("_from")
        .agg(F.min(build_priority("neighbour")).alias("best"))
        .filter(F.col("best") < build_priority("_from"))
        .selectExpr("_from", "best.node AS _into")
    )


def _merged(df: DataFrame, column: str, merges: Staged) -> DataFrame:
    node_mapping = merges.narrowed(merges.rows.withColumnRenamed("_from", column))
    return (
        lookup_join(df, node_mapping, [column], "left")
        .withColumn(column, F.coalesce("_into", column))
        .drop("_into")
    )
