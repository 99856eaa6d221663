"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and a path of n nodes converges in about log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.arrays import explode_records
from duebook.operators.relational import lookup_join
from duebook.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node connected to it.

    Nodes that have only self-loops are excluded.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("lower"),
    )
    edges = materialize(
        edges.filter(F.col("node") != F.col("lower")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("lower").alias("node"), "lower").distinct()
    return edges.union(roots).withColumnRenamed("lower", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either no lower neighbour or exactly one neighbour."""
    endpoints = edges.select(
        explode_records(
            [
                {"end": F.col("node"), "down": True},
                {"end": F.col("lower"), "down": False},
            ]
        )
    )
    nodes = endpoints.groupBy("end").agg(
        (F.bool_or("down") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, ["lower"]).select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    source_node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = lookup_join(edges, _lowest_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("lower")
    ).distinct()
