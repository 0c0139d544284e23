"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows with the logarithm of the component size. Each step is
a per-node minimum and a join, so a high-degree node's edges are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from forecourt.llm.corpus import stored
from forecourt.operators.joins import join_lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to ``root``, its component's smallest node.

    Nodes that are their own root are omitted.
    """
    endpoints = [
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    ]
    edges = stored(edge_list.select(endpoints).filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("n")
    )
    return nodes.filter("is_larger = 1 AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").min("root").toDF("root", "smallest")
    joined = join_lookup(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").min("root").toDF("node", "smallest")
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, min_neighbours, ["node"])
    return joined.select(
        new_node.alias("node"), col("smallest").alias("root")
    ).distinct()
