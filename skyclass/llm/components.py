"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from skyclass.operators.joins import lookup
from skyclass.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return a materialized table of each ``node`` and its ``component``, the smallest node id it is connected to.

    ``pairs_df`` has two columns of node ids. Only nodes with an edge to another node are returned. Every iteration
    is materialized, and the number of iterations is logarithmic in the size of the largest component.
    """
    src, dst = pairs_df.columns
    edges_df = materialize(
        _distinct_edges(
            pairs_df.select(
                greatest(src, dst).alias("high"), least(src, dst).alias("low")
            )
        )
    )
    while True:
        endpoints_df = edges_df.select(
            explode(array("high", "low")).alias("node"), "low"
        )
        nodes_df = materialize(
            endpoints_df.groupBy("node").agg(
                F.min("low").alias("component"), count("*").alias("degree")
            )
        )
        if nodes_df.filter("component < node AND degree > 1").isEmpty():
            return nodes_df.drop("degree")
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        min_neighbours_df = nodes_df.select(col("node").alias("low"), "component")
        large_star_df = lookup(edges_df, min_neighbours_df, ["low"]).select(
            "high", col("component").alias("low")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        node_edges_df = materialize(
            large_star_df.groupBy("high").agg(F.min("low").alias("component"))
        )
        neighbour_edges_df = lookup(large_star_df, node_edges_df, ["high"]).select(
            "low", "component"
        )
        edges_df = materialize(
            _distinct_edges(node_edges_df.union(neighbour_edges_df).toDF("high", "low"))
        )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("high <> low").distinct()
