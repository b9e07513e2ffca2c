"""Find the connected components of an edge list by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tabwright.operators.lookup import attach, build_lookup
from tabwright.runtime import materialize_columns


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edge_list`` must have two columns of node ids.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        edges = materialize_columns(edges.filter(col("high") != col("low")).distinct())
        symmetric_edges = edges.select("low", col("high").alias("neighbour")).union(
            edges.select("high", "low")
        )
        min_node = least("low", F.min("neighbour")).alias("least")
        node_stats = build_lookup(
            symmetric_edges.groupBy("low").agg(min_node, count("*").alias("degree")),
            ["low"],
        )
        if not node_stats.rows.filter(
            (col("least") < col("low")) & (col("degree") > 1)
        ).count():
            return edges.toDF("node", "root")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        edges = attach(edges, node_stats).select("high", col("least").alias("low"))
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = build_lookup(
            edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
        )
        edges = (
            attach(edges, min_neighbours)
            .select("low", "least")
            .union(min_neighbours.rows)
            .toDF("high", "low")
        )
