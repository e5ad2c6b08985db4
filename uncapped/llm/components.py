"""Distributed connected components for graphs of any size, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.operators.joins import lookup_join
from uncapped.sources.scratch import materialize, materialize_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges as two id columns, return each ``node`` with its ``component``, the minimum reachable id.

    The minimum node of each component is omitted. Each iteration attaches every node to its smallest neighbour, halves
    the tree heights, and moves edges between trees towards the roots, so even long chains converge in few iterations.
    """
    return materialize_step(
        edges.sparkSession, lambda: _contract_graph(edges.toDF("a", "b"))
    )


def _contract_graph(edge_list: DataFrame) -> DataFrame:
    while True:
        oriented_edges = edge_list.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
        edges = materialize(oriented_edges.filter(F.col("high") != F.col("low")))
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("low").alias("parent"), F.count("*").alias("n_links")
            )
        )
        children = nodes.filter(F.col("parent") != F.col("node"))
        if children.filter(F.col("n_links") > 1).isEmpty():
            return children.select("node", F.col("parent").alias("component"))

        for endpoint_col, opposite_col in (("high", "low"), ("low", "high")):
            keyed_edges = edges.withColumn("node", F.col(endpoint_col))
            joined = lookup_join(
                keyed_edges,
                nodes,
                ["node"],
                spread_by=[opposite_col],
                counted_in="n_links",
            )
            edges = joined.withColumnRenamed("parent", f"{endpoint_col}_parent").drop(
                "node", "n_links"
            )
        is_tree_edge = F.col("low") == F.col("high_parent")
        new_endpoint = F.when(is_tree_edge, F.col("high")).otherwise(
            F.col("high_parent")
        )
        edge_list = edges.select(
            new_endpoint.alias("a"), F.col("low_parent").alias("b")
        ).distinct()
