"""Distributed connected components using iterative joins.

Each iteration links every node to its minimum neighbour, shortcuts to that neighbour's own minimum
neighbour (pointer jumping), and rewires the remaining edges to match (Liu and Tarjan, 2019). The
edge count never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from lapsewatch.llm.frames import checkpoint_and_release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, given ``(node, parent)`` edges with ``parent < node``.

    The root is the minimum node of the component. The result has one row per non-root node.
    """
    edges = checkpoint_and_release(edges.select("node", "parent"))
    while True:
        min_parents = checkpoint_and_release(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        is_min_edge = col("parent") == col("least")
        new_source = when(is_min_edge, col("node")).otherwise(col("least"))
        endpoints = new_source, coalesce("above", "parent")
        edges = checkpoint_and_release(
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "above"), "parent", "left")
            .groupBy(
                greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
            )
            .agg(bool_or(~is_min_edge | isnotnull("above")).alias("moved"))
            .filter(col("node") != col("parent"))
        )
        if not edges.filter("moved").count():
            return edges.drop("moved")
