"""Distributed connected components for graphs too large for a single machine.

Each iteration runs the connect, shortcut and alter steps of Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components", 2019. Shortcutting halves path lengths, so even long
chains converge in a few iterations, and the edge count never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from cashtide.sources.workspace import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its component's ``root``.

    The root is the component's smallest node and has no output row. Edges of high-degree nodes are
    only aggregated to a minimum or joined to a staged table, so Spark can split them across tasks.
    """
    edges = stage(_normalize_edges(input_edges, col("a"), col("b"), lit(True)), "edges")
    while not edges.filter("moved").isEmpty():
        parents = stage(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "next"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        source = when(is_parent_edge, col("high")).otherwise(col("parent"))
        changed = ~is_parent_edge | col("next").isNotNull()
        edges = stage(
            _normalize_edges(joined, source, coalesce("next", "low"), changed), "edges"
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _normalize_edges(df: DataFrame, a: Column, b: Column, changed: Column) -> DataFrame:
    endpoints = greatest(a, b).alias("high"), least(a, b).alias("low")
    edges = df.filter(a != b).select(*endpoints, changed.alias("moved"))
    return edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
