"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a
component's size, not with its diameter. The edge count never increases, and no node's adjacency
list is ever collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.grouping import summarize
from martwright.operators.joins import lookup
from martwright.workspace import materialize


def with_component(
    df: DataFrame, node_col: str, input_edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest node in the connected component of each row's ``node_col``.

    ``input_edges`` has two columns of non-null nodes. An isolated node is its own component.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    )
    edges = materialize(edges.where(F.col("child") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.toDF(node_col, output_col)
    return lookup(df, roots, node_col).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return summarize(edges, ["child"], smallest=F.min("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = lookup(edges, _smallest_parents(edges), {"parent": "child"})
    return joined.select("child", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = lookup(edges, _smallest_parents(edges), "child")
    return joined.select(
        child.alias("child"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, making its parent the component root."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    nodes = summarize(
        endpoints,
        ["node"],
        n_edges=F.count("*"),
        is_child=F.bool_or(F.col("role") == "child"),
    )
    return nodes.where(F.col("is_child") & (F.col("n_edges") > 1)).isEmpty()
