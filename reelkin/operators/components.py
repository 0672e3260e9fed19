"""Connected components of an undirected graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list. The root is the component's minimum id.

    Roots have no row of their own. Alternates large-star and small-star steps (Kiveris et al.,
    2014), which never add edges and converge in a polylogarithmic number of iterations on paths of
    any length. Minima are aggregated, so a high-degree node's neighbours are never collected.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    directed_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into union-find ``roots`` and return each node's minimum connected index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if lower."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(source.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has a single outgoing edge, pointing to a root."""
    occurrences = edges.select("node").union(edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
