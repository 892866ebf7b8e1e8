"""Connected components as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """(v, label) for every vertex of ``edges`` (columns a, b): the smallest
    vertex that it can reach.

    Alternating stars: each round hangs a vertex's larger neighbours, then its
    smaller ones, on its smallest neighbour, until every component is a star
    around its smallest vertex.  The number of edges never grows, and rounds
    follow the logarithm of a component's diameter.  A hub's edges are only
    reduced to a minimum (combined before the shuffle) and joined with that one
    row, so adaptive execution can split them; smallest neighbours are stored
    first, which gives both sides of that join their own shuffle.  Edges with
    a null end or equal ends are ignored.
    """
    stars = materialize(_ordered(edges.select(F.col("a").alias("v"), F.col("b").alias("u"))), "edges")
    while True:
        both = stars.unionByName(stars.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = materialize(both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("least")), "least")
        larger = both.filter("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("least").alias("u"))
        large = materialize(_ordered(larger), "edges")
        least = materialize(large.groupBy("v").agg(F.min("u").alias("least")), "least")
        smaller = large.join(least, "v").select(F.col("u").alias("v"), F.col("least").alias("u"))
        new = materialize(_ordered(smaller.unionByName(least.select("v", F.col("least").alias("u")))), "edges")
        if _fingerprint(new) == _fingerprint(stars):
            break
        stars = new
    return stars.select("v", F.col("u").alias("label")).unionByName(stars.select(F.col("u").alias("v"), F.col("u").alias("label")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger end v to the smaller end u."""
    return edges.filter("v != u").select(F.greatest("v", "u").alias("v"), F.least("v", "u").alias("u")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and combined hash: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(v, label) for every row of ``vertices`` (column v); unlinked ones label themselves."""
    labels = component_labels(edges)
    return vertices.select("v").distinct().join(labels, "v", "left").select("v", F.coalesce("label", "v").alias("label"))
