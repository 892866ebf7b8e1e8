"""Transitive customer identity resolution over raw holdings lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import upper_text
from lodestar.operators.graph import connected_components
from lodestar.session import materialize


def customer_identity_clusters(typed_lines: DataFrame) -> DataFrame:
    """Group typed holdings lines (one per delivered line) linked by a shared
    customer ID, or by an equal upper-cased name together with an equal birth
    date, taken transitively.  Per line: the smallest customer ID of its
    cluster, the cluster's line count and its number of distinct IDs.

    Lines are not linked to each other pairwise: each line points to at most
    two keys (its ID, its name and birth date), components are found over
    the key graph, and lines take their key's component.  A line with
    neither key is its own cluster.
    """
    cid = F.col("customer_id")
    nd = F.when(F.col("customer_name").isNotNull() & F.col("date_of_birth").isNotNull(),
                F.concat(F.lit("N|"), upper_text("customer_name"), F.lit("|"), F.col("date_of_birth").cast("string")))
    lines = typed_lines.select(
        "src_file",
        "src_line",
        cid.alias("customer_id"),
        F.when(cid.isNotNull(), F.concat(F.lit("I|"), cid)).alias("k_id"),
        nd.alias("k_nd"),
    )
    nodes = materialize(lines, "identity-keys")
    edges = nodes.filter(F.col("k_id").isNotNull() & F.col("k_nd").isNotNull()).select(F.col("k_id").alias("a"), F.col("k_nd").alias("b"))
    vertices = nodes.select(F.col("k_id").alias("v")).unionByName(nodes.select(F.col("k_nd").alias("v"))).filter(F.col("v").isNotNull())
    labels = connected_components(edges, vertices)
    own = F.concat(F.lit("L|"), F.col("src_file"), F.lit("|"), F.col("src_line").cast("string"))
    # A keyless line joins on its own unique name, which matches no vertex,
    # so keyless lines spread over partitions instead of sharing a NULL key.
    keyed = nodes.withColumn("_key", F.coalesce("k_id", "k_nd", own))
    labelled = keyed.join(labels.select(F.col("v").alias("_key"), "label"), "_key", "left")
    labelled = labelled.withColumn("cluster", F.coalesce(F.col("label"), own)).select("src_file", "src_line", "customer_id", "cluster")
    stats = labelled.groupBy("cluster").agg(
        F.min("customer_id").alias("cluster_customer"),
        F.count(F.lit(1)).alias("cluster_rows"),
        F.count_distinct("customer_id").alias("cluster_ids"),
    )
    return labelled.join(stats, "cluster").select("src_file", "src_line", "cluster_customer", "cluster_rows", "cluster_ids")
