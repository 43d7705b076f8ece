"""Connected components of a table of links, by alternating star contraction.

Every round replaces links by links to smaller neighbours until each node hangs
directly below the smallest node it can reach. Both steps are an aggregated
minimum per node and a join, so a node with very many links is never gathered
in one task. Each round is written to the shared checkpoint folder, which cuts
the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.sources.workspace import materialize


def _down(links: DataFrame) -> DataFrame:
    """Distinct links written from the larger node to the smaller one."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``links`` has two columns of one orderable type, the ends of each link, in
    any direction and with repeats; links with a null end are ignored. The
    component is the smallest node reachable, itself included.
    """
    spark = links.sparkSession
    links = materialize(_down(links.toDF("a", "b").dropna()), spark, "links")
    while True:
        after = materialize(_down(_small_star(_down(_large_star(links)))), spark, "links")
        same = _signature(links) == _signature(after)
        links = after
        if same:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of a table of distinct links."""
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())
