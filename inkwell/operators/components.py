"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.sources.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``, in any direction, repeats allowed.  Large-star and
    small-star steps alternate until the links form stars around the smallest nodes; a step joins
    each link to the smallest neighbour of its end, so no node's neighbours are gathered in a list.
    Every round is written to shared files.  Nodes without links are not returned.
    """
    links = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    before = _signature(links)
    while True:
        links = written(_small_star(_large_star(links)))
        after = _signature(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = after


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("c"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("c").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("c"))
    others = links.join(least, "a").where("b > c").select(F.col("b").alias("a"), F.col("c").alias("b"))
    return least.select("a", F.col("c").alias("b")).union(others).distinct()


def _signature(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links: equal for equal sets."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
