"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.repeats import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``a``, ``b``) the smallest node it is connected to.

    Returns ``node`` and ``component``; a component's smallest node is not
    listed. Each pass links every node's larger neighbours, then its smaller
    ones, to its least neighbour, until all links lead to the smallest node of
    their component. Passes are stored in the shared folder, so a lost
    executor never sends the work back to the start.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .filter("node > component").distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("component", "node"))
        star = _to_least(both, both.toDF("centre", "other")).filter("node > component").distinct()
        links = stored(_to_least(star, star.toDF("centre", "other")).filter("node > component").distinct(), "components")
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))")).first()
        if state == before:
            return links


def _to_least(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Link a centre and those of its neighbours that the pass moves to the centre's least neighbour."""
    least = links.groupBy(F.col("node").alias("centre")).agg(F.min("component").alias("least"))
    least = least.withColumn("least", F.least("centre", "least"))
    moved = pairs.join(least, "centre").select(F.col("other").alias("node"), F.col("least").alias("component"))
    return moved.union(least.select("centre", "least"))
