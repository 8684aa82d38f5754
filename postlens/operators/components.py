"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.sinks import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The ``component`` of each linked ``node``: the smallest node it can reach.

    ``links`` has two columns of the same type; order, repeats and links of a node to itself
    don't matter. Nodes without links to others aren't returned. Each step ties every node to the
    smallest of its neighbours, first upwards and then downwards, so the number of steps
    grows with the logarithm of a component's width; a hub is joined, never gathered.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct(), "components")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        upper = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        upper = staged(upper.distinct(), "components")
        least = upper.groupBy("high").agg(F.min("low").alias("least"))
        lower = upper.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = staged(lower.union(least).distinct(), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
