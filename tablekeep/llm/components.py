"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.common import written


def component_roots(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest id that it reaches, for every id in
    `edges` (columns a, b) that reaches a smaller one.

    Each round hangs neighbours onto the smallest id around them, first the
    larger ones, then the smaller; long chains at least halve. Every step is an
    aggregation and a join, so a node may have any number of neighbours. The
    joins sort both sides, so no table has to fit into the driver's memory."""
    ordered = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = written(ordered(edges), "components"), None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        stars = ordered(both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        near = stars.join(least.hint("merge"), "a")
        stars = written(ordered(near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", "m"))), "components")
