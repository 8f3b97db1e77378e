"""Connected components of a table of links, by shrinking stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedling.llm.exchange import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Every link (a, b) with the smallest of ``a`` and all its partners."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``vertex`` and the smallest vertex of its component (``root``) for all ends of ``links`` (a, b).

    Two steps alternate until nothing changes: every vertex hands its larger partners to its
    smallest one, then its smaller partners. Paths shrink by half each time, and each vertex's
    partners stay rows of a table, so a component of any size is spread over all tasks. Links
    may repeat, point either way, or join a vertex to itself; there may be none.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        larger = _smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # every link now runs from a larger vertex to a smaller one
        found = _smallest(larger)
        smaller = found.select(F.col("b").alias("a"), "m").union(found.select("a", "m"))
        links = stored(smaller.filter("a <> m").select("a", F.col("m").alias("b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
