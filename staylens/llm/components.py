"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternating stars: every node links its larger neighbours to the smallest
    one it knows, then itself and its smaller neighbours to that one, until each
    component is one star. The number of rounds grows with the logarithm of the
    component size. Each round is written to the shared folder. Links with a
    null end are ignored; a link of a node with itself makes it a component.
    """
    known = links.where("a is not null and b is not null")
    stars = stored(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(stars.where("a = b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        small = small.select("x.a", F.col("x.low").alias("b"))
        # the smallest node of a component keeps a link with itself
        stars = stored(small.distinct(), "links")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
