"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    `links` has two long columns, a and b. Every round hangs an id's neighbours on the
    smallest of them, first the larger ones, then the smaller ones, until each component
    is a star. Rounds grow with the logarithm of a component's size. A row stands for a
    link, never for a group, so a hub with many links is no larger a unit than others.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "components")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # now every link points from a larger id to a smaller one
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "components")
