"""Join placement: broadcast a side only when its size is known to be small.

A lookup derived from the data (one row per breath, say) grows with the
table, so it is counted first. Up to `max_broadcast_rows` rows it is
broadcast and the large side is never shuffled; beyond that the join is a
shuffle join, where adaptive execution splits skewed partitions of the
large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


def attach_small(
    df: DataFrame, lookup: DataFrame, on, how: str = "inner", max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Joins `lookup` onto `df`, broadcasting `lookup` only when it holds at
    most `max_broadcast_rows` rows."""
    small = lookup.count() <= max_broadcast_rows
    return df.join(F.broadcast(lookup) if small else lookup, on, how)
