"""Cutting series into cycles, each a series of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.series import STEP, run_series
from seriesflow.spec import BREATH, Layout, SeriesSpec


def split_cycles(df: DataFrame, flag: str = "u_out", spec: SeriesSpec = BREATH, layout: Layout | None = None) -> DataFrame:
    """The rows of `df`, repeated ids once, with `series_id`, the id of their cycle's first row,
    and `cycle`, its number within the series from 1.

    A cycle starts with the series and wherever `flag` falls from 1 to 0. From the second cycle
    on, time counts from the cycle's first row. Series of any length are cut across the borders
    of their chunks."""
    values = [c for c in df.columns if c not in (spec.key, spec.row_id)]

    def build(ctx, rows):
        starts = (ctx.step == 1) | ((F.col(flag) == 0) & (ctx.lag(flag, 1) == 1))
        first = F.struct(F.col(STEP).alias("step"), F.col(spec.row_id).alias("id"), F.col(spec.time).alias("time"))
        rows = rows.withColumns({"_starts": F.when(starts, 1), "_start": F.when(starts, first)})
        # the latest start so far
        return rows.withColumns({**ctx.prefix("_cycle", "_starts", "sum"), **ctx.prefix("_first", "_start", "max")})

    rows = run_series(df, spec, build, [*values, "_cycle", "_first"], layout)
    time = F.when(F.col("_cycle") == 1, F.col(spec.time)).otherwise(F.col(spec.time) - F.col("_first.time"))
    return rows.select(
        F.col("_first.id").alias("series_id"), spec.row_id, spec.key, F.col("_cycle").cast("int").alias("cycle"),
        *[time.alias(c) if c == spec.time else F.col(c) for c in values],
    )
