"""Packing series into per-series arrays for sequence models, and back.

A packed row holds one series: row ids, a feature matrix, target and phase,
all in time order. Packing gathers a series into one record by definition,
so a series' record size grows with its length; everything else stays
distributed (one shuffle on the key, partial collection per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.series import run_series
from seriesflow.operators.windows import add_step
from seriesflow.session import work_dir
from seriesflow.spec import BREATH, SeriesSpec


class SeriesLengthError(ValueError):
    """Raised when series do not have the length a sequence model needs."""


def check_lengths(df: DataFrame, length: int, spec: SeriesSpec = BREATH, show: int = 20) -> None:
    """Fails when any series' distinct row count differs from `length`. The error
    gives their number, the first `show` of them and the table that lists all."""
    counts = df.select(spec.key, spec.row_id).distinct().groupBy(spec.key).agg(F.count(F.lit(1)).alias("n_rows"))
    path = f"{work_dir(df.sparkSession, 'series_lengths')}/offending"
    counts.where(F.col("n_rows") != length).write.parquet(path)
    bad = df.sparkSession.read.schema(counts.schema).parquet(path)
    total = bad.count()
    if total:
        first = ", ".join(f"{r[spec.key]} ({r['n_rows']} rows)" for r in bad.orderBy(spec.key).limit(show).collect())
        raise SeriesLengthError(f"{total} series with a length other than {length}, all listed in {path}: {first}")


def pack_sequences(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    flag: str,
    spec: SeriesSpec = BREATH,
    length: int | None = None,
) -> DataFrame:
    """One row per series: ids, features (one inner array of doubles per
    row), target, phase and n_steps. Repeated row ids count once. With
    `length`, series of any other length are an error."""
    if length is not None:
        check_lengths(df, length, spec)
    k, t, i = spec.key, spec.time, spec.row_id
    step = F.struct(
        F.col(t).alias("_t"),
        F.col(i).alias("_i"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("_x"),
        F.col(target).cast("double").alias("_y"),
        F.col(flag).cast("long").alias("_f"),
    )
    packed = df.groupBy(k).agg(F.array_sort(F.collect_set(step)).alias("_steps"))
    return packed.select(
        k,
        F.transform("_steps", lambda s: s["_i"]).alias("ids"),
        F.transform("_steps", lambda s: s["_x"]).alias("features"),
        F.transform("_steps", lambda s: s["_y"]).alias("target"),
        F.transform("_steps", lambda s: s["_f"]).alias("phase"),
        F.size("_steps").alias("n_steps"),
    )


def pack_parts(
    df: DataFrame, features: Sequence[str], target: str, flag: str, size: int = 80, spec: SeriesSpec = BREATH
) -> DataFrame:
    """As `pack_sequences`, with each series cut into parts of `size` rows, so
    no record grows with the series. The last part holds what is left. Rows are
    numbered by the series pass, which never holds a long series in one task."""
    k, i = spec.key, spec.row_id
    columns = list(dict.fromkeys([*features, target, flag]))
    rows = run_series(df, spec, lambda ctx, d: add_step(ctx, d, "_step"), [*columns, "_step"])
    step = F.struct(
        F.col("_step").alias("s"),
        F.col(i).alias("i"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
        F.col(target).cast("double").alias("y"),
        F.col(flag).cast("long").alias("f"),
    )
    part = F.floor((F.col("_step") - 1) / size).cast("int").alias("part")
    packed = rows.groupBy(k, part).agg(F.array_sort(F.collect_list(step)).alias("steps"))
    return packed.select(
        k,
        "part",
        F.col("steps.i").alias("ids"),
        F.col("steps.x").alias("features"),
        F.col("steps.y").alias("target"),
        F.col("steps.f").alias("phase"),
        F.size("steps").alias("n_steps"),
    )


def unpack_sequences(packed: DataFrame, features: Sequence[str], spec: SeriesSpec = BREATH) -> DataFrame:
    """One row per array position: row id, key, 1-based step and the named
    feature columns taken from the feature matrix."""
    k, i = spec.key, spec.row_id
    zipped = packed.select(k, F.posexplode(F.arrays_zip(F.col("ids").alias("id"), F.col("features").alias("x"))))
    return zipped.select(
        F.col("col.id").alias(i),
        k,
        (F.col("pos") + 1).cast("int").alias("step"),
        *[F.col("col.x")[j].alias(c) for j, c in enumerate(features)],
    )
