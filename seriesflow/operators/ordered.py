"""Work that needs a whole table in order, without putting it in one task.

Rows are dealt to tasks by ranges of the order. Each task adds up its own rows, and the totals
of earlier ranges, one row a task, are added afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators.quantiles import interpolate, usable
from seriesflow.session import work_dir

RANGES = 1024  # ranges of values that are counted to find quartiles
TIE = 1e-9  # difference of two distances that counts as none


def running_totals(rows: DataFrame, by: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """`rows` with `<column>_upto` for each of `sums`: its total over this row and all before it
    in the order of `by`. The columns hold whole numbers of 0 or more."""
    spark = rows.sparkSession

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = dict.fromkeys(sums, 0)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            totals = {c: pc.cumulative_sum(batch[c].cast(pa.int64()), start=so_far[c]) for c in sums}
            so_far = {c: t[-1].as_py() for c, t in totals.items()}
            yield pa.RecordBatch.from_arrays([*batch.columns, *totals.values()], [*batch.schema.names, *(f"{c}_upto" for c in sums)])

    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_range", F.spark_partition_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + "".join(f", `{c}_upto` long" for c in sums)
    path = f"{work_dir(spark, 'running_totals')}/rows"
    dealt.mapInArrow(add_up, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    # one row a range, however many rows there are
    ends = stored.groupBy("_range").agg(*[F.max(f"{c}_upto").alias(f"_end_{c}") for c in sums])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("_range", *[F.coalesce(F.sum(f"_end_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sums])
    out = stored.join(F.broadcast(offsets), "_range")
    return out.select(*rows.columns, *[(F.col(f"{c}_upto") + F.col(f"_before_{c}")).alias(f"{c}_upto") for c in sums])


def value_counts(rows: DataFrame, columns: Sequence[str], counts: dict[str, Column]) -> DataFrame:
    """One row per column name and distinct value (`column`, `value`; NaN as null), with each of
    `counts` summed. Copies of a value are added up before any shuffle."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), usable(c).alias("value")) for c in columns]))
    long = rows.select(*[v.alias(n) for n, v in counts.items()], pairs)
    return long.groupBy("column", "value").agg(*[F.sum(n).alias(n) for n in counts])


def _running_counts(counts: DataFrame, names: Sequence[str]) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Running counts within each column, and every column's totals."""
    totals = {r["column"]: r.asDict() for r in counts.groupBy("column").agg(*[F.sum(n).alias(n) for n in names]).collect()}
    run = running_totals(counts, ["column", "value"], names)
    for n in names:
        start, so_far = F.lit(0), 0
        for column in sorted(totals):
            start = F.when(F.col("column") == column, so_far).otherwise(start)
            so_far += totals[column][n]
        run = run.withColumn(f"{n}_upto", F.col(f"{n}_upto") - start)
    return run, totals


def distribution_distances(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each of `columns`, the rows of both tables with and without a value, and the largest
    gap between the shares of values up to any number: column, n_left, n_right, missing_left,
    missing_right, distance (null if a table has no value). NaN counts as missing."""
    one, none = F.lit(1), F.lit(0)
    both = value_counts(left, columns, {"l": one, "r": none}).unionByName(value_counts(right, columns, {"l": none, "r": one}))
    counts = both.groupBy("column", "value").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    path = f"{work_dir(left.sparkSession, 'value_counts')}/rows"
    counts.write.parquet(path)
    counts = left.sparkSession.read.schema(counts.schema).parquet(path)
    run, totals = _running_counts(counts.where("value IS NOT NULL"), ("l", "r"))
    sizes = [(c, totals.get(c, {}).get("l", 0), totals.get(c, {}).get("r", 0)) for c in columns]
    sizes = left.sparkSession.createDataFrame(sizes, "column string, n_left long, n_right long")
    share = lambda n, of: F.try_divide(F.col(f"{n}_upto").cast("double"), F.col(of))
    gaps = run.join(F.broadcast(sizes), "column").groupBy("column").agg(F.max(F.abs(share("l", "n_left") - share("r", "n_right"))).alias("distance"))
    missing = counts.where("value IS NULL").select("column", F.col("l").alias("missing_left"), F.col("r").alias("missing_right"))
    return sizes.join(missing, "column", "left").join(gaps, "column", "left").select(
        "column", "n_left", "n_right", *[F.coalesce(c, none).cast("long").alias(c) for c in ("missing_left", "missing_right")], "distance"
    )


def quartiles_outside_folds(rows: DataFrame, fold: str, columns: Sequence[str], k: int) -> dict[tuple[str, int | None], tuple[int, list[float | None]]]:
    """Exact interpolated quartiles of each column over all rows (fold None) and over the rows
    outside each of `k` folds: their number of values, then the 25th, 50th and 75th percentile.

    Values are first counted by fold in narrow ranges. Only ranges that hold a quartile are
    sorted: the rows outside a fold up to a value are all rows up to it less those of the fold."""
    spark = rows.sparkSession
    path = f"{work_dir(spark, 'fold_quartiles')}/rows"
    values = rows.where(F.col(fold).between(0, k - 1)).select(F.col(fold).cast("int").alias("_fold"), *[usable(c).alias(c) for c in columns])
    values.write.parquet(path)
    values = spark.read.schema(values.schema).parquet(path)
    cuts = values.approxQuantile(list(columns), [i / RANGES for i in range(1, RANGES)], 1 / RANGES)
    place = {c: _range_of(np.unique(at)) for c, at in zip(columns, cuts)}
    places = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.when(F.col(c).isNotNull(), place[c](c)).alias("range")) for c in columns]))
    inside = {c: np.zeros((RANGES, k), dtype=np.int64) for c in columns}
    for r in values.select("_fold", places).where("range IS NOT NULL").groupBy("column", "range", "_fold").agg(F.count("*").alias("n")).collect():
        inside[r["column"]][r["range"], r["_fold"]] = r["n"]

    outside = {(c, f): n.sum(axis=1) - (0 if f is None else n[:, f]) for c, n in inside.items() for f in (None, *range(k))}
    size = {key: int(n.sum()) for key, n in outside.items()}
    wanted = {key: sorted({r for p in (0.25, 0.5, 0.75) for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}) for key, n in size.items() if n}
    holds = {key: np.searchsorted(outside[key].cumsum(), ranks, side="right") for key, ranks in wanted.items()}
    sort = {c: sorted({int(i) for (column, _), at in holds.items() if column == c for i in at}) for c in columns}

    near = values.select("_fold", *[F.when(F.col(c).isNotNull() & place[c](c).isin(sort[c]), F.col(c)).alias(c) for c in columns])
    names = [f"f{i}" for i in range(k)]
    counts = value_counts(near, columns, {n: (F.col("_fold") == i).cast("long") for i, n in enumerate(names)}).where("value IS NOT NULL")
    run, _ = _running_counts(counts, names)
    every = sum((F.col(f"{n}_upto") for n in names), F.lit(0))
    upto = {None: every} | {i: every - F.col(f"{n}_upto") for i, n in enumerate(names)}
    picks = []
    for (c, f), ranks in wanted.items():
        left_out = outside[c, f].copy()
        left_out[sort[c]] = 0
        for r, i in zip(ranks, holds[c, f]):
            reached = (F.col("column") == c) & (upto[f] > r - int(left_out[:i].sum()))
            picks.append(F.min(F.when(reached, F.col("value"))).alias(f"{c}|{f}|{r}"))
    at = run.agg(*picks).first().asDict() if picks else {}
    found = {}
    for (c, f), n in size.items():
        spots = [p * (n - 1) for p in (0.25, 0.5, 0.75)]
        found[c, f] = n, [interpolate(p, at[f"{c}|{f}|{math.floor(p)}"], at[f"{c}|{f}|{math.ceil(p)}"]) if n else None for p in spots]
    return found


def _range_of(cuts: np.ndarray):
    """A function of a column: how many of the sorted `cuts` lie at or below each value."""

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(dtype=float), side="right"))

    return place


def snap_to_levels(rows: DataFrame, row_id: str, value: str, levels: DataFrame) -> DataFrame:
    """`row_id` and `value` moved to the nearest value of `levels`, a table with one column. The
    lower one wins if both are as near. Null and NaN stay null, as does every value if there are
    no levels.

    Each value learns from one ordered scan how many levels lie at or below it. That number leads
    to the levels on either side, so values are never compared with all levels."""
    level = usable(levels.columns[0])
    marks = levels.select(level.alias("_v")).where("_v IS NOT NULL").distinct().select("_v", F.lit(1).alias("_level"), F.lit(None).cast(rows.schema[row_id].dataType).alias(row_id))
    points = rows.select(usable(value).alias("_v"), F.lit(0).alias("_level"), row_id)
    order = running_totals(marks.unionByName(points.where("_v IS NOT NULL")).withColumn("_after", 1 - F.col("_level")), ["_v", "_after", row_id], ["_level"])
    steps = order.where("_level = 1").select(F.explode(F.array(
        F.struct(F.col("_level_upto").alias("_n"), F.col("_v").alias("_low"), F.lit(None).cast("double").alias("_high")),
        F.struct((F.col("_level_upto") - 1).alias("_n"), F.lit(None).cast("double").alias("_low"), F.col("_v").alias("_high")),
    )).alias("s")).groupBy("s._n").agg(F.max("s._low").alias("_low"), F.max("s._high").alias("_high"))
    placed = order.where("_level = 0").withColumnRenamed("_level_upto", "_n").join(steps, "_n", "left")
    down, up = F.col("_v") - F.col("_low"), F.col("_high") - F.col("_v")
    nearest = F.when(F.col("_high").isNull() | (down < up + TIE), F.col("_low")).otherwise(F.col("_high"))
    return placed.select(row_id, nearest.alias(value)).unionByName(points.where("_v IS NULL").select(row_id, F.lit(None).cast("double").alias(value)))
