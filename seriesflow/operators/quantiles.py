"""Exact percentiles of groups of any size.

Small groups use Spark's exact `percentile` aggregate, which holds a group's
distinct values in memory. Groups above `Layout.direct_quantile_rows` rows are
resolved by distributed selection instead: each round counts the group's
values in equal-width buckets of the value range still holding the wanted
rank, narrows the range to the bucket that holds it, and stops once that
bucket is small enough to rank exactly or holds a single value. Every round
is a partial-aggregated `groupBy`, so a huge group never meets one task whole.

Interpolation follows Spark's `percentile`: the p-quantile of n sorted values
sits at position p * (n - 1), between the two nearest ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.spec import Layout

_BUCKETS = 1024
_MAX_ROUNDS = 200
GROUPS_AT_ONCE = 1000  # large groups resolved together
SKETCH_SIZE = 1024  # quartiles from sketches are off by at most about 0.4 % of the rows


def usable(c) -> F.Column:
    """The column with NaN read as missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def interpolate(position: float, v_lo: float, v_hi: float) -> float:
    """Spark's interpolation between the values at the two nearest ranks."""
    lower, higher = math.floor(position), math.ceil(position)
    if higher == lower or v_lo == v_hi:
        return v_lo
    return (higher - position) * v_lo + (position - lower) * v_hi


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    layout: Layout | None = None,
) -> DataFrame:
    """One row per group (groups with at least one usable value) holding the
    exact interpolated percentile `probs[i]` of `value_col` in column `names[i]`.
    NULL and NaN values are left out."""
    layout = layout or Layout.from_session(df.sparkSession)
    g = list(group_cols)
    base = df.select(*g, usable(value_col).alias("_v")).where(F.col("_v").isNotNull())
    sizes = base.groupBy(*g).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    big = sizes.where(F.col("_n") > layout.direct_quantile_rows)

    def direct(frame: DataFrame) -> DataFrame:
        return frame.groupBy(*g).agg(
            *[F.percentile("_v", float(p)).alias(n) for p, n in zip(probs, names)]
        )

    out, keys = None, []
    rows = big.toLocalIterator()
    while batch := list(islice(rows, GROUPS_AT_ONCE)):
        keys += [tuple(row[c] for c in g) for row in batch]
        part = _select_large(df.sparkSession, base, g, batch, probs, names, layout)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return direct(base)
    # broadcast, as a shuffle would bring each large group to one task
    large = F.broadcast(df.sparkSession.createDataFrame(keys, base.select(*g).schema))
    return direct(base.join(large, g, "left_anti")).unionByName(out)


def _select_large(spark, base, g, big_rows, probs, names, layout) -> DataFrame:
    # targets[(group tuple, rank)] = [lo, hi, offset, resolved value or None, count]
    targets: dict[tuple, list] = {}
    positions: dict[tuple, list[float]] = {}
    for row in big_rows:
        key = tuple(row[c] for c in g)
        n = row["_n"]
        positions[key] = [float(p) * (n - 1) for p in probs]
        for pos in positions[key]:
            for rank in {math.floor(pos), math.ceil(pos)}:
                settled = row["_lo"] if row["_lo"] == row["_hi"] else None
                targets[(key, rank)] = [row["_lo"], row["_hi"], 0, settled, n]

    group_types = [base.schema[c].dataType for c in g]
    target_schema = T.StructType(
        [T.StructField(c, t) for c, t in zip(g, group_types)]
        + [
            T.StructField("_rank", T.LongType()),
            T.StructField("_tlo", T.DoubleType()),
            T.StructField("_thi", T.DoubleType()),
            T.StructField("_off", T.LongType()),
        ]
    )

    def active_frame(items):
        rows = [(*k, r, float(s[0]), float(s[1]), int(s[2])) for (k, r), s in items]
        return F.broadcast(spark.createDataFrame(rows, target_schema))

    for _ in range(_MAX_ROUNDS):
        open_items = [
            (kr, s) for kr, s in targets.items() if s[3] is None and s[4] > layout.direct_quantile_rows
        ]
        if not open_items:
            break
        cand = base.join(active_frame(open_items), g).where(
            (F.col("_v") >= F.col("_tlo")) & (F.col("_v") <= F.col("_thi"))
        )
        span = F.col("_thi") - F.col("_tlo")
        bucket = F.floor(
            F.least(
                F.greatest((F.col("_v") - F.col("_tlo")) / span * _BUCKETS, F.lit(0.0)),
                F.lit(float(_BUCKETS - 1)),
            )
        )
        counts = (
            cand.withColumn("_b", bucket)
            .groupBy(*g, "_rank", "_b")
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
            .collect()
        )
        per_target: dict[tuple, list] = {}
        for r in counts:
            per_target.setdefault((tuple(r[c] for c in g), r["_rank"]), []).append(r)
        for kr, state in open_items:
            want = kr[1] - state[2]
            seen = 0
            for r in sorted(per_target[kr], key=lambda r: r["_b"]):
                if seen + r["_c"] > want:
                    state[0], state[1], state[2], state[4] = r["_bmin"], r["_bmax"], state[2] + seen, r["_c"]
                    if r["_bmin"] == r["_bmax"]:
                        state[3] = r["_bmin"]
                    break
                seen += r["_c"]

    rest = [(kr, s) for kr, s in targets.items() if s[3] is None]
    if rest:
        cand = base.join(active_frame(rest), g).where(
            (F.col("_v") >= F.col("_tlo")) & (F.col("_v") <= F.col("_thi"))
        )
        w = Window.partitionBy(*g, "_rank").orderBy("_v")
        picked = (
            cand.withColumn("_i", F.row_number().over(w) - 1 + F.col("_off"))
            .where(F.col("_i") == F.col("_rank"))
            .select(*g, "_rank", "_v")
            .collect()
        )
        for r in picked:
            targets[(tuple(r[c] for c in g), r["_rank"])][3] = r["_v"]

    out_rows = []
    for key, pos_list in positions.items():
        vals = []
        for pos in pos_list:
            v_lo = targets[(key, math.floor(pos))][3]
            v_hi = targets[(key, math.ceil(pos))][3]
            vals.append(interpolate(pos, v_lo, v_hi))
        out_rows.append((*key, *vals))
    schema = T.StructType(
        [T.StructField(c, t) for c, t in zip(g, group_types)]
        + [T.StructField(n, T.DoubleType()) for n in names]
    )
    return spark.createDataFrame(out_rows, schema)


def fold_quartiles(rows: DataFrame, fold: str, values: dict[str, F.Column], k: int, size: int = SKETCH_SIZE) -> DataFrame:
    """Quartiles of each of `values` over the rows outside each of `k` folds: fold, column, n,
    median, q25, q75 and scale, the interquartile range or 1 where that is 0.

    Every fold's values are sketched once; the sketches of the other folds are then merged."""
    named = {name: usable(value) for name, value in values.items()}
    sketches = rows.groupBy(fold).agg(*[F.kll_sketch_agg_double(v, F.lit(size)).alias(n) for n, v in named.items()])
    long = sketches.select(fold, F.inline(F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).alias("sketch")) for n in named])))
    outside = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col(fold))
    merged = long.select("column", "sketch", F.explode(outside).alias("fold")).groupBy("fold", "column").agg(
        F.kll_merge_agg_double("sketch", F.lit(size)).alias("sketch")
    )
    n = F.kll_sketch_get_n_double("sketch")
    at = {name: F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))) for name, p in (("median", 0.5), ("q25", 0.25), ("q75", 0.75))}
    found = merged.select("fold", "column", n.alias("n"), *[q.alias(name) for name, q in at.items()])
    spread = F.col("q75") - F.col("q25")
    return found.withColumn("scale", F.when(spread == 0, 1.0).otherwise(spread))
