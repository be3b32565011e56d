"""One window pass over series that stays bounded however long a series is.

Short series (at most `Layout.chunk_rows` rows) are windowed whole, in a single
exchange and sort on the series key. A long series (say one recording holding
a third of the table) would put all its rows in one task, so its rows are
instead numbered in parallel time slices and cut into chunks of
`chunk_rows` consecutive rows. Each chunk is its own window partition:

* *halo rows*, copies of the `halo_rows` rows on either side of a chunk
  border, give lags, leads and trailing frames their true neighbours;
* *carries*, prefix aggregates of all earlier chunks, are computed from small
  per-chunk summaries and added to running aggregates;
* *totals*, whole-series aggregates, come from the same summaries.

Operators are written once against a `SeriesContext` and run unchanged on
both paths. The context is called twice for long series: first to collect the
increments whose chunk summaries are needed, then to build the columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from seriesflow.operators.order_stats import prefix_medians
from seriesflow.operators.quantiles import exact_percentiles, usable
from seriesflow.session import checkpoint_root
from seriesflow.spec import Layout, SeriesSpec

STEP = "_step"  # 1-based position of a row within its series
CHUNK = "_chunk"  # chunk index within the series; 0 for short series
HALO = "_halo"  # row copied in from a neighbouring chunk or the previous series
ORD = "_ord"  # 0 for the carried last row of the previous series, else 1

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def find_long_series(df: DataFrame, spec: SeriesSpec, layout: Layout) -> DataFrame | None:
    """Series with more than `chunk_rows` rows (repeats counted), with their
    time range. Partial aggregation keeps this skew-safe. There can be at most
    rows / chunk_rows such series, so the result is broadcast when it holds
    no more than `max_long_series` rows and joined by shuffle otherwise."""
    t = F.col(spec.time)
    stats = (
        df.groupBy(spec.key)
        .agg(
            F.count(F.lit(1)).alias("_n_raw"),
            F.min(F.when(~F.isnan(t), t)).alias("_t_lo"),
            F.max(F.when(~F.isnan(t), t)).alias("_t_hi"),
        )
        .where(F.col("_n_raw") > layout.chunk_rows)
    )
    rows = stats.limit(layout.max_long_series + 1).collect()
    if not rows:
        return None
    if len(rows) > layout.max_long_series:
        return stats
    return F.broadcast(df.sparkSession.createDataFrame(rows, stats.schema))


def number_long_rows(df: DataFrame, spec: SeriesSpec, long_keys: DataFrame, layout: Layout) -> DataFrame:
    """Rows of long series, repeats dropped, with their exact 1-based STEP.

    Each long series is cut into equal-width time slices of about
    `slice_rows` rows; rows are numbered within slices in parallel and the
    slices are offset by an exclusive prefix sum of their sizes. Slicing is
    monotone in time, so ties in time stay in one slice and order is exact."""
    k, t, i = spec.key, spec.time, spec.row_id
    n_slices = F.greatest(F.ceil(F.col("_n_raw") / F.lit(layout.slice_rows)), F.lit(1)).cast("double")
    span = F.col("_t_hi") - F.col("_t_lo")
    rel = (F.col(t) - F.col("_t_lo")) / span * n_slices
    sl = (
        F.when(F.isnan(F.col(t)) | F.col("_t_lo").isNull(), n_slices - 1)
        .when(span > 0, F.floor(F.least(F.greatest(rel, F.lit(0.0)), n_slices - 1)))
        .otherwise(F.lit(0.0))
        .cast("long")
    )
    w = Window.partitionBy(k, "_slice").orderBy(t, i)
    rows = df.join(long_keys, k).withColumn("_slice", sl)
    rows = rows.withColumn("_dup", F.coalesce(F.lag(i).over(w) == F.col(i), F.lit(False)))
    rows = rows.where(~F.col("_dup")).drop("_dup")
    rows = rows.withColumn("_local", F.row_number().over(w))
    sizes = rows.groupBy(k, "_slice").agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(k).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(k, "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        rows.join(offsets, [k, "_slice"])
        .withColumn(STEP, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_slice", "_local", "_offset", "_n_raw", "_t_lo", "_t_hi")
    )


def exclusive_scan(
    table: DataFrame, key: str, pos: str, aggs: dict[str, tuple[str, str]], block: int
) -> DataFrame:
    """For each (key, pos) row, aggregates over rows of the same key with a
    smaller pos: aggs maps output name to (how, column), how in sum/max/min.
    Two levels (within blocks of `block` positions, then across block totals)
    keep every window partition small."""
    blk = F.floor(F.col(pos) / block).cast("long")
    t = table.withColumn("_blk", blk)
    local_w = Window.partitionBy(key, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    local = t.select(
        key, pos, "_blk", *[_AGGS[h](F.col(c)).over(local_w).alias(f"_l{n}") for n, (h, c) in aggs.items()]
    )
    totals = t.groupBy(key, "_blk").agg(*[_AGGS[h](F.col(c)).alias(f"_b{n}") for n, (h, c) in aggs.items()])
    blk_w = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        key, "_blk", *[_AGGS[h](F.col(f"_b{n}")).over(blk_w).alias(f"_c{n}") for n, (h, c) in aggs.items()]
    )
    joined = local.join(carried, [key, "_blk"], "left")
    out = []
    for n, (h, _) in aggs.items():
        a, b = F.col(f"_c{n}"), F.col(f"_l{n}")
        if h in ("sum", "count"):
            out.append(F.when(a.isNull() & b.isNull(), None).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(n))
        elif h == "max":
            out.append(F.greatest(a, b).alias(n))
        else:
            out.append(F.least(a, b).alias(n))
    return joined.select(key, pos, *out)


def merge_weighted(a: Column, b: Column) -> Column:
    """The total weight w, mean m and squared deviations s of two sets of values together."""
    total, apart = a["w"] + b["w"], b["m"] - a["m"]
    share = F.when(total > 0, b["w"] / total).otherwise(0.0)  # both weights may have faded to 0
    return F.struct(total.alias("w"), (a["m"] + apart * share).alias("m"), (a["s"] + b["s"] + apart * apart * a["w"] * share).alias("s"))


def _carried_moments(rows: DataFrame, key: str, weighted: dict[str, tuple[str, float]], chunk_rows: int) -> DataFrame:
    """`_carry_<name>` of every entry for each chunk: the weighted moments of all earlier chunks
    at their end."""
    chunk = Window.partitionBy(key, CHUNK)
    age = F.lit(chunk_rows - 1.0) - (F.col(STEP) - 1 - F.col(CHUNK) * chunk_rows)
    inputs = {c for c, _ in weighted.values()}
    values = {f"_x_{c}": F.col(c).cast("double") for c in inputs}
    # deviations are taken from a chunk's last value first, then from its mean
    rows = rows.select(key, CHUNK, *[v.alias(n) for n, v in values.items()], *[F.max_by(F.col(c).cast("double"), STEP).over(chunk).alias(f"_last_{c}") for c in inputs], age.alias("_age"))
    means, sums = {}, []
    for n, (c, d) in weighted.items():
        w, x, last = F.pow(F.lit(d), F.col("_age")), F.col(f"_x_{c}"), F.col(f"_last_{c}")
        means[f"_m_{n}"] = last + F.sum(w * (x - last)).over(chunk) / F.sum(w).over(chunk)
        off = x - F.col(f"_m_{n}")
        sums += [F.sum(w).alias(f"_w_{n}"), F.first(f"_m_{n}").alias(f"_m_{n}"), F.sum(w * off * off).alias(f"_s_{n}")]
    ends = rows.withColumns(means).groupBy(key, CHUNK).agg(*sums)
    reach = max(math.ceil(1000.0 / (chunk_rows * -math.log2(d))) for _, d in weighted.values())  # chunks until all weights are nothing
    later = ends.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(reach))))
    back = (F.col("_k") - 1).cast("double") * chunk_rows
    faded = {n: F.pow(F.lit(d), back) for n, (_, d) in weighted.items()}
    states = F.struct("_k", *[F.struct((F.col(f"_w_{n}") * f).alias("w"), F.col(f"_m_{n}").alias("m"), (F.col(f"_s_{n}") * f).alias("s")).alias(n) for n, f in faded.items()])
    found = later.groupBy(key, (F.col(CHUNK) + F.col("_k")).alias(CHUNK)).agg(F.array_sort(F.collect_list(states)).alias("_states"))
    merged = [F.aggregate(F.slice(f"_states.{n}", 2, reach), F.col("_states")[0][n], merge_weighted).alias(f"_carry_{n}") for n in weighted]
    return found.select(key, CHUNK, *merged)


@dataclass
class Feature:
    """How one family of columns is built: by named columns over windows, each step on those
    before it, and then row by row."""

    windows: list[dict[str, Column]]
    rows: list[dict[str, Column]] = field(default_factory=list)


def side_by_side(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Adds all `features`, with one window operator for each step they take.

    A window operator copies every row with all its columns. So features end in the same
    step, and the many that take a single one widen the rows only there."""
    depth = max(len(f.windows) for f in features)
    for left in range(depth, 0, -1):
        df = df.withColumns({n: c for f in features if len(f.windows) >= left for n, c in f.windows[-left].items()})
    for at in range(max(len(f.rows) for f in features)):
        df = df.withColumns({n: c for f in features if len(f.rows) > at for n, c in f.rows[at].items()})
    return df


class SeriesContext:
    """What an operator sees during the window pass.

    `w` orders rows within a window partition (a short series or one chunk of
    a long one); `lag`/`lead`/`roll` reach across chunk borders through halo
    rows. `prefix`, `total`, `decayed` and `percentile` give running and
    whole-series aggregates that are exact on both paths; they skip halo rows.

    Aggregates come as named columns for `withColumns`. Those added in one call share one
    window operator, so what doesn't build on one another belongs in one call.
    """

    def __init__(self, spec: SeriesSpec, layout: Layout, types: Mapping[str, DataType], collecting: bool, has_long: bool = True):
        self.spec = spec
        self.types = types  # of the columns that the series came with
        self.has_long = has_long  # the rows are those of long series
        self.layout = layout
        self.collecting = collecting
        self.prefixes: dict[str, tuple[str, str]] = {}
        self.totals: dict[str, tuple[str, str]] = {}
        self.decays: dict[str, tuple[str, float, bool]] = {}
        self.weighted: dict[str, tuple[str, float]] = {}
        self.percentiles: dict[str, tuple[str, float]] = {}
        self.moments: dict[str, str] = {}
        self.series_moments: dict[str, str] = {}
        self.running_medians: dict[str, str] = {}
        self.w = Window.partitionBy(spec.key, CHUNK).orderBy(ORD, spec.time, spec.row_id)
        self.cum = self.w.rowsBetween(Window.unboundedPreceding, 0)
        latest_first = Window.partitionBy(spec.key, CHUNK).orderBy(F.desc(ORD), F.desc(spec.time), F.desc(spec.row_id))
        self.rest = latest_first.rowsBetween(Window.unboundedPreceding, 0)
        # ordered like `w`, so that one operator serves both
        self.whole = self.w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    # positions -----------------------------------------------------------
    @property
    def step(self) -> Column:
        return F.col(STEP)

    @property
    def pos(self) -> Column:
        """0-based position within the chunk."""
        return F.col(STEP) - 1 - F.col(CHUNK) * self.layout.chunk_rows

    def constant(self, value, c: str) -> Column:
        """`value` in the type of column `c`."""
        return F.lit(value).cast(self.types[c]) if c in self.types else F.lit(value)

    def _reach(self, k: int) -> None:
        if k > self.layout.halo_rows:
            raise ValueError(f"reach {k} exceeds halo_rows={self.layout.halo_rows}")

    def lag(self, c: str | Column, k: int = 1, default=None) -> Column:
        self._reach(k)
        return F.lag(c, k, default).over(self.w)

    def lead(self, c: str | Column, k: int = 1, default=None) -> Column:
        self._reach(k)
        return F.lead(c, k, default).over(self.w)

    def roll(self, n: int) -> Window:
        """Frame of this row and up to n - 1 rows before it in the series."""
        self._reach(n - 1)
        return self.w.rowsBetween(-(n - 1), 0)

    # aggregates ------------------------------------------------------------
    @staticmethod
    def _own(c: str | Column) -> Column:
        return F.when(~F.col(HALO), F.col(c) if isinstance(c, str) else c)

    @staticmethod
    def _collected(name: str, inc: str | Column, parts: Sequence[str] = ("",)) -> dict[str, Column]:
        """In the first pass: the input under a reserved name, to be summarised, and
        placeholders for the results."""
        kept = {f"_in_{name}": F.col(inc) if isinstance(inc, str) else inc}
        return kept | {f"{name}{part}": F.lit(None).cast("double") for part in parts}

    def prefix(self, name: str, inc: str | Column, how: str = "sum") -> dict[str, Column]:
        """Running aggregate (sum, max, min or count) of `inc` over
        this and all earlier rows of the series."""
        if self.collecting:
            self.prefixes[name] = (how, f"_in_{name}")
            return self._collected(name, inc)
        local = _AGGS[how](self._own(inc)).over(self.cum)
        carry = F.col(f"_carry_{name}") if self.has_long else F.lit(None)
        if how in ("sum", "count"):
            return {name: F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))}
        return {name: F.greatest(carry, local) if how == "max" else F.least(carry, local)}

    def total(self, name: str, inc: str | Column, how: str = "sum") -> dict[str, Column]:
        """Aggregate of `inc` over all rows of the series."""
        if self.collecting:
            self.totals[name] = (how, f"_in_{name}")
            return self._collected(name, inc)
        return {name: F.col(f"_total_{name}") if self.has_long else _AGGS[how](self._own(inc)).over(self.whole)}

    def first_value(self, name: str, c: str) -> dict[str, Column]:
        """Value of column `c` on the series' first row, on every row. Usable
        inside increments: for long series it is looked up before both passes.
        `c` must be listed in `run_series(firsts=...)`."""
        if self.has_long:
            return {name: F.col(f"_first_{c}")}
        return {name: F.max(F.when((F.col(STEP) == 1) & ~F.col(HALO), F.col(c))).over(self.whole)}

    def percentile(self, name: str, c: str, p: float) -> dict[str, Column]:
        """Exact interpolated percentile of column `c` over the whole series
        (NaN counts as missing)."""
        if self.collecting:
            self.percentiles[name] = (f"_in_{name}", p)
            return self._collected(name, c)
        if self.has_long:
            return {name: F.col(f"_total_{name}")}
        return {name: F.percentile(usable(self._own(c)), float(p)).over(self.whole)}

    def decayed(self, name: str, inc: str | Column, d: float, back: bool = False) -> dict[str, Column]:
        """sum over j <= i of d**(i - j) * inc_j, within the series; with `back`
        the sum over j >= i of d**(j - i) * inc_j.

        Within a chunk the sum is rebased to the end where it starts, which
        keeps every power of d within double range; the chunks beyond that end
        enter through their own decayed sums."""
        span = (self.layout.chunk_rows - 1) * -math.log2(d)
        if span > 900:
            raise ValueError("decay too fast for chunk_rows; use a smaller chunk_rows")
        if self.collecting:
            self.decays[name] = (f"_in_{name}", d, back)
            return self._collected(name, inc)
        pos = self.pos.cast("double")
        if back:
            pos = F.lit(self.layout.chunk_rows - 1.0) - pos
        frame = self.rest if back else self.cum
        local = F.pow(F.lit(d), pos) * F.sum(self._own(inc) * F.pow(F.lit(1.0 / d), pos)).over(frame)
        carry = F.coalesce(F.col(f"_carry_{name}") if self.has_long else F.lit(None), F.lit(0.0))
        return {name: F.coalesce(local, F.lit(0.0)) + F.pow(F.lit(d), pos + 1) * carry}

    def decayed_moments(self, name: str, c: str, d: float) -> Feature:
        """Weighted mean `{name}_mean` and sum of squared deviations from it `{name}_s` of column
        `c` over this and earlier rows, the row j back with weight d**j.

        Both follow from the steps between neighbouring values and from sums that only grow, so
        neither a large value long ago nor a large mean costs any digits, and equal values give
        exactly 0. Earlier chunks are merged in as a whole."""
        if self.collecting:
            self.weighted[name] = (f"_in_{name}", d)
            return Feature([self._collected(name, c, ("_mean", "_s"))])
        if (self.layout.chunk_rows - 1) * -math.log2(d) > 900:
            raise ValueError("decay too fast for chunk_rows; use a smaller chunk_rows")
        pos = F.greatest(self.pos.cast("double"), F.lit(0.0))  # halo rows lie before 0
        weight = lambda rows: (1 - F.pow(F.lit(d), rows)) / (1 - d)
        grow, shrink = F.pow(F.lit(1.0 / d), pos), F.pow(F.lit(d), pos)
        value = F.col(c).cast("double")
        moved = F.when(~F.col(HALO) & (pos > 0), (value - F.lag(value).over(self.w)) * weight(pos) * grow)
        # how far a value lies from the mean of those before it
        off = F.when(pos > 0, F.coalesce(F.sum(f"{name}_moved").over(self.cum), F.lit(0.0)) * shrink / weight(pos)).otherwise(0.0)
        stays = 1 - 1 / weight(pos + 1)
        spread = F.sum(F.when(~F.col(HALO), F.col(f"{name}_off") * F.col(f"{name}_off") * stays * grow)).over(self.cum)
        here = {f"{name}_mean": value - F.col(f"{name}_off") * stays, f"{name}_s": F.coalesce(spread, F.lit(0.0)) * shrink}
        windows = [{f"{name}_moved": moved}, {f"{name}_off": off}, here]
        if not self.has_long:
            return Feature(windows)
        carried = F.col(f"_carry_{name}")
        before = F.struct((carried["w"] * F.pow(F.lit(d), pos + 1)).alias("w"), carried["m"].alias("m"), (carried["s"] * F.pow(F.lit(d), pos + 1)).alias("s"))
        here = F.struct(weight(pos + 1).alias("w"), F.col(f"{name}_mean").alias("m"), F.col(f"{name}_s").alias("s"))
        both = {f"{name}_both": F.when(carried.isNull(), here).otherwise(merge_weighted(here, before))}
        return Feature(windows, [both, {f"{name}_mean": F.col(f"{name}_both.m"), f"{name}_s": F.col(f"{name}_both.s")}])

    def running_moments(self, name: str, c: str) -> Feature:
        """Running count `{name}_n`, mean `{name}_mean` and sum of squared
        deviations `{name}_m2` of column `c` over this and earlier rows.
        Earlier chunks are merged with Chan's pairwise formula."""
        if self.collecting:
            self.moments[name] = f"_in_{name}"
            return Feature([self._collected(name, c, ("_n", "_mean", "_m2"))])
        own = self._own(c)
        n_b = F.count(own).over(self.cum).cast("double")
        here = {f"{name}_n": n_b, f"{name}_mean": F.avg(own).over(self.cum), f"{name}_m2": F.coalesce(F.var_pop(own).over(self.cum) * n_b, F.lit(0.0))}
        if not self.has_long:
            return Feature([here])
        n_b, mean_b, m2_b = (F.col(c) for c in here)
        n_a = F.coalesce(F.col(f"_carry_{name}_n"), F.lit(0.0))
        s_a = F.coalesce(F.col(f"_carry_{name}_s"), F.lit(0.0))
        q_a = F.coalesce(F.col(f"_carry_{name}_m2") + F.col(f"_carry_{name}_q"), F.lit(0.0))
        m2_a = F.when(n_a > 0, q_a - s_a * s_a / n_a).otherwise(0.0)
        n, delta = n_a + n_b, mean_b - F.when(n_a > 0, s_a / n_a)
        mean = F.when(n_a > 0, (s_a + n_b * mean_b) / n).otherwise(mean_b)
        m2 = F.when(n_a > 0, F.greatest(m2_a, F.lit(0.0)) + m2_b + delta * delta * n_a * n_b / n).otherwise(m2_b)
        return Feature([here], [dict(zip(here, (n, mean, m2)))])

    def series_variance(self, name: str, c: str | Column) -> dict[str, Column]:
        """Sample variance of `c` over the whole series (NULL for one row)."""
        if self.collecting:
            self.series_moments[name] = f"_in_{name}"
            return self._collected(name, c)
        return {name: F.col(f"_total_{name}") if self.has_long else F.var_samp(self._own(c)).over(self.whole)}

    def running_median(self, name: str, c: str) -> dict[str, Column]:
        """Exact median of column `c` over this and all earlier rows."""
        if self.collecting:
            self.running_medians[name] = f"_in_{name}"
            return self._collected(name, c)
        return {name: F.col(f"_total_{name}") if self.has_long else F.percentile(usable(self._own(c)), 0.5).over(self.cum)}


def types_of(df: DataFrame) -> dict[str, DataType]:
    return {f.name: f.dataType for f in df.schema}


def _previous_series_rows(df: DataFrame, spec: SeriesSpec, cols: Sequence[str]) -> DataFrame:
    """For each series, the last row of the series before it in key order,
    as a halo row placed ahead of its first row.

    Series are ordered within equal-width key buckets; the first series of
    a bucket takes the last row of the nearest earlier non-empty bucket from
    a small table of bucket ends, so no window spans the whole table."""
    k, t, i = spec.key, spec.time, spec.row_id
    fields = [t, i, *[c for c in cols if c not in (t, i)]]
    last = df.groupBy(k).agg(F.max_by(F.struct(*fields), F.struct(t, i)).alias("_last"))
    bounds = last.agg(F.min(k).alias("lo"), F.max(k).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] == 0:
        return None
    n_buckets = max(1, min(bounds["n"] // 4096, 65536))
    width = max(1, -(-(bounds["hi"] - bounds["lo"] + 1) // n_buckets))
    rel = (F.col(k).cast("double") - F.lit(float(bounds["lo"]))) / F.lit(float(width))
    bucketed = last.withColumn("_bkt", F.floor(rel).cast("long"))
    in_bucket = Window.partitionBy("_bkt").orderBy(k)
    with_prev = bucketed.withColumn("_prev", F.lag("_last").over(in_bucket))
    ends = bucketed.groupBy("_bkt").agg(F.max_by("_last", k).alias("_end"))
    ends = ends.withColumn("_prev_end", F.lag("_end").over(Window.orderBy("_bkt"))).select("_bkt", "_prev_end")
    prev = (
        with_prev.join(F.broadcast(ends), "_bkt")
        .select(k, F.coalesce("_prev", "_prev_end").alias("_p"))
        .where(F.col("_p").isNotNull())
    )
    return prev.select(k, *[F.col(f"_p.{c}").alias(c) for c in fields])


def run_series(
    df: DataFrame,
    spec: SeriesSpec,
    build: Callable[[SeriesContext, DataFrame], DataFrame],
    outputs: Sequence[str],
    layout: Layout | None = None,
    carry_previous: Sequence[str] | None = None,
    firsts: Sequence[str] = (),
) -> DataFrame:
    """Run `build` over every series of `df` and return one row per distinct
    row id with the key, the row id and `outputs`.

    `df` holds the spec columns and whatever value columns `build` reads;
    repeated rows (same row id, identical values) count once. With
    `carry_previous`, the last row of the previous series in key order is
    placed ahead of each series as a halo row (ORD 0) carrying those
    columns, so `lag` on a series' first row reaches across the boundary."""
    layout = layout or Layout.from_session(df.sparkSession)
    k, i = spec.key, spec.row_id
    long_keys = find_long_series(df, spec, layout)

    prev = None
    if carry_previous is not None:
        prev = _previous_series_rows(df, spec, carry_previous)
        if prev is not None:
            prev = prev.withColumns({HALO: F.lit(True), ORD: F.lit(0), CHUNK: F.lit(0).cast("long")})
            prev = prev.withColumn(STEP, F.lit(0).cast("long"))

    short, short_prev = df, prev
    if long_keys is not None:
        short = df.join(long_keys.select(k), k, "left_anti")
        short_prev = None if prev is None else prev.join(long_keys.select(k), k, "left_anti")
    short = short.withColumns({HALO: F.lit(False), ORD: F.lit(1), CHUNK: F.lit(0).cast("long")})
    if short_prev is not None:
        short = short.unionByName(short_prev, allowMissingColumns=True)
    types = types_of(df)
    ctx = SeriesContext(spec, layout, types, collecting=False, has_long=False)
    finished = lambda rows: rows.where(~F.col(HALO)).select(k, i, *outputs)
    out = finished(build(ctx, _numbered(ctx, short)))
    if long_keys is None:
        return out
    # apart from the short series, whose rows would otherwise carry the columns of the summaries
    long_prev = None if prev is None else prev.join(long_keys.select(k), k, "left_semi")
    rows = _long_part(df, spec, long_keys, build, layout, long_prev, firsts)
    return out.unionByName(finished(build(SeriesContext(spec, layout, types, collecting=False), rows)))


def _numbered(ctx: SeriesContext, rows: DataFrame) -> DataFrame:
    """Short series without repeated rows, their rows numbered."""
    i = ctx.spec.row_id
    dup = F.coalesce((F.lag(i).over(ctx.w) == F.col(i)) & ~F.col(HALO), F.lit(False))
    rows = rows.withColumn("_dup", dup).where(~F.col("_dup")).drop("_dup")
    return rows.withColumn(STEP, F.sum(F.when(F.col(HALO), 0).otherwise(1)).over(ctx.cum).cast("long"))


def _long_part(df, spec, long_keys, build, layout, long_prev=None, firsts=()) -> DataFrame:
    """Rows of long series with halos, carries and totals attached."""
    k = spec.key
    B = layout.chunk_rows
    numbered = number_long_rows(df, spec, long_keys, layout)
    numbered = numbered.withColumn(CHUNK, F.floor((F.col(STEP) - 1) / B).cast("long")).withColumns(
        {HALO: F.lit(False), ORD: F.lit(1)}
    )
    pos = F.col(STEP) - 1 - F.col(CHUNK) * B
    before = numbered.where(pos >= B - layout.halo_rows).withColumn(CHUNK, F.col(CHUNK) + 1)
    after = numbered.where((pos < layout.halo_rows) & (F.col(CHUNK) > 0)).withColumn(CHUNK, F.col(CHUNK) - 1)
    with_halo = numbered.unionByName(before.withColumn(HALO, F.lit(True))).unionByName(
        after.withColumn(HALO, F.lit(True))
    )
    if long_prev is not None:
        with_halo = with_halo.unionByName(long_prev, allowMissingColumns=True)
    if firsts:
        first_rows = numbered.where(F.col(STEP) == 1).select(k, *[F.col(c).alias(f"_first_{c}") for c in firsts])
        with_halo = with_halo.join(F.broadcast(first_rows), k, "left")

    # The chunked rows feed both passes and every summary below; a reliable
    # checkpoint stores them once instead of renumbering for each use.
    checkpoint_root(df.sparkSession)
    with_halo = with_halo.checkpoint(eager=True)

    # Pass 1: collect the increments this build needs summarised per chunk.
    ctx1 = SeriesContext(spec, layout, types_of(df), collecting=True)
    pass1 = build(ctx1, with_halo).where(~F.col(HALO))
    kept = [c for c in pass1.columns if c.startswith("_in_")]
    pass1 = pass1.select(k, spec.row_id, STEP, CHUNK, *kept).checkpoint(eager=True)

    keyed = [k, CHUNK]
    carry_tables: list[DataFrame] = []
    chunk_aggs = []
    for n, (h, c) in ctx1.prefixes.items():
        chunk_aggs.append(_AGGS[h](F.col(c)).alias(f"_cp_{n}"))
    for n, (h, c) in ctx1.totals.items():
        chunk_aggs.append(_AGGS[h](F.col(c)).alias(f"_ct_{n}"))
    for n, (c, d, back) in ctx1.decays.items():
        chunk_pos = (F.col(STEP) - 1 - F.col(CHUNK) * B).cast("double")
        age = chunk_pos if back else F.lit(float(B - 1)) - chunk_pos
        chunk_aggs.append(F.sum(F.col(c) * F.pow(F.lit(d), age)).alias(f"_ce_{n}"))

    for n, c in {**ctx1.moments, **ctx1.series_moments}.items():
        v = F.col(c).cast("double")
        chunk_aggs += [
            F.count(v).cast("double").alias(f"_cm_{n}_n"),
            F.sum(v).alias(f"_cm_{n}_s"),
            F.coalesce(F.var_pop(v) * F.count(v), F.lit(0.0)).alias(f"_cm_{n}_m2"),
            F.coalesce(F.sum(v) * F.sum(v) / F.count(v), F.lit(0.0)).alias(f"_cm_{n}_q"),
        ]

    result = with_halo
    # joined first, while rows are narrow
    for n, c in ctx1.running_medians.items():
        med = running_medians(pass1, spec, c, f"_total_{n}", layout)
        result = result.join(med, [k, spec.row_id], "left")
    if chunk_aggs:
        summary = pass1.groupBy(*keyed).agg(*chunk_aggs)
        scan_aggs = {f"_carry_{n}": ("sum" if h == "count" else h, f"_cp_{n}") for n, (h, c) in ctx1.prefixes.items()}
        for n in ctx1.moments:
            for part in ("n", "s", "m2", "q"):
                scan_aggs[f"_carry_{n}_{part}"] = ("sum", f"_cm_{n}_{part}")
        if scan_aggs:
            carry_tables.append(exclusive_scan(summary, k, CHUNK, scan_aggs, layout.scan_block))
        if ctx1.series_moments:
            parts_ = summary.groupBy(k).agg(
                *[
                    F.sum(F.col(f"_cm_{n}_{part}")).alias(f"_sm_{n}_{part}")
                    for n in ctx1.series_moments
                    for part in ("n", "s", "m2", "q")
                ]
            )
            variances = parts_.select(
                k,
                *[
                    F.when(
                        F.col(f"_sm_{n}_n") > 1,
                        F.greatest(
                            F.col(f"_sm_{n}_m2") + F.col(f"_sm_{n}_q")
                            - F.col(f"_sm_{n}_s") * F.col(f"_sm_{n}_s") / F.col(f"_sm_{n}_n"),
                            F.lit(0.0),
                        )
                        / (F.col(f"_sm_{n}_n") - 1),
                    ).alias(f"_total_{n}")
                    for n in ctx1.series_moments
                ],
            )
            result = result.join(F.broadcast(variances), k, "left")
        for n, (c, d, back) in ctx1.decays.items():
            reach = math.ceil(1200.0 / (B * -math.log2(d))) + 1
            spread = summary.select(
                k, CHUNK, F.col(f"_ce_{n}").alias("_e"), F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("_k")
            )
            reached = F.col(CHUNK) - F.col("_k") if back else F.col(CHUNK) + F.col("_k")
            carry = spread.groupBy(k, reached.alias(CHUNK)).agg(
                F.sum(F.col("_e") * F.pow(F.lit(d), (F.col("_k") - 1).cast("double") * B)).alias(f"_carry_{n}")
            )
            carry_tables.append(carry)
        if ctx1.totals:
            tot_aggs = []
            for n, (h, c) in ctx1.totals.items():
                merge = "sum" if h == "count" else h
                tot_aggs.append(_AGGS[merge](F.col(f"_ct_{n}")).alias(f"_total_{n}"))
            totals = summary.groupBy(k).agg(*tot_aggs)
            result = result.join(F.broadcast(totals), k, "left")
    if ctx1.weighted:
        carry_tables.append(_carried_moments(pass1, k, ctx1.weighted, B))
    for tbl in carry_tables:
        result = result.join(tbl, keyed, "left")
    for n, (c, p) in ctx1.percentiles.items():
        pct = exact_percentiles(pass1, [k], c, [p], [f"_total_{n}"], layout)
        result = result.join(F.broadcast(pct), k, "left")
    return result


def running_medians(rows: DataFrame, spec: SeriesSpec, c: str, name: str, layout: Layout) -> DataFrame:
    """Exact median of `c` over each prefix of a long series, keyed by row id.

    A long series of at most `layout.direct_quantile_rows` rows is scanned
    in step order by one task keeping two heaps (O(n log n), memory bounded
    by that size). Longer series are never gathered: their medians come
    from a distributed descent over value codes (see `order_stats`)."""
    k, i = spec.key, spec.row_id
    sizes = rows.groupBy(k).agg(F.count(F.lit(1)).alias("_n"))
    big_keys = sizes.where(F.col("_n") > layout.direct_quantile_rows).select(k)
    small = rows.join(big_keys, k, "left_anti")
    out = _scan_medians(small, spec, c, name)
    if big_keys.limit(1).count():
        big = rows.join(big_keys, k, "left_semi")
        out = out.unionByName(prefix_medians(big, k, STEP, c, i, name, block=layout.chunk_rows,
                                             scan_block=layout.scan_block))
    return out


def _scan_medians(rows: DataFrame, spec: SeriesSpec, c: str, name: str) -> DataFrame:
    """Running medians of series small enough for one task, by two heaps:
    a max-heap of the lower half and a min-heap of the upper half."""
    k, i = spec.key, spec.row_id
    schema = f"{k} long, {i} long, {name} double"

    def scan(pdf):
        import heapq

        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values(STEP)
        vals = pd.to_numeric(pdf[c], errors="coerce").to_numpy(dtype="float64")
        out = np.full(len(vals), np.nan)
        lower: list[float] = []
        upper: list[float] = []
        for j, v in enumerate(vals):
            if not np.isnan(v):
                if lower and v > -lower[0]:
                    heapq.heappush(upper, v)
                else:
                    heapq.heappush(lower, -v)
                if len(lower) > len(upper) + 1:
                    heapq.heappush(upper, -heapq.heappop(lower))
                elif len(upper) > len(lower):
                    heapq.heappush(lower, -heapq.heappop(upper))
            n = len(lower) + len(upper)
            if n:
                out[j] = -lower[0] if n % 2 else 0.5 * -lower[0] + 0.5 * upper[0]
        return pd.DataFrame({k: pdf[k].to_numpy(), i: pdf[i].to_numpy(), name: out})

    return rows.select(k, i, STEP, usable(c).alias(c)).groupBy(k).applyInPandas(scan, schema)
