"""Per-row series features: shifts, running and trailing aggregates,
exponentially weighted statistics, signal shape and whole-series statistics.

Each `add_*` builder adds named columns inside a `SeriesContext` pass, so a
feature table can merge many of them into one window pass. Each operator
function of the same family name runs one builder over a DataFrame and
returns the key, the row id and its columns.

Orders are by time, then row id, within each series; repeated row ids count
once. Builders read the signal columns as they are: fill missing values
first (see `seriesflow.functions.columns.fill_signal`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.series import Feature, run_series, side_by_side
from seriesflow.spec import BREATH, Layout, SeriesSpec

DEFAULT_OFFSETS = tuple(range(1, 11))
DEFAULT_SIZES = (3, 5, 7, 9)


def feature(parts: Callable[..., Feature]):
    """An `add_*` builder from a function that says how its columns are built. That function
    stays at hand as `parts`, to build several features `side_by_side`."""

    @wraps(parts)
    def add(ctx, df, *args, **options):
        return side_by_side(df, [parts(ctx, *args, **options)])

    add.parts = parts
    return add


def together(features: Sequence[Feature]) -> Feature:
    """Several features of equally many steps as one."""
    merged = lambda steps: [{n: c for step in at for n, c in step.items()} for at in zip(*steps)]
    return Feature(merged([f.windows for f in features]), merged([f.rows for f in features]))


# shifts ---------------------------------------------------------------------
@feature
def add_lags(ctx, cols, offsets=DEFAULT_OFFSETS, fill=0, name="{c}_lag_{k}"):
    """Value k rows earlier in the series; `fill` before the start."""
    return Feature([{name.format(c=c, k=k): F.coalesce(ctx.lag(c, k), ctx.constant(fill, c)) for c in cols for k in offsets}])


@feature
def add_leads(ctx, cols, offsets=DEFAULT_OFFSETS, fill=0, name="{c}_lead_{k}"):
    """Value k rows later in the series; `fill` past the end."""
    return Feature([{name.format(c=c, k=k): F.coalesce(ctx.lead(c, k), ctx.constant(fill, c)) for c in cols for k in offsets}])


@feature
def add_lag_differences(ctx, cols, offsets=DEFAULT_OFFSETS, name="{c}_diff_{k}"):
    """Value minus its zero-filled value k rows earlier, so the first k rows
    keep the value itself."""
    return Feature([{name.format(c=c, k=k): F.col(c) - F.coalesce(ctx.lag(c, k), ctx.constant(0, c)) for c in cols for k in offsets}])


@feature
def add_first_difference(ctx, x, name=None):
    """Value minus the previous row's value; 0 on a series' first row."""
    return Feature([{name or f"{x}_diff": F.coalesce(F.col(x) - ctx.lag(x, 1), F.lit(0.0))}])


# positions and running aggregates -------------------------------------------
def add_step(ctx, df, name="step"):
    """Position within the series, from 1."""
    return df.withColumn(name, ctx.step.cast("int"))


@feature
def add_running_sum(ctx, x, t, names=None):
    """Running sums of x and of t * x."""
    n_x, n_area = names or (f"{x}_cumsum", "area_cumsum")
    return Feature([{**ctx.prefix(n_x, x, "sum"), **ctx.prefix(n_area, F.col(t) * F.col(x), "sum")}])


@feature
def add_running_mean(ctx, x, name=None):
    """Running sum divided by the step number."""
    return Feature([ctx.prefix("_rm_sum", x, "sum")], [{name or f"{x}_cummean": F.col("_rm_sum") / ctx.step}])


@feature
def add_rolling_stats(ctx, x, sizes=DEFAULT_SIZES, name="{c}_rolling_{stat}_{n}"):
    """Trailing mean, max, min and sample deviation over this row and up to
    n - 1 earlier rows; the deviation of a one-row frame is 0."""
    cols = {}
    for n in sizes:
        w = ctx.roll(n)
        cols[name.format(c=x, stat="mean", n=n)] = F.avg(x).over(w)
        cols[name.format(c=x, stat="max", n=n)] = F.max(x).over(w)
        cols[name.format(c=x, stat="min", n=n)] = F.min(x).over(w)
        cols[name.format(c=x, stat="std", n=n)] = F.coalesce(F.stddev_samp(x).over(w), F.lit(0.0))
    return Feature([cols])


@feature
def add_rolling_median(ctx, x, sizes=DEFAULT_SIZES, name="{c}_rolling_median_{n}"):
    """Exact trailing median over this row and up to n - 1 earlier rows."""
    return Feature([{name.format(c=x, n=n): F.percentile(x, 0.5).over(ctx.roll(n)) for n in sizes}])


@feature
def add_expanding_stats(ctx, x, min_periods=DEFAULT_SIZES, name="{c}_expanding_{stat}_{m}"):
    """Mean, max, min and sample deviation of all values so far; all four are
    0 until m values have been seen."""
    moments = ctx.running_moments("_ex", x)
    moments.windows[-1] |= ctx.prefix("_ex_max", x, "max") | ctx.prefix("_ex_min", x, "min")
    n = F.col("_ex_n")
    std = F.sqrt(F.when(n > 1, F.greatest(F.col("_ex_m2"), F.lit(0.0)) / (n - 1)))
    values = {"mean": F.col("_ex_mean"), "max": F.col("_ex_max"), "min": F.col("_ex_min"), "std": F.coalesce("_ex_std", F.lit(0.0))}
    cols = {name.format(c=x, stat=stat, m=m): F.when(n >= m, v).otherwise(0.0) for m in min_periods for stat, v in values.items()}
    return Feature(moments.windows, [*moments.rows, {"_ex_std": std}, cols])


@feature
def add_expanding_median(ctx, x, min_periods=DEFAULT_SIZES, name="{c}_expanding_median_{m}"):
    """Exact median of all values so far; 0 until m values have been seen."""
    cols = {name.format(c=x, m=m): F.when(ctx.step >= m, F.col("_ex_med")).otherwise(0.0) for m in min_periods}
    return Feature([ctx.running_median("_ex_med", x)], [cols])


# exponentially weighted statistics ------------------------------------------
@feature
def add_ewm(ctx, x, halflives=DEFAULT_SIZES, stats=("mean", "var", "std", "cov", "corr"), name="{c}_ewm_{stat}_{h}"):
    """Exponentially weighted mean, bias-corrected variance and deviation, and
    the covariance and correlation of x with itself, with half-life h rows.

    With d = 2**(-1/h), row j rows back has weight d**j; W and Q are the sums
    of the weights and of their squares. Equal values give a variance of
    exactly 0, and a glitch fades with its weight."""
    step = ctx.step.cast("double")
    features = []
    for h in halflives:
        d = 2.0 ** (-1.0 / h)
        moments = ctx.decayed_moments(f"_ewm_{h}", x, d)
        w = (1 - F.pow(F.lit(d), step)) / (1 - d)
        q = (1 - F.pow(F.lit(d * d), step)) / (1 - d * d)
        denom = w - q / w
        v = F.col(f"_ewm_{h}_var")
        values = {
            "mean": F.col(f"_ewm_{h}_mean"),
            "var": v,
            "std": F.sqrt(v),
            "cov": v,
            "corr": F.when(v * v > 0, v / F.sqrt(v * v)).otherwise(0.0),
        }
        var = {f"_ewm_{h}_var": F.when((step > 1) & (denom > 0), F.col(f"_ewm_{h}_s") / denom).otherwise(0.0)}
        features.append(Feature(moments.windows, [*moments.rows, var, {name.format(c=x, stat=s, h=h): values[s] for s in stats}]))
    return together(features)


# signal shape -----------------------------------------------------------------
@feature
def add_time_delta(ctx, t, name="time_diff"):
    """t minus the previous row's t; the previous is taken as 0 on the first row.
    With the previous series carried in, a series' first row reaches back
    into it."""
    return Feature([{name: F.col(t) - F.coalesce(ctx.lag(t, 1), F.lit(0.0))}])


@feature
def add_derivative(ctx, x, t, name=None):
    """Change in x over change in t from the previous row: 0 on the first row
    and for 0/0, +/-infinity for a non-zero change over zero time."""
    dx, dt = F.col("_dx"), F.col("_dt")
    value = (
        F.when(dx.isNull() | dt.isNull(), 0.0)
        .when(dt == 0, F.when(dx == 0, 0.0).when(dx > 0, float("inf")).otherwise(float("-inf")))
        .otherwise(dx / dt)
    )
    steps = {"_dx": F.col(x) - ctx.lag(x, 1), "_dt": F.col(t) - ctx.lag(t, 1)}
    return Feature([steps], [{name or f"{x}_derivative": value}])


@feature
def add_running_integral(ctx, x, t, name="power_cumsum"):
    """Running sum of time_diff * x: a right-endpoint integral of x over time."""
    area = (F.col(t) - F.coalesce(ctx.lag(t, 1), F.lit(0.0))) * F.col(x)
    return Feature([{"_ri_inc": area}, ctx.prefix(name, "_ri_inc", "sum")])


@feature
def add_series_first(ctx, x, name=None):
    """Value on the series' first row, on every row (declare x in `firsts`)."""
    return Feature([ctx.first_value(name or f"{x}_first", x)])


@feature
def add_series_endpoints(ctx, x, t, names=None):
    """First x and last (largest) t of the series, on every row."""
    n_first, n_end = names or (f"{x}_first", "time_end")
    return Feature([{**ctx.first_value(n_first, x), **ctx.total(n_end, t, "max")}])


@feature
def add_rising_edge_time(ctx, flag, t, name="time_uout1"):
    """t of the last row where flag goes from 0 to 1; NULL without one."""
    edge = (F.col(flag) == 1) & (ctx.lag(flag, 1) == 0)
    return Feature([{"_edge_t": F.when(edge, F.col(t))}, ctx.total(name, "_edge_t", "max")])


@feature
def add_oscillation_score(ctx, x, name="diff_vib"):
    """Sum over rows 2 onward of |s - previous s|, s the sign of the first
    difference: a reversal adds 2, a move into or out of a flat stretch 1."""
    sign = F.signum(F.coalesce(F.col(x) - ctx.lag(x, 1), F.lit(0.0)))
    turn = F.when(ctx.step > 1, F.abs(F.col("_osc_s") - ctx.lag("_osc_s", 1)))
    windows = [{"_osc_s": sign}, {"_osc_inc": turn}, ctx.total("_osc_sum", "_osc_inc", "sum")]
    return Feature(windows, [{name: F.coalesce(F.col("_osc_sum"), F.lit(0.0))}])


# whole-series statistics ------------------------------------------------------
@feature
def add_series_stats(ctx, cols, stats=("max", "min", "mean"), name="{c}_{stat}"):
    """Maximum, minimum and mean of each column over its series."""
    totals, means = {}, {}
    for c in cols:
        for stat in stats:
            n = name.format(c=c, stat=stat)
            if stat == "mean":
                totals |= ctx.total(f"_ss_sum_{c}", c, "sum") | ctx.total(f"_ss_cnt_{c}", c, "count")
                means[n] = F.col(f"_ss_sum_{c}") / F.col(f"_ss_cnt_{c}")
            else:
                totals |= ctx.total(n, c, stat)
    return Feature([totals], [means])


@feature
def add_series_median(ctx, cols, name="{c}_median"):
    """Exact median of each column over its series."""
    return Feature([{n: v for c in cols for n, v in ctx.percentile(name.format(c=c), c, 0.5).items()}])


@feature
def add_series_iqr(ctx, cols, name="{c}_iqr"):
    """75th minus 25th interpolated percentile of each column over its series."""
    ends = {}
    for c in cols:
        ends |= ctx.percentile(f"_q75_{c}", c, 0.75) | ctx.percentile(f"_q25_{c}", c, 0.25)
    return Feature([ends], [{name.format(c=c): F.col(f"_q75_{c}") - F.col(f"_q25_{c}") for c in cols}])


@feature
def add_series_deviation(ctx, x, stats=("max", "mean", "min", "median"), name="{c}_diff{stat}"):
    """Series statistic minus the row's value (statistic first)."""
    found = add_series_stats.parts(ctx, [x], [s for s in stats if s != "median"], name="_dev_{stat}")
    if "median" in stats:
        found.windows[-1] |= ctx.percentile("_dev_median", x, 0.5)
    return Feature(found.windows, [*found.rows, {name.format(c=x, stat=s): F.col(f"_dev_{s}") - F.col(x) for s in stats}])


@feature
def add_phase_sum(ctx, x, flag, name=None):
    """Sum of x over all rows of the series sharing the row's flag value."""
    totals, values = {}, {}
    for v in (0, 1):
        phase = F.when(F.col(flag) == v, F.col(x))
        totals |= ctx.total(f"_phs_{v}", phase, "sum") | ctx.total(f"_phc_{v}", phase, "count")
        values[v] = F.when(F.col(f"_phc_{v}") > 0, F.col(f"_phs_{v}"))
    other = F.when(F.col(flag).isNotNull(), F.col(x))
    value = F.when(F.col(flag) == 0, values[0]).when(F.col(flag) == 1, values[1]).otherwise(other)
    return Feature([totals], [{name or f"{x}_phase_sum": value}])


@feature
def add_masked_stats(ctx, x, flag, names=None):
    """Mean and sample deviation over the series of (1 - flag) * x, masked
    rows counting as zeros; the deviation is NULL for a one-row series."""
    n_half, n_mean, n_std = names or (f"{x}_half", f"{x}_half_mean", f"{x}_half_std")
    half = (1 - F.col(flag)) * F.col(x)
    totals = ctx.total("_ms_sum", half, "sum") | ctx.total("_ms_cnt", half, "count") | ctx.series_variance("_ms_var", half)
    return Feature([totals], [{n_half: half, n_mean: F.col("_ms_sum") / F.col("_ms_cnt"), n_std: F.sqrt("_ms_var")}])


@feature
def add_count(ctx, name="n_rows"):
    """Number of distinct rows in the series."""
    return Feature([ctx.total(name, F.lit(1), "sum")])


def add_interactions(df, x, flag, t, names=("cross", "cross2", "area")):
    """x * flag, t * flag and t * x."""
    a, b, c = names
    return df.withColumns(
        {a: F.col(x) * F.col(flag), b: F.col(t) * F.col(flag), c: F.col(t) * F.col(x)}
    )


# operator functions -------------------------------------------------------------
def _run(df, spec, layout, build, outputs, carry_previous=None, firsts=()):
    return run_series(df, spec, build, outputs, layout, carry_previous, firsts)


def running_sum(df, spec: SeriesSpec = BREATH, x="u_in", layout: Layout | None = None):
    outs = [f"{x}_cumsum", "area_cumsum"]
    return _run(df, spec, layout, lambda c, d: add_running_sum(c, d, x, spec.time), outs)


def lags(df, spec: SeriesSpec = BREATH, cols=("u_in", "u_out"), offsets=DEFAULT_OFFSETS, fill=0, layout=None):
    outs = [f"{c}_lag_{k}" for c in cols for k in offsets]
    return _run(df, spec, layout, lambda c, d: add_lags(c, d, cols, offsets, fill), outs)


def leads(df, spec: SeriesSpec = BREATH, cols=("u_in", "u_out"), offsets=DEFAULT_OFFSETS, fill=0, layout=None):
    outs = [f"{c}_lead_{k}" for c in cols for k in offsets]
    return _run(df, spec, layout, lambda c, d: add_leads(c, d, cols, offsets, fill), outs)


def lag_differences(df, spec: SeriesSpec = BREATH, cols=("u_in", "u_out"), offsets=DEFAULT_OFFSETS, layout=None):
    outs = [f"{c}_diff_{k}" for c in cols for k in offsets]
    return _run(df, spec, layout, lambda c, d: add_lag_differences(c, d, cols, offsets), outs)


def step_number(df, spec: SeriesSpec = BREATH, layout=None):
    return _run(df, spec, layout, lambda c, d: add_step(c, d), ["step"])


def running_mean(df, spec: SeriesSpec = BREATH, x="u_in", layout=None):
    return _run(df, spec, layout, lambda c, d: add_running_mean(c, d, x), [f"{x}_cummean"])


def rolling_stats(df, spec: SeriesSpec = BREATH, x="u_in", sizes=DEFAULT_SIZES, layout=None):
    outs = [f"{x}_rolling_{s}_{n}" for n in sizes for s in ("mean", "max", "min", "std")]
    return _run(df, spec, layout, lambda c, d: add_rolling_stats(c, d, x, sizes), outs)


def rolling_median(df, spec: SeriesSpec = BREATH, x="u_in", sizes=DEFAULT_SIZES, layout=None):
    outs = [f"{x}_rolling_median_{n}" for n in sizes]
    return _run(df, spec, layout, lambda c, d: add_rolling_median(c, d, x, sizes), outs)


def expanding_stats(df, spec: SeriesSpec = BREATH, x="u_in", min_periods=DEFAULT_SIZES, layout=None):
    outs = [f"{x}_expanding_{s}_{m}" for m in min_periods for s in ("mean", "max", "min", "std")]
    return _run(df, spec, layout, lambda c, d: add_expanding_stats(c, d, x, min_periods), outs)


def expanding_median(df, spec: SeriesSpec = BREATH, x="u_in", min_periods=DEFAULT_SIZES, layout=None):
    outs = [f"{x}_expanding_median_{m}" for m in min_periods]
    return _run(df, spec, layout, lambda c, d: add_expanding_median(c, d, x, min_periods), outs)


def ewm_stats(df, spec: SeriesSpec = BREATH, x="u_in", halflives=DEFAULT_SIZES, stats=("mean",), layout=None):
    outs = [f"{x}_ewm_{s}_{h}" for h in halflives for s in stats]
    return _run(df, spec, layout, lambda c, d: add_ewm(c, d, x, halflives, stats), outs, firsts=[x])


def derivative(df, spec: SeriesSpec = BREATH, x="u_in", boundary="reset", layout=None):
    carry = [spec.time, x] if boundary == "carry" else None
    return _run(df, spec, layout, lambda c, d: add_derivative(c, d, x, spec.time), [f"{x}_derivative"], carry)


def time_delta(df, spec: SeriesSpec = BREATH, boundary="reset", layout=None):
    carry = [spec.time] if boundary == "carry" else None
    return _run(df, spec, layout, lambda c, d: add_time_delta(c, d, spec.time), ["time_diff"], carry)


def running_integral(df, spec: SeriesSpec = BREATH, x="u_in", boundary="reset", layout=None):
    carry = [spec.time, x] if boundary == "carry" else None
    return _run(df, spec, layout, lambda c, d: add_running_integral(c, d, x, spec.time), ["power_cumsum"], carry)


def series_endpoints(df, spec: SeriesSpec = BREATH, x="u_in", layout=None):
    return _run(
        df, spec, layout, lambda c, d: add_series_endpoints(c, d, x, spec.time), [f"{x}_first", "time_end"], firsts=[x]
    )


def rising_edge_time(df, spec: SeriesSpec = BREATH, flag="u_out", layout=None):
    return _run(df, spec, layout, lambda c, d: add_rising_edge_time(c, d, flag, spec.time), ["time_uout1"])


def first_difference(df, spec: SeriesSpec = BREATH, x="u_in", layout=None):
    return _run(df, spec, layout, lambda c, d: add_first_difference(c, d, x), [f"{x}_diff"])


def oscillation_score(df, spec: SeriesSpec = BREATH, x="u_in", layout=None):
    return _run(df, spec, layout, lambda c, d: add_oscillation_score(c, d, x), ["diff_vib"])


def series_stats(df, spec: SeriesSpec = BREATH, cols=("u_in",), flag="u_out", layout=None):
    outs = [f"{c}_{s}" for c in cols for s in ("max", "min", "mean")] + [f"{flag}_mean"]

    def build(c, d):
        d = add_series_stats(c, d, cols)
        return add_series_stats(c, d, [flag], ["mean"])

    return _run(df, spec, layout, build, outs)


def series_median(df, spec: SeriesSpec = BREATH, cols=("u_in", "u_out"), layout=None):
    return _run(df, spec, layout, lambda c, d: add_series_median(c, d, cols), [f"{c}_median" for c in cols])


def series_iqr(df, spec: SeriesSpec = BREATH, cols=("u_in", "u_out"), layout=None):
    return _run(df, spec, layout, lambda c, d: add_series_iqr(c, d, cols), [f"{c}_iqr" for c in cols])


def series_deviation(df, spec: SeriesSpec = BREATH, x="u_in", layout=None):
    outs = [f"{x}_diff{s}" for s in ("max", "mean", "min", "median")]
    return _run(df, spec, layout, lambda c, d: add_series_deviation(c, d, x), outs)


def phase_sum(df, spec: SeriesSpec = BREATH, x="u_in", flag="u_out", layout=None):
    return _run(df, spec, layout, lambda c, d: add_phase_sum(c, d, x, flag), [f"{x}_phase_sum"])


def masked_stats(df, spec: SeriesSpec = BREATH, x="u_in", flag="u_out", layout=None):
    return _run(df, spec, layout, lambda c, d: add_masked_stats(c, d, x, flag), [f"{x}_half_mean", f"{x}_half_std"])
