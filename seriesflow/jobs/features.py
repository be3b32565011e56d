"""Per-reading series features over the training readings.

Every job reads `breath_train`, reads missing inflow as 0, counts repeated
rows once and orders each breath by time, then row id. Each returns one row
per distinct reading: id, breath_id and its feature columns. The window work
runs in the series pass of `seriesflow.operators.series`, so a breath of any
length is processed in bounded chunks.

The `*_SQL` constants state the same results in plain SQL over a
`breath_train` view; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.columns import interactions as add_products
from seriesflow.functions.columns import mask_signal as masked
from seriesflow.jobs.common import READINGS_SQL_PRELUDE as P
from seriesflow.jobs.common import SERIES_ORDER_SQL as O
from seriesflow.jobs.common import distinct_readings, train_readings
from seriesflow.operators import windows as W
from seriesflow.operators.series import run_series
from seriesflow.spec import BREATH

OFFSETS = range(1, 11)
SIZES = (3, 5, 7, 9)


def _ordered(df: DataFrame, cols) -> DataFrame:
    return df.select("id", "breath_id", *cols)


def _cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("id", "breath_id")]


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of inflow and of time times inflow within each breath."""
    df = W.running_sum(train_readings(spark, data_dir))
    return _ordered(df, ["u_in_cumsum", "area_cumsum"])


RUNNING_SUM_SQL = P + f"""
SELECT id, breath_id,
       sum(u_in) OVER ({O} ROWS UNBOUNDED PRECEDING) AS u_in_cumsum,
       sum(time_step * u_in) OVER ({O} ROWS UNBOUNDED PRECEDING) AS area_cumsum
FROM filled
"""


def lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and phase 1 to 10 readings earlier in the breath, 0 before its start."""
    df = W.lags(train_readings(spark, data_dir))
    return _ordered(df, [f"{c}_lag_{k}" for c in ("u_in", "u_out") for k in OFFSETS])


LAGS_SQL = P + "SELECT id, breath_id, " + ", ".join(
    f"coalesce(lag({c}, {k}) OVER ({O}), 0) AS {c}_lag_{k}" for c in ("u_in", "u_out") for k in OFFSETS
) + " FROM filled"


def leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and phase 1 to 10 readings later in the breath, 0 past its end."""
    df = W.leads(train_readings(spark, data_dir))
    return _ordered(df, [f"{c}_lead_{k}" for c in ("u_in", "u_out") for k in OFFSETS])


LEADS_SQL = P + "SELECT id, breath_id, " + ", ".join(
    f"coalesce(lead({c}, {k}) OVER ({O}), 0) AS {c}_lead_{k}" for c in ("u_in", "u_out") for k in OFFSETS
) + " FROM filled"


def lag_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and phase minus their zero-filled values 1 to 10 readings earlier."""
    df = W.lag_differences(train_readings(spark, data_dir))
    return _ordered(df, [f"{c}_diff_{k}" for c in ("u_in", "u_out") for k in OFFSETS])


LAG_DIFFERENCES_SQL = P + "SELECT id, breath_id, " + ", ".join(
    f"{c} - coalesce(lag({c}, {k}) OVER ({O}), 0) AS {c}_diff_{k}" for c in ("u_in", "u_out") for k in OFFSETS
) + " FROM filled"


def step_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each reading within its breath, from 1."""
    return _ordered(W.step_number(train_readings(spark, data_dir)), ["step"])


STEP_NUMBER_SQL = P + f"SELECT id, breath_id, CAST(row_number() OVER ({O}) AS INTEGER) AS step FROM filled"


def running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean inflow of the breath so far."""
    return _ordered(W.running_mean(train_readings(spark, data_dir)), ["u_in_cummean"])


RUNNING_MEAN_SQL = P + f"""
SELECT id, breath_id,
       sum(u_in) OVER ({O} ROWS UNBOUNDED PRECEDING) / row_number() OVER ({O}) AS u_in_cummean
FROM filled
"""


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean, maximum, minimum and sample deviation over 3, 5, 7 and 9 readings."""
    df = W.rolling_stats(train_readings(spark, data_dir))
    return _ordered(df, [f"u_in_rolling_{s}_{n}" for n in SIZES for s in ("mean", "max", "min", "std")])


ROLLING_STATS_SQL = P + "SELECT id, breath_id, " + ", ".join(
    f"{f}(u_in) OVER ({O} ROWS {n - 1} PRECEDING) AS u_in_rolling_{s}_{n}"
    if s != "std"
    else f"coalesce(stddev_samp(u_in) OVER ({O} ROWS {n - 1} PRECEDING), 0) AS u_in_rolling_std_{n}"
    for n in SIZES
    for s, f in (("mean", "avg"), ("max", "max"), ("min", "min"), ("std", ""))
) + " FROM filled"


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trailing median of inflow over 3, 5, 7 and 9 readings."""
    df = W.rolling_median(train_readings(spark, data_dir))
    return _ordered(df, [f"u_in_rolling_median_{n}" for n in SIZES])


ROLLING_MEDIAN_SQL = P + "SELECT id, breath_id, " + ", ".join(
    f"median(u_in) OVER ({O} ROWS {n - 1} PRECEDING) AS u_in_rolling_median_{n}" for n in SIZES
) + " FROM filled"


def expanding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum, minimum and sample deviation of all inflow so far, 0 until m readings are seen."""
    df = W.expanding_stats(train_readings(spark, data_dir))
    return _ordered(df, [f"u_in_expanding_{s}_{m}" for m in SIZES for s in ("mean", "max", "min", "std")])


EXPANDING_STATS_SQL = P + "SELECT id, breath_id, " + ", ".join(
    f"CASE WHEN row_number() OVER ({O}) >= {m} THEN "
    + (f"{f}(u_in) OVER ({O} ROWS UNBOUNDED PRECEDING)" if s != "std" else f"coalesce(stddev_samp(u_in) OVER ({O} ROWS UNBOUNDED PRECEDING), 0)")
    + f" ELSE 0 END AS u_in_expanding_{s}_{m}"
    for m in SIZES
    for s, f in (("mean", "avg"), ("max", "max"), ("min", "min"), ("std", ""))
) + " FROM filled"


def expanding_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of all inflow so far, 0 until m readings are seen."""
    df = W.expanding_median(train_readings(spark, data_dir))
    return _ordered(df, [f"u_in_expanding_median_{m}" for m in SIZES])


EXPANDING_MEDIAN_SQL = P + "SELECT id, breath_id, " + ", ".join(
    f"CASE WHEN row_number() OVER ({O}) >= {m} THEN median(u_in) OVER ({O} ROWS UNBOUNDED PRECEDING) ELSE 0 END"
    f" AS u_in_expanding_median_{m}"
    for m in SIZES
) + " FROM filled"


def _ewm(spark, data_dir, stats):
    df = W.ewm_stats(train_readings(spark, data_dir), stats=stats)
    return _ordered(df, [f"u_in_ewm_{s}_{h}" for h in SIZES for s in stats])


def ewm_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted mean of inflow, half-lives 3, 5, 7 and 9 readings."""
    return _ewm(spark, data_dir, ("mean",))


def ewm_var_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected exponentially weighted variance and deviation of inflow."""
    return _ewm(spark, data_dir, ("var", "std"))


def ewm_cov_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted covariance and correlation of inflow with itself."""
    return _ewm(spark, data_dir, ("cov", "corr"))


def _ewm_sql(stats) -> str:
    """Weighted self-join: row j steps back carries weight d^j. Values are
    taken relative to the breath's first value, so a constant prefix has
    exactly zero variance."""
    parts = []
    for h in SIZES:
        d = 2.0 ** (-1.0 / h)
        w = f"pow({d!r}, a.step - b.step)"
        parts.append(
            f"sum({w}) AS w{h}, sum({w} * {w}) AS q{h}, sum({w} * b.u_in) AS s{h}, sum({w} * b.u_in * b.u_in) AS s2{h}"
        )
    exprs = []
    for h in SIZES:
        mean = f"(u0 + s{h} / w{h})"
        var = (
            f"CASE WHEN n = 1 THEN 0.0 ELSE greatest(s2{h} - s{h} * s{h} / w{h}, 0) / (w{h} - q{h} / w{h}) END"
        )
        values = {
            "mean": mean,
            "var": var,
            "std": f"sqrt({var})",
            "cov": var,
            "corr": f"CASE WHEN ({var}) > 0 THEN 1.0 ELSE 0.0 END",
        }
        exprs += [f"{values[s]} AS u_in_ewm_{s}_{h}" for s in stats]
    return P + f"""
, stepped AS (SELECT id, breath_id, u_in - first_value(u_in) OVER ({O}) AS u_in, first_value(u_in) OVER ({O}) AS u0,
                    row_number() OVER ({O}) AS step FROM filled)
, sums AS (
    SELECT a.id, a.breath_id, any_value(a.u0) AS u0, count(*) AS n, {", ".join(parts)}
    FROM stepped a JOIN stepped b ON a.breath_id = b.breath_id AND b.step <= a.step
    GROUP BY a.id, a.breath_id
)
SELECT id, breath_id, {", ".join(exprs)} FROM sums
"""


EWM_MEAN_SQL = _ewm_sql(("mean",))
EWM_VAR_STD_SQL = _ewm_sql(("var", "std"))
EWM_COV_CORR_SQL = _ewm_sql(("cov", "corr"))


def derivative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of change of inflow over time from the previous reading of the breath."""
    return _ordered(W.derivative(train_readings(spark, data_dir)), ["u_in_derivative"])


def derivative_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow rate of change with each breath's first reading compared with the
    previous breath's last reading (breaths in id order)."""
    return _ordered(W.derivative(train_readings(spark, data_dir), boundary="carry"), ["u_in_derivative"])


def _derivative_sql(order: str) -> str:
    return P + f"""
, prev AS (SELECT id, breath_id, u_in - lag(u_in) OVER ({order}) AS dx,
                  time_step - lag(time_step) OVER ({order}) AS dt FROM filled)
SELECT id, breath_id,
       CASE WHEN dx IS NULL THEN 0.0 WHEN dt = 0 AND dx = 0 THEN 0.0
            WHEN dt = 0 AND dx > 0 THEN 'Infinity'::DOUBLE WHEN dt = 0 THEN '-Infinity'::DOUBLE
            ELSE dx / dt END AS u_in_derivative
FROM prev
"""


GLOBAL_ORDER_SQL = "ORDER BY breath_id, time_step, id"
DERIVATIVE_SQL = _derivative_sql(O)
DERIVATIVE_CARRY_SQL = _derivative_sql(GLOBAL_ORDER_SQL)


def time_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the previous reading of the breath (time itself on the first)."""
    return _ordered(W.time_delta(train_readings(spark, data_dir)), ["time_diff"])


def time_delta_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the previous reading in breath order, across breath boundaries."""
    return _ordered(W.time_delta(train_readings(spark, data_dir), boundary="carry"), ["time_diff"])


TIME_DELTA_SQL = P + f"SELECT id, breath_id, time_step - coalesce(lag(time_step) OVER ({O}), 0) AS time_diff FROM filled"
TIME_DELTA_CARRY_SQL = P + (
    f"SELECT id, breath_id, time_step - coalesce(lag(time_step) OVER ({GLOBAL_ORDER_SQL}), 0) AS time_diff FROM filled"
)


def running_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-endpoint running integral of inflow over time within the breath."""
    return _ordered(W.running_integral(train_readings(spark, data_dir)), ["power_cumsum"])


def running_integral_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running integral within the breath, time differences carried across breaths."""
    return _ordered(W.running_integral(train_readings(spark, data_dir), boundary="carry"), ["power_cumsum"])


def _integral_sql(order: str) -> str:
    return P + f"""
, d AS (SELECT id, breath_id, time_step, u_in,
               time_step - coalesce(lag(time_step) OVER ({order}), 0) AS dt FROM filled)
SELECT id, breath_id, sum(dt * u_in) OVER ({O} ROWS UNBOUNDED PRECEDING) AS power_cumsum FROM d
"""


RUNNING_INTEGRAL_SQL = _integral_sql(O)
RUNNING_INTEGRAL_CARRY_SQL = _integral_sql(GLOBAL_ORDER_SQL)


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First inflow and last time of each breath, on every reading."""
    return _ordered(W.series_endpoints(train_readings(spark, data_dir)), ["u_in_first", "time_end"])


SERIES_ENDPOINTS_SQL = P + f"""
SELECT id, breath_id, first_value(u_in) OVER ({O}) AS u_in_first,
       max(time_step) OVER (PARTITION BY breath_id) AS time_end
FROM filled
"""


def rising_edge_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of the breath's last switch of phase from 0 to 1."""
    return _ordered(W.rising_edge_time(train_readings(spark, data_dir)), ["time_uout1"])


RISING_EDGE_TIME_SQL = P + f"""
, e AS (SELECT *, CASE WHEN u_out = 1 AND lag(u_out) OVER ({O}) = 0 THEN time_step END AS edge FROM filled)
SELECT id, breath_id, max(edge) OVER (PARTITION BY breath_id) AS time_uout1 FROM e
"""


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in inflow from the previous reading of the breath, 0 on the first."""
    return _ordered(W.first_difference(train_readings(spark, data_dir)), ["u_in_diff"])


FIRST_DIFFERENCE_SQL = P + f"SELECT id, breath_id, coalesce(u_in - lag(u_in) OVER ({O}), 0) AS u_in_diff FROM filled"


def oscillation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-breath count of direction changes of inflow, reversals counting double."""
    return _ordered(W.oscillation_score(train_readings(spark, data_dir)), ["diff_vib"])


OSCILLATION_SCORE_SQL = P + f"""
, s AS (SELECT *, sign(coalesce(u_in - lag(u_in) OVER ({O}), 0)) AS sg, row_number() OVER ({O}) AS step FROM filled)
, t AS (SELECT *, CASE WHEN step > 1 THEN abs(sg - lag(sg) OVER ({O})) END AS inc FROM s)
SELECT id, breath_id, CAST(coalesce(sum(inc) OVER (PARTITION BY breath_id), 0) AS DOUBLE) AS diff_vib FROM t
"""


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-breath maximum, minimum and mean inflow and mean phase, on every reading."""
    df = W.series_stats(train_readings(spark, data_dir))
    return _ordered(df, ["u_in_max", "u_in_min", "u_in_mean", "u_out_mean"])


SERIES_STATS_SQL = P + """
SELECT id, breath_id, max(u_in) OVER w AS u_in_max, min(u_in) OVER w AS u_in_min,
       avg(u_in) OVER w AS u_in_mean, avg(u_out) OVER w AS u_out_mean
FROM filled WINDOW w AS (PARTITION BY breath_id)
"""


def series_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-breath median of inflow and of phase, on every reading."""
    return _ordered(W.series_median(train_readings(spark, data_dir)), ["u_in_median", "u_out_median"])


SERIES_MEDIAN_SQL = P + """
SELECT id, breath_id, median(u_in) OVER w AS u_in_median, CAST(median(u_out) OVER w AS DOUBLE) AS u_out_median
FROM filled WINDOW w AS (PARTITION BY breath_id)
"""


def series_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-breath interquartile range of inflow and of phase, interpolated quartiles."""
    return _ordered(W.series_iqr(train_readings(spark, data_dir)), ["u_in_iqr", "u_out_iqr"])


SERIES_IQR_SQL = P + """
SELECT id, breath_id,
       quantile_cont(u_in, 0.75) OVER w - quantile_cont(u_in, 0.25) OVER w AS u_in_iqr,
       quantile_cont(u_out, 0.75) OVER w - quantile_cont(u_out, 0.25) OVER w AS u_out_iqr
FROM filled WINDOW w AS (PARTITION BY breath_id)
"""


def series_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each reading's inflow lies below its breath's max, mean, min and median."""
    df = W.series_deviation(train_readings(spark, data_dir))
    return _ordered(df, [f"u_in_diff{s}" for s in ("max", "mean", "min", "median")])


SERIES_DEVIATION_SQL = P + """
SELECT id, breath_id, max(u_in) OVER w - u_in AS u_in_diffmax, avg(u_in) OVER w - u_in AS u_in_diffmean,
       min(u_in) OVER w - u_in AS u_in_diffmin, median(u_in) OVER w - u_in AS u_in_diffmedian
FROM filled WINDOW w AS (PARTITION BY breath_id)
"""


def phase_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total inflow of each breath within each phase, on each reading of that phase."""
    return _ordered(W.phase_sum(train_readings(spark, data_dir)), ["u_in_phase_sum"])


PHASE_SUM_SQL = P + "SELECT id, breath_id, sum(u_in) OVER (PARTITION BY breath_id, u_out) AS u_in_phase_sum FROM filled"


def masked_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of inspiratory-masked inflow, masked readings as zeros."""
    return _ordered(W.masked_stats(train_readings(spark, data_dir)), ["u_in_half_mean", "u_in_half_std"])


MASKED_STATS_SQL = P + """
, h AS (SELECT *, (1 - u_out) * u_in AS half FROM filled)
SELECT id, breath_id, avg(half) OVER w AS u_in_half_mean, stddev_samp(half) OVER w AS u_in_half_std
FROM h WINDOW w AS (PARTITION BY breath_id)
"""


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of inflow, phase and time for each reading."""
    df = add_products(distinct_readings(spark, data_dir, fill=True))
    return df.select("id", "breath_id", "cross", "cross2", "area")


INTERACTIONS_SQL = P + """
SELECT id, breath_id, u_in * u_out AS cross, time_step * u_out AS cross2, time_step * u_in AS area FROM filled
"""


def mask_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow kept in the inspiratory phase and 0 in the expiratory phase."""
    return masked(distinct_readings(spark, data_dir, fill=True)).select("id", "breath_id", "u_in_half")


MASK_SIGNAL_SQL = P + "SELECT id, breath_id, (1 - u_out) * u_in AS u_in_half FROM filled"


def filter_edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings where a breath switches from inspiration (0) to expiration (1)."""

    def build(ctx, df):
        return df.withColumn("_edge", (F.col("u_out") == 1) & (ctx.lag("u_out", 1) == 0))

    df = train_readings(spark, data_dir)
    out = run_series(df.withColumn("_edge", F.lit(False)), BREATH, build, ["time_step", "_edge"])
    return out.where(F.col("_edge")).select("id", "breath_id", "time_step")


FILTER_EDGE_ROWS_SQL = P + f"""
SELECT id, breath_id, time_step FROM filled
QUALIFY u_out = 1 AND lag(u_out) OVER ({O}) = 0
"""


def reading_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous inflow, running inflow total, five-reading mean and distance
    below the breath maximum, in one series pass."""

    def build(ctx, df):
        df = W.add_lags(ctx, df, ["u_in"], [1])
        df = W.add_running_sum(ctx, df, "u_in", "time_step")
        df = W.add_rolling_stats(ctx, df, "u_in", [5])
        return W.add_series_deviation(ctx, df, "u_in", ["max"])

    outs = ["u_in_lag_1", "u_in_cumsum", "u_in_rolling_mean_5", "u_in_diffmax"]
    return _ordered(run_series(train_readings(spark, data_dir), BREATH, build, outs), outs)


READING_SUMMARY_FEATURES_SQL = P + f"""
SELECT id, breath_id, coalesce(lag(u_in) OVER ({O}), 0) AS u_in_lag_1,
       sum(u_in) OVER ({O} ROWS UNBOUNDED PRECEDING) AS u_in_cumsum,
       avg(u_in) OVER ({O} ROWS 4 PRECEDING) AS u_in_rolling_mean_5,
       max(u_in) OVER (PARTITION BY breath_id) - u_in AS u_in_diffmax
FROM filled
"""


def physics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time step, inflow derivative, running integral and per-phase inflow sum, within each breath."""

    def build(ctx, df):
        df = W.add_time_delta(ctx, df, "time_step")
        df = W.add_derivative(ctx, df, "u_in", "time_step")
        df = W.add_running_integral(ctx, df, "u_in", "time_step")
        return W.add_phase_sum(ctx, df, "u_in", "u_out")

    outs = ["time_diff", "u_in_derivative", "power_cumsum", "u_in_phase_sum"]
    return _ordered(run_series(train_readings(spark, data_dir), BREATH, build, outs), outs)


PHYSICS_FEATURES_SQL = P + f"""
, d AS (SELECT *, time_step - coalesce(lag(time_step) OVER ({O}), 0) AS time_diff,
               u_in - lag(u_in) OVER ({O}) AS dx, time_step - lag(time_step) OVER ({O}) AS dt FROM filled)
SELECT id, breath_id, time_diff,
       CASE WHEN dx IS NULL THEN 0.0 WHEN dt = 0 AND dx = 0 THEN 0.0
            WHEN dt = 0 AND dx > 0 THEN 'Infinity'::DOUBLE WHEN dt = 0 THEN '-Infinity'::DOUBLE
            ELSE dx / dt END AS u_in_derivative,
       sum(time_diff * u_in) OVER ({O} ROWS UNBOUNDED PRECEDING) AS power_cumsum,
       sum(u_in) OVER (PARTITION BY breath_id, u_out) AS u_in_phase_sum
FROM d
"""
