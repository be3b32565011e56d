"""Model-input preparation: fills, substitutions, category keys, indicator
columns, robust scaling and range mapping."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions import encoding as E
from seriesflow.functions.columns import ensure_column, fill_missing as fill_values, replace_values as substitute
from seriesflow.jobs.common import READINGS_SQL_PRELUDE as P
from seriesflow.jobs.common import distinct_readings, test_readings
from seriesflow.session import path_exists, work_dir
from seriesflow.sources.readings import read_table

SCALED_COLUMNS = ("time_step", "u_in")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and pressure with NULL and NaN replaced by 0."""
    return fill_values(distinct_readings(spark, data_dir), 0.0, ["u_in", "pressure"]).select("id", "u_in", "pressure")


FILL_MISSING_SQL = P + """
SELECT id, CASE WHEN u_in IS NULL OR isnan(u_in) THEN 0.0 ELSE u_in END AS u_in,
       CASE WHEN pressure IS NULL OR isnan(pressure) THEN 0.0 ELSE pressure END AS pressure FROM once
"""


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow with every reading of exactly -1 replaced by 0."""
    return substitute(distinct_readings(spark, data_dir), "u_in", {-1.0: 0.0}).select("id", "u_in")


REPLACE_VALUES_SQL = P + "SELECT id, CASE WHEN u_in = -1 THEN 0.0 ELSE u_in END AS u_in FROM once"


def ensure_target_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring readings with a placeholder pressure of 0.0 (kept if present)."""
    return ensure_column(read_table(spark, data_dir, "breath_test"), "pressure", 0.0)


ENSURE_TARGET_COLUMN_SQL = "SELECT *, 0.0::DOUBLE AS pressure FROM breath_test"


def category_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """String category keys from the lung settings and their ratios."""
    return E.category_keys(distinct_readings(spark, data_dir)).select("id", *E.CATEGORY_KEYS)


CATEGORY_KEYS_SQL = P + """
SELECT id, CAST(R AS VARCHAR) AS r_key, CAST(C AS VARCHAR) AS c_key,
       CAST(1.0 / C AS VARCHAR) AS inv_c_key, CAST(R::DOUBLE / C AS VARCHAR) AS r_over_c_key,
       CAST(R AS VARCHAR) || '_' || CAST(C AS VARCHAR) AS r_c_key
FROM once
"""


def one_hot_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Setting-key indicators of scoring readings, levels fitted on training readings."""
    train_keys = E.category_keys(read_table(spark, data_dir, "breath_train"))
    levels = E.fit_levels(train_keys, E.CATEGORY_KEYS)
    test_keys = E.category_keys(read_table(spark, data_dir, "breath_test"))
    return E.indicator_rows(test_keys, levels)


ONE_HOT_SETTINGS_SQL = """
WITH k AS (
    SELECT id, 'r_key' AS category, CAST(R AS VARCHAR) AS value, 'train' AS side FROM breath_train
    UNION ALL SELECT id, 'c_key', CAST(C AS VARCHAR), 'train' FROM breath_train
    UNION ALL SELECT id, 'inv_c_key', CAST(1.0 / C AS VARCHAR), 'train' FROM breath_train
    UNION ALL SELECT id, 'r_over_c_key', CAST(R::DOUBLE / C AS VARCHAR), 'train' FROM breath_train
    UNION ALL SELECT id, 'r_c_key', CAST(R AS VARCHAR) || '_' || CAST(C AS VARCHAR), 'train' FROM breath_train
    UNION ALL SELECT id, 'r_key', CAST(R AS VARCHAR), 'test' FROM breath_test
    UNION ALL SELECT id, 'c_key', CAST(C AS VARCHAR), 'test' FROM breath_test
    UNION ALL SELECT id, 'inv_c_key', CAST(1.0 / C AS VARCHAR), 'test' FROM breath_test
    UNION ALL SELECT id, 'r_over_c_key', CAST(R::DOUBLE / C AS VARCHAR), 'test' FROM breath_test
    UNION ALL SELECT id, 'r_c_key', CAST(R AS VARCHAR) || '_' || CAST(C AS VARCHAR), 'test' FROM breath_test
), levels AS (SELECT DISTINCT category, value AS level FROM k WHERE side = 'train' AND value IS NOT NULL)
SELECT t.id, l.category, l.level, CAST(CASE WHEN t.value = l.level THEN 1 ELSE 0 END AS TINYINT) AS indicator
FROM k t JOIN levels l ON t.category = l.category WHERE t.side = 'test'
"""


def _scaler_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_readings(spark, data_dir, fill=True)


def fit_scaler(spark: SparkSession, data_dir: str, out_path: str, approximate: bool = False) -> str:
    """Fits robust-scaling statistics of time and inflow on distinct
    training readings and saves them as a table at `out_path`."""
    stats = E.robust_stats(_scaler_rows(spark, data_dir), SCALED_COLUMNS, approximate=approximate)
    stats.write.mode("overwrite").parquet(out_path)
    return out_path


def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and interquartile-range statistics, saved for reuse."""
    path = fit_scaler(spark, data_dir, os.path.join(work_dir(spark, "robust_scaler"), "stats"))
    return spark.read.parquet(path)


FIT_ROBUST_SCALER_SQL = P + """
, v AS (SELECT 'time_step' AS \"column\", time_step AS value FROM filled UNION ALL SELECT 'u_in', u_in FROM filled)
, q AS (SELECT \"column\", quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q25,
               quantile_cont(value, 0.75) AS q75 FROM v GROUP BY \"column\")
SELECT \"column\", median, q25, q75, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale FROM q
"""


def approx_robust_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (rank error under 0.0001 n) for very large inputs."""
    return E.robust_stats(_scaler_rows(spark, data_dir), SCALED_COLUMNS, approximate=True)


def scale_readings(spark: SparkSession, data_dir: str, stats_path: str | None = None) -> DataFrame:
    """Scoring readings scaled with training statistics. Saved statistics at
    `stats_path` are loaded when present; otherwise they are fitted and
    saved there."""
    if stats_path is None:
        stats_path = os.path.join(work_dir(spark, "robust_scaler"), "stats")
    if not path_exists(spark, stats_path):
        fit_scaler(spark, data_dir, stats_path)
    scaled = E.apply_robust(test_readings(spark, data_dir), spark.read.parquet(stats_path))
    return scaled.select("id", *[f"{c}_scaled" for c in SCALED_COLUMNS])


def apply_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring readings scaled with statistics fitted on training readings."""
    return scale_readings(spark, data_dir)


APPLY_ROBUST_SCALER_SQL = FIT_ROBUST_SCALER_SQL.replace(
    'SELECT "column", median, q25, q75, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale FROM q',
    """, s AS (SELECT "column", median, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale FROM q)
, t AS (SELECT id, time_step, CASE WHEN u_in IS NULL OR isnan(u_in) THEN 0.0 ELSE u_in END AS u_in FROM breath_test)
SELECT id, (time_step - a.median) / a.scale AS time_step_scaled, (u_in - b.median) / b.scale AS u_in_scaled
FROM t, s a, s b WHERE a."column" = 'time_step' AND b."column" = 'u_in'""",
)
