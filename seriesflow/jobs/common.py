"""Loaders shared by the jobs: each job takes the folder holding the tables.

Readings are read with explicit schemas. Repeated rows (same id, identical
values) are not removed here: the series pass drops them inside its own
sort, and jobs without a series pass call `distinct_readings`, which costs
one shuffle on the row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesflow.functions.columns import dedupe_rows, fill_signal
from seriesflow.sources.readings import read_table

# SQL prelude shared by the reference SQL of the jobs: one copy of each
# training row, and the same rows with missing inflow read as 0.
READINGS_SQL_PRELUDE = """
WITH once AS (
    SELECT * FROM breath_train QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
), filled AS (
    SELECT id, breath_id, R, C, time_step,
           CASE WHEN u_in IS NULL OR isnan(u_in) THEN 0.0 ELSE u_in END AS u_in,
           u_out, pressure
    FROM once
)
"""

SERIES_ORDER_SQL = "PARTITION BY breath_id ORDER BY time_step, id"


def train_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training readings as delivered, missing inflow read as 0."""
    return fill_signal(read_table(spark, data_dir, "breath_train"))


def test_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring readings, missing inflow read as 0."""
    return fill_signal(read_table(spark, data_dir, "breath_test"))


def distinct_readings(spark: SparkSession, data_dir: str, fill: bool = False) -> DataFrame:
    """One copy of each training row."""
    df = dedupe_rows(read_table(spark, data_dir, "breath_train"))
    return fill_signal(df) if fill else df
