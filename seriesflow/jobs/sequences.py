"""Sequence records for sequence models and scoring with saved fold models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.columns import fill_signal
from seriesflow.operators.sequences import pack_parts
from seriesflow.operators.sequences import pack_sequences as pack
from seriesflow.operators.sequences import unpack_sequences as unpack
from seriesflow.sources.readings import read_table

SEQUENCE_FEATURES = ["R", "C", "time_step", "u_in", "u_out"]


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training breath as one record of time-ordered arrays."""
    df = fill_signal(read_table(spark, data_dir, "breath_train"), ["u_in", "pressure"])
    return pack(df, SEQUENCE_FEATURES, "pressure", "u_out")


def pack_sequence_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training breath as records of at most 80 readings, whatever its length."""
    df = fill_signal(read_table(spark, data_dir, "breath_train"), ["u_in", "pressure"])
    return pack_parts(df, SEQUENCE_FEATURES, "pressure", "u_out")


def packed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    df = fill_signal(read_table(spark, data_dir, "breath_test")).withColumn("pressure", F.lit(0.0))
    return pack(df, SEQUENCE_FEATURES, "pressure", "u_out")


def unpack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed scoring breaths turned back into one row per reading."""
    rows = unpack(packed_scoring(spark, data_dir), SEQUENCE_FEATURES)
    return rows.select("id", "breath_id", "step", "time_step", "u_in", F.col("u_out").cast("int"))


UNPACK_SEQUENCES_SQL = """
SELECT id, breath_id, CAST(row_number() OVER (PARTITION BY breath_id ORDER BY time_step, id) AS INTEGER) AS step,
       time_step, CASE WHEN u_in IS NULL OR isnan(u_in) THEN 0.0 ELSE u_in END AS u_in, u_out
FROM breath_test
"""
