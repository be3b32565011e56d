"""Readers and writers for reading tables.

Tables are read with explicit schemas so that types never depend on the data
(Parquet scans keep predicate pushdown and column pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAIN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("breath_id", T.LongType()),
        T.StructField("R", T.IntegerType()),
        T.StructField("C", T.IntegerType()),
        T.StructField("time_step", T.DoubleType()),
        T.StructField("u_in", T.DoubleType()),
        T.StructField("u_out", T.IntegerType()),
        T.StructField("pressure", T.DoubleType()),
    ]
)
TEST_SCHEMA = T.StructType([f for f in TRAIN_SCHEMA.fields if f.name != "pressure"])
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)
TEMPLATE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("pressure", T.DoubleType())])

SCHEMAS = {
    "breath_train": TRAIN_SCHEMA,
    "breath_test": TEST_SCHEMA,
    "late_readings": TRAIN_SCHEMA,
    "fold_predictions": PREDICTION_SCHEMA,
    "submission_template": TEMPLATE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of `data_dir` (a folder of `<name>.parquet`), with its
    explicit schema when it is a known readings table."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def load_csv(spark: SparkSession, path: str, schema: T.StructType, quarantine: str) -> DataFrame:
    """The rows of the CSV files in `path`, each with a header line, in the types
    of `schema`. Lines that don't fit the schema are no rows; they go to a new table
    at `quarantine`, with their full text in `line` beside what could be parsed."""
    damaged = "_damaged"
    reader = spark.read.option("header", "true").option("columnNameOfCorruptRecord", damaged).option("columnPruning", "false")
    rows = reader.schema(T.StructType([*schema.fields, T.StructField(damaged, T.StringType())])).csv(path)
    rows.where(F.col(damaged).isNotNull()).withColumnRenamed(damaged, "line").write.parquet(quarantine)
    return rows.where(F.col(damaged).isNull()).select(*schema.names)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = False) -> str:
    """Writes `df` as CSV with a header and no index column, replacing `path`.

    With `order_by`, rows are globally sorted (a range-partitioned sort, so
    the parts read back in order). `single_file` gathers the sorted rows into
    one part for small outputs such as a submission."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", "true").csv(path)
    return path


def write_features(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Stores a feature table for reuse, replacing `path`."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
