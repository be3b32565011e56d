"""Structured Streaming jobs over arriving reading files.

Both jobs keep their progress in a checkpoint folder, so a stopped stream
restarts where it stopped. Repeated readings are dropped by streaming
deduplication on the row id, whose state is partitioned by id across
executors, so copies arriving in different files or micro-batches count
once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.columns import fill_signal
from seriesflow.session import path_exists
from seriesflow.sources.readings import TRAIN_SCHEMA


def reading_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings arriving as Parquet files under `source`, explicit schema."""
    reader = spark.readStream.schema(TRAIN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Appends each reading of the stream exactly once to the Parquet table
    at `table` and returns the table. Processes what has arrived, then
    stops; a rerun with the same checkpoint continues from there."""
    rows = reading_stream(spark, source, max_files_per_trigger).dropDuplicates(["id"])
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return spark.read.schema(TRAIN_SCHEMA).parquet(table)


def _latest_version(spark: SparkSession, table: str) -> str | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [
        st.getPath().getName()
        for st in fs.listStatus(root)
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return os.path.join(table, max(done)) if done else None


def breath_stats_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Maintains per-breath statistics over the stream. Each micro-batch's
    updated breaths are upserted into a new version of the statistics table
    named by the batch id, so a replayed batch rewrites the same version.
    Returns the latest version."""
    rows = fill_signal(reading_stream(spark, source, max_files_per_trigger).dropDuplicates(["id"]))
    stats = rows.groupBy("breath_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("u_in").alias("u_in_max"),
        F.min("u_in").alias("u_in_min"),
        F.avg("u_in").alias("u_in_mean"),
        F.avg("u_out").alias("u_out_mean"),
        F.max("time_step").alias("time_end"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        target = os.path.join(table, f"batch={batch_id:012d}")
        previous = _latest_version(session, table)
        if previous == target:
            return
        merged = batch
        if previous is not None:
            kept = session.read.parquet(previous).join(batch.select("breath_id"), "breath_id", "left_anti")
            merged = kept.unionByName(batch)
        merged.write.mode("overwrite").parquet(target)

    query = (
        stats.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = _latest_version(spark, table)
    if latest is None:
        return spark.createDataFrame([], stats.schema)
    return spark.read.parquet(latest)
