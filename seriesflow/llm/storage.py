"""Tables that a job writes once and reads several times.

They lie in new folders under the shared checkpoint root, so any executor can read them
and a lost executor costs no recomputation beyond the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from seriesflow.session import work_dir

# has Spark delete the shuffle files of a query once the query has ended
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_open: list[list[str]] = []  # folders made within each `settled` call that is under way


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written as Parquet under the shared work folder and read back. The shuffle
    files behind it go once it is written, so long jobs hold those of one step at a time."""
    spark = df.sparkSession
    folder = work_dir(spark, job)
    if _open:
        _open[-1].append(folder)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(f"{folder}/table")
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(f"{folder}/table")


def settled(build: Callable[[], DataFrame | list[DataFrame]], job: str) -> DataFrame | list[DataFrame]:
    """The stored result of `build`, one table or a list of them. The tables that `build`
    stored on the way, all of them in folders of their own, are removed once the result is written."""
    made: list[str] = []
    _open.append(made)
    try:
        result = build()
    finally:
        _open.pop()
    spark = (result[0] if isinstance(result, list) else result).sparkSession
    result = [stored(table, job) for table in result] if isinstance(result, list) else stored(result, job)
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(hadoop).delete(path, True)
    return result
