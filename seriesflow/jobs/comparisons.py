"""How training and scoring readings, folds and fold models differ from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.jobs.common import distinct_readings
from seriesflow.jobs.ensemble import FOLD_PRELUDE_SQL
from seriesflow.jobs.models import K_FOLDS, assign_folds
from seriesflow.operators.ensemble import array_median
from seriesflow.operators.ordered import distribution_distances, quartiles_outside_folds
from seriesflow.operators.quantiles import usable
from seriesflow.plans.joins import attach_small
from seriesflow.sources.readings import read_table

SHIFT_COLUMNS = ("R", "C", "time_step", "u_in", "u_out")
DRIFT_COLUMNS = ("time_step", "u_in")


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input, how far its distribution in the scoring readings lies from the training one."""
    found = distribution_distances(distinct_readings(spark, data_dir), read_table(spark, data_dir, "breath_test"), SHIFT_COLUMNS)
    return found.toDF("column", "n_train", "n_test", "missing_train", "missing_test", "distance")


TRAIN_TEST_SHIFT_SQL = """
WITH once AS (SELECT * FROM breath_train QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
long AS (
    SELECT 'train' AS side, UNNEST(['R', 'C', 'time_step', 'u_in', 'u_out']) AS "column",
           UNNEST([R::DOUBLE, C::DOUBLE, time_step, u_in, u_out::DOUBLE]) AS value FROM once
    UNION ALL
    SELECT 'test', UNNEST(['R', 'C', 'time_step', 'u_in', 'u_out']),
           UNNEST([R::DOUBLE, C::DOUBLE, time_step, u_in, u_out::DOUBLE]) FROM breath_test
),
v AS (SELECT side, "column", CASE WHEN NOT isnan(value) THEN value END AS value FROM long),
n AS (SELECT "column", count(value) FILTER (WHERE side = 'train') AS n_train, count(value) FILTER (WHERE side = 'test') AS n_test,
             count(*) FILTER (WHERE side = 'train' AND value IS NULL) AS missing_train,
             count(*) FILTER (WHERE side = 'test' AND value IS NULL) AS missing_test FROM v GROUP BY "column"),
run AS (SELECT "column", sum(count(*) FILTER (WHERE side = 'train')) OVER w AS a, sum(count(*) FILTER (WHERE side = 'test')) OVER w AS b
        FROM v WHERE value IS NOT NULL GROUP BY "column", value WINDOW w AS (PARTITION BY "column" ORDER BY value))
SELECT "column", n_train, n_test, missing_train, missing_test, max(abs(a / n_train - b / n_test)) AS distance
FROM n LEFT JOIN run USING ("column") GROUP BY ALL
"""


def fold_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and column, the scaling statistics of its training rows beside those of all rows."""
    rows = attach_small(distinct_readings(spark, data_dir, fill=True), assign_folds(spark, data_dir), "breath_id")
    found = quartiles_outside_folds(rows, "fold", DRIFT_COLUMNS, K_FOLDS)

    def statistics(column: str, fold: int | None) -> tuple[int, float | None, float | None]:
        n, (low, median, high) = found[column, fold]
        return n, median, (high - low or 1.0) if n else None

    out = []
    for column in DRIFT_COLUMNS:
        _, all_median, all_scale = statistics(column, None)
        for fold in range(K_FOLDS):
            n, median, scale = statistics(column, fold)
            moved = ((median - all_median) / all_scale, scale / all_scale) if n else (None, None)
            out.append((fold, column, n, all_median, all_scale, median, scale, *moved))
    doubles = ("all_median", "all_scale", "fold_median", "fold_scale", "median_shift", "scale_ratio")
    return spark.createDataFrame(out, "fold int, column string, n_rows long, " + ", ".join(f"{c} double" for c in doubles))


def fold_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold model, how far its predictions stray from the median of all folds on inspiratory
    scoring readings, and how many are missing."""
    readings = read_table(spark, data_dir, "breath_test").where("u_out = 0").select("id")
    predicted = read_table(spark, data_dir, "fold_predictions")
    pair = F.struct("fold", usable("prediction").alias("p"))
    # copies fall together before the shuffle, so a reading has one pair a fold
    by_id = predicted.groupBy("id").agg(F.filter(F.collect_set(pair), lambda x: x["p"].isNotNull()).alias("pairs"))
    blend = array_median(F.array_sort(F.transform("pairs", lambda x: x["p"])))
    gaps = by_id.join(readings, "id", "left_semi").select(blend.alias("blend"), F.inline("pairs")).withColumn("gap", F.col("p") - F.col("blend"))
    found = gaps.groupBy("fold").agg(F.count("gap").alias("n_usable"), F.avg("gap").alias("mean_gap"), F.avg(F.abs("gap")).alias("mean_abs_gap"))
    usable_rows = F.coalesce("n_usable", F.lit(0))
    return predicted.select("fold").distinct().join(found, "fold", "left").select(
        "fold", usable_rows.alias("n_usable"), (F.lit(readings.count()) - usable_rows).alias("n_missing"), "mean_gap", "mean_abs_gap"
    )


FOLD_AGREEMENT_SQL = FOLD_PRELUDE_SQL + """
, t AS (SELECT id FROM breath_test WHERE u_out = 0),
b AS (SELECT id, median(prediction) AS blend FROM p GROUP BY id),
g AS (SELECT p.fold, count(prediction) AS n_usable, avg(prediction - blend) AS mean_gap, avg(abs(prediction - blend)) AS mean_abs_gap
      FROM p JOIN t USING (id) JOIN b USING (id) GROUP BY p.fold)
SELECT f.fold, coalesce(n_usable, 0) AS n_usable, (SELECT count(*) FROM t) - coalesce(n_usable, 0) AS n_missing, mean_gap, mean_abs_gap
FROM (SELECT DISTINCT fold FROM p) f LEFT JOIN g USING (fold)
"""
