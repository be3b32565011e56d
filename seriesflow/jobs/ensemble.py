"""Blended predictions and submission files from per-fold predictions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.columns import conform_to_template
from seriesflow.operators.ensemble import ensemble, rescale
from seriesflow.operators.ordered import snap_to_levels
from seriesflow.operators.quantiles import usable
from seriesflow.session import work_dir
from seriesflow.sources.readings import read_table, write_csv

FOLD_PRELUDE_SQL = """
WITH p AS (
    SELECT id, fold, CASE WHEN CAST(prediction AS VARCHAR) ILIKE '%nan' THEN NULL ELSE prediction END AS prediction
    FROM fold_predictions QUALIFY row_number() OVER (PARTITION BY id, fold ORDER BY id) = 1
)
"""


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-id mean of fold predictions, NaN ignored."""
    return ensemble(read_table(spark, data_dir, "fold_predictions"), "mean")


ENSEMBLE_MEAN_SQL = FOLD_PRELUDE_SQL + "SELECT id, count(prediction) AS n_folds, avg(prediction) AS prediction_mean FROM p GROUP BY id"


def ensemble_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-id median of fold predictions, NaN ignored."""
    return ensemble(read_table(spark, data_dir, "fold_predictions"), "median")


ENSEMBLE_MEDIAN_SQL = FOLD_PRELUDE_SQL + "SELECT id, count(prediction) AS n_folds, median(prediction) AS prediction_median FROM p GROUP BY id"

EXCLUDED_FOLDS = (2, 7)


def ensemble_mean_excluding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean blend of fold predictions leaving out folds 2 and 7."""
    return ensemble(read_table(spark, data_dir, "fold_predictions"), "mean", exclude_folds=EXCLUDED_FOLDS)


ENSEMBLE_MEAN_EXCLUDING_FOLDS_SQL = FOLD_PRELUDE_SQL + """
SELECT id, count(prediction) AS n_folds, avg(prediction) AS prediction_mean FROM p
WHERE fold NOT IN (2, 7) GROUP BY id
"""


def blend_submission(predictions: DataFrame, template: DataFrame, how: str = "mean") -> DataFrame:
    """Blended prediction for every template id, in the template's columns."""
    blended = ensemble(predictions, how).select("id", F.col(f"prediction_{how}").alias("pressure"))
    return conform_to_template(template.select("id").join(blended, "id", "left"), template)


def _submission(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    out = blend_submission(
        read_table(spark, data_dir, "fold_predictions"), read_table(spark, data_dir, "submission_template"), how
    )
    path = os.path.join(work_dir(spark, f"submission_{how}"), "submission.csv")
    write_csv(out, path, order_by=["id"])
    return spark.read.option("header", "true").schema(out.schema).csv(path)


def blend_submission_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-blended submission CSV (header, id order); returns the file read back."""
    return _submission(spark, data_dir, "mean")


def blend_submission_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-blended submission CSV (header, id order); returns the file read back."""
    return _submission(spark, data_dir, "median")


BLEND_SUBMISSION_MEAN_SQL = FOLD_PRELUDE_SQL + """
SELECT t.id, b.pressure FROM submission_template t
LEFT JOIN (SELECT id, avg(prediction) AS pressure FROM p GROUP BY id) b USING (id)
"""
BLEND_SUBMISSION_MEDIAN_SQL = FOLD_PRELUDE_SQL + """
SELECT t.id, b.pressure FROM submission_template t
LEFT JOIN (SELECT id, median(prediction) AS pressure FROM p GROUP BY id) b USING (id)
"""


def submit_snapped_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission CSV with the median blend moved to the nearest pressure that the sensor reported
    in training; returns the file read back."""
    template = read_table(spark, data_dir, "submission_template")
    blended = blend_submission(read_table(spark, data_dir, "fold_predictions"), template, "median")
    snapped = snap_to_levels(blended, "id", "pressure", read_table(spark, data_dir, "breath_train").select("pressure"))
    out = conform_to_template(snapped, template)
    path = os.path.join(work_dir(spark, "submission_snapped"), "submission.csv")
    write_csv(out, path, order_by=["id"])
    return spark.read.option("header", "true").schema(out.schema).csv(path)


SUBMIT_SNAPPED_MEDIAN_SQL = FOLD_PRELUDE_SQL + """
, b AS (SELECT t.id, median(prediction) AS blend FROM submission_template t LEFT JOIN p USING (id) GROUP BY t.id),
levels AS (SELECT DISTINCT pressure AS v FROM breath_train WHERE pressure IS NOT NULL AND NOT isnan(pressure)),
below AS (SELECT b.id, b.blend, l.v AS low FROM b ASOF LEFT JOIN levels l ON b.blend >= l.v),
beside AS (SELECT x.*, l.v AS high FROM below x ASOF LEFT JOIN levels l ON x.blend < l.v)
SELECT id, CASE WHEN high IS NULL OR blend - low < high - blend + 1e-9 THEN low ELSE high END AS pressure FROM beside
"""


def attach_blended_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring readings with the mean-blended prediction as their pressure."""
    test = read_table(spark, data_dir, "breath_test")
    blended = ensemble(read_table(spark, data_dir, "fold_predictions"), "mean")
    return test.join(blended.select("id", F.col("prediction_mean").alias("pressure")), "id", "left").select(
        *test.columns, "pressure"
    )


ATTACH_BLENDED_PREDICTIONS_SQL = FOLD_PRELUDE_SQL + """
SELECT t.*, b.pressure FROM breath_test t
LEFT JOIN (SELECT id, avg(prediction) AS pressure FROM p GROUP BY id) b USING (id)
"""


def rescale_to_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold scores mapped into the training pressure range through a sigmoid."""
    bounds = read_table(spark, data_dir, "breath_train").agg(
        F.min(usable("pressure")).alias("lo"), F.max(usable("pressure")).alias("hi")
    ).first()
    preds = read_table(spark, data_dir, "fold_predictions").dropDuplicates(["id", "fold"])
    return preds.select("id", "fold", rescale(F.col("prediction"), bounds["lo"], bounds["hi"]).alias("pressure_scaled"))


RESCALE_TO_RANGE_SQL = FOLD_PRELUDE_SQL + """
, b AS (SELECT min(CASE WHEN NOT isnan(pressure) THEN pressure END) AS lo,
               max(CASE WHEN NOT isnan(pressure) THEN pressure END) AS hi FROM breath_train)
SELECT id, fold, lo + (hi - lo) / (1 + exp(-prediction)) AS pressure_scaled FROM p, b
"""
