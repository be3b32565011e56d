"""Long recordings cut into breaths and scored like them."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.columns import missing
from seriesflow.operators.cycles import split_cycles
from seriesflow.operators.regression import cross_products, least_squares, predictions
from seriesflow.operators.series import run_series
from seriesflow.session import is_complete, job_dir, mark_complete, table_identity, work_dir
from seriesflow.sources.readings import read_table
from seriesflow.spec import SeriesSpec

CYCLE = SeriesSpec(key="series_id")


def breath_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training reading under the key of its breathing cycle, time counted from its start."""
    cycles = split_cycles(read_table(spark, data_dir, "breath_train"))
    return cycles.select("series_id", "id", "breath_id", "cycle", "time_step", "R", "C", "u_in", "u_out", "pressure")


BREATH_CYCLE_SPLIT_SQL = """
WITH once AS (SELECT * FROM breath_train QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
edges AS (SELECT *, coalesce(lag(u_out) OVER s = 1 AND u_out = 0, true) OR lag(u_out) OVER s IS NULL AS starts
          FROM once WINDOW s AS (PARTITION BY breath_id ORDER BY time_step, id)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY breath_id ORDER BY time_step, id) AS cycle FROM edges)
SELECT first_value(id) OVER c AS series_id, id, breath_id, cycle::INT AS cycle,
       CASE WHEN cycle = 1 THEN time_step ELSE time_step - first_value(time_step) OVER c END AS time_step,
       R, C, u_in, u_out, pressure
FROM numbered WINDOW c AS (PARTITION BY breath_id, cycle ORDER BY time_step, id)
"""


def cycle_inputs(cycles: DataFrame) -> DataFrame:
    """Readings of cycles with `features` that don't depend on how densely a cycle was sampled:
    the time since its start, the inflow, the volume so far, and their products with the lung's
    resistance and stiffness. Inflow outside 0 to 100 is read as 0."""
    valid = ~missing("u_in") & F.col("u_in").between(0, 100)
    src = cycles.withColumns({"_valid": valid, "u_in": F.when(valid, F.col("u_in")).otherwise(0.0)})

    def build(ctx, rows):
        part = F.col("u_in") * F.coalesce(F.col("time_step") - ctx.lag("time_step", 1), F.lit(0.0))
        rows = rows.withColumns({"_t0": F.when(ctx.step == 1, F.col("time_step")), "_part": part})
        rows = rows.withColumns({**ctx.prefix("_begin", "_t0", "max"), **ctx.prefix("volume", "_part")})
        return rows.withColumn("age", F.col("time_step") - F.col("_begin"))

    rows = run_series(src, CYCLE, build, ["breath_id", "R", "C", "u_in", "u_out", "pressure", "_valid", "age", "volume"])
    stiff = F.coalesce(F.try_divide(F.lit(1.0), F.col("C").cast("double")), F.lit(0.0))
    r, u, v, t = F.col("R").cast("double"), F.col("u_in"), F.col("volume"), F.col("age")
    inputs = [r, stiff, r * stiff, u, u * r, u * stiff, v, v * r, v * stiff, v * v * stiff, F.exp(-10 * t), F.exp(-3 * t), F.exp(-3 * t) * r, F.exp(-3 * t) * stiff, F.exp(-t)]
    return rows.select("series_id", "id", "breath_id", "u_out", "pressure", "_valid", F.array(*inputs).alias("features"))


def score_long_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted pressure for each reading of breaths with several cycles, every cycle scored by
    itself. The model, one set of weights a phase, is fitted on breaths with one cycle and saved;
    it is fitted anew only if the training readings change."""
    folder = work_dir(spark, "long_recordings")
    split = breath_cycle_split(spark, data_dir)
    split.write.parquet(f"{folder}/cycles")
    cycles = spark.read.schema(split.schema).parquet(f"{folder}/cycles")
    several = cycles.where("cycle = 2").select("breath_id").distinct()
    root = job_dir(spark, f"cycle_model-{uuid.uuid5(uuid.NAMESPACE_OID, table_identity(spark, f'{data_dir}/breath_train.parquet')).hex}")
    if not is_complete(spark, root):
        ordinary = cycle_inputs(cycles.join(several, "breath_id", "left_anti"))
        products = cross_products(ordinary.where("_valid AND pressure IS NOT NULL AND NOT isnan(pressure)"), "u_out", "features", "pressure")
        fitted = [(int(phase), least_squares(p).tolist()) for phase, p in products.items()]
        spark.createDataFrame(fitted, "u_out int, weights array<double>").coalesce(1).write.parquet(os.path.join(root, f"run-{uuid.uuid4().hex[:12]}"))
        mark_complete(spark, root)
    saved = spark.read.schema("u_out int, weights array<double>").parquet(f"{root}/run-*").collect()  # a row a phase
    models = {r["u_out"]: np.array(r["weights"]) for r in saved}
    recordings = cycle_inputs(cycles.join(several, "breath_id", "left_semi"))
    if not models:  # no ordinary breath to learn from
        return recordings.select("id", "breath_id", "series_id", F.lit(0.0).alias("prediction"))
    phases = sorted(models)
    place = F.greatest(F.lit(0), F.array_position(F.array(*[F.lit(p) for p in phases]), F.col("u_out")).cast("int") - 1)
    scored = recordings.select("id", "breath_id", "series_id", F.get(predictions("features", np.array([models[p] for p in phases])), place).alias("prediction"))
    scored.write.parquet(f"{folder}/predictions")
    return spark.read.schema(scored.schema).parquet(f"{folder}/predictions")
