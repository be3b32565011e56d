"""Cycles, whole-table order and the comparisons built on them, against SQL and plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.jobs import comparisons, ensemble, recordings
from seriesflow.jobs.common import distinct_readings
from seriesflow.operators import ordered
from seriesflow.operators.cycles import split_cycles
from seriesflow.sources.readings import read_table
from seriesflow.spec import Layout
from tests.compare import check_against_sql, duck, frames_match

CASES = [
    (recordings.breath_cycle_split, recordings.BREATH_CYCLE_SPLIT_SQL, ["id"]),
    (comparisons.train_test_shift, comparisons.TRAIN_TEST_SHIFT_SQL, ["column"]),
    (comparisons.fold_agreement, comparisons.FOLD_AGREEMENT_SQL, ["fold"]),
    (ensemble.submit_snapped_median, ensemble.SUBMIT_SNAPPED_MEDIAN_SQL, ["id"]),
]


@pytest.mark.parametrize("job, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, tables, job, sql, key):
    folder = request.getfixturevalue(tables)
    check_against_sql(job(spark, folder), folder, sql, key)


def test_cycles_are_cut_across_chunk_borders(spark, small_dir):
    cycles = split_cycles(read_table(spark, small_dir, "breath_train"), layout=Layout(chunk_rows=16))
    want = duck(small_dir).sql(recordings.BREATH_CYCLE_SPLIT_SQL).df()
    frames_match(cycles.select(*want.columns).toPandas(), want, ["id"])


def test_long_recordings_are_scored_cycle_by_cycle(spark, small_dir):
    found = recordings.score_long_recordings(spark, small_dir).toPandas()
    cycles = duck(small_dir).sql(recordings.BREATH_CYCLE_SPLIT_SQL).df()
    several = cycles[cycles.breath_id.isin(cycles.breath_id[cycles.cycle == 2])]
    assert sorted(found.id) == sorted(several.id) and np.isfinite(found.prediction).all()
    both = several.merge(found, on="id")
    assert (both.series_id_x == both.series_id_y).all()


def test_a_dense_recording_is_predicted_better_than_by_the_median(spark, tmp_path):
    # made-up readings that follow the lung's equation of motion: 40 breaths and a recording of 20 cycles
    rows, rng = [], np.random.default_rng(3)
    for breath in range(41):
        t0 = volume = 0.0
        r, c = int(rng.choice([5, 20, 50])), int(rng.choice([10, 20, 50]))
        for cycle in range(20 if breath == 40 else 1):
            volume, force = 0.0, float(rng.uniform(5, 40))
            for i in range(60):
                u = force * 0.95**i if i < 30 else 0.0
                volume += u * 0.03
                rows.append((len(rows), breath, r, c, t0 + i * 0.03, u, int(i >= 30), 5 + r * u * 0.02 + 20 * volume / c))
            t0 += 2.0
    df = spark.createDataFrame(rows, "id long, breath_id long, R int, C int, time_step double, u_in double, u_out int, pressure double")
    df.write.parquet(str(tmp_path / "breath_train.parquet"))
    both = recordings.score_long_recordings(spark, str(tmp_path)).join(df.drop("breath_id"), "id").where("u_out = 0").toPandas()
    assert len(both) == 600 and both.series_id.nunique() == 20
    assert (both.pressure - both.prediction).abs().mean() < 0.3 * (both.pressure - both.pressure.median()).abs().mean()


def test_running_totals_equal_a_sum_in_order(spark):
    df = spark.range(3000).selectExpr("id", "id * 7919 % 1000 AS v", "id % 3 AS n").repartition(7)
    found = ordered.running_totals(df, ["v", "id"], ["n"]).toPandas().sort_values(["v", "id"])
    assert (found.n_upto == found.n.cumsum()).all() and len(found) == 3000
    assert ordered.running_totals(df.limit(0), ["v"], ["n"]).count() == 0


def test_quartiles_outside_each_fold_equal_separate_fits(spark, small_dir):
    folds = comparisons.assign_folds(spark, small_dir)
    rows = distinct_readings(spark, small_dir, fill=True).join(folds, "breath_id").toPandas()
    found = comparisons.fold_feature_drift(spark, small_dir).toPandas()
    assert len(found) == 20
    for r in found.itertuples():
        kept, every = rows[r.column][rows.fold != r.fold], rows[r.column]
        (low, median, high), (all_low, all_median, all_high) = (np.quantile(v, [0.25, 0.5, 0.75]) for v in (kept, every))
        want = (len(kept), all_median, all_high - all_low, median, high - low, (median - all_median) / (all_high - all_low), (high - low) / (all_high - all_low))
        assert np.allclose([r.n_rows, r.all_median, r.all_scale, r.fold_median, r.fold_scale, r.median_shift, r.scale_ratio], want)


def test_only_values_near_a_quartile_are_sorted(spark, monkeypatch):
    rows = spark.range(20000).selectExpr("CAST(id % 3 AS int) AS fold", "CAST(id * 7919 % 20011 AS double) AS v", "CAST(id % 2 AS double) AS w")
    in_order, sizes = ordered.running_totals, []
    monkeypatch.setattr(ordered, "running_totals", lambda df, *rest: sizes.append(df.count()) or in_order(df, *rest))
    found = ordered.quartiles_outside_folds(rows, "fold", ["v", "w"], 3)
    table = rows.toPandas()
    for (column, fold), (n, quartiles) in found.items():
        kept = table[column][table.fold != fold]
        assert n == len(kept) and np.allclose(quartiles, np.quantile(kept, [0.25, 0.5, 0.75]))
    assert len(found) == 8 and sum(sizes) < 2000


def test_quartiles_of_folds_without_rows(spark):
    rows = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, None), (1, float("nan"))], "fold int, v double")
    found = ordered.quartiles_outside_folds(rows, "fold", ["v"], 3)
    assert found["v", None] == found["v", 0] == found["v", 2] == (2, [2.5, 3.0, 3.5])
    assert found["v", 1] == (0, [None] * 3)


def test_values_snap_to_the_nearest_level(spark):
    levels = spark.createDataFrame([(v,) for v in (1.0, 2.0, 2.0, 4.0, None, float("nan"))], "pressure double")
    values = [None, float("nan"), -5.0, 1.0, 1.5, 1.5 + 1e-11, 1.6, 3.0, 3.1, 4.0, 99.0]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, p double")
    found = {r["id"]: r["p"] for r in ordered.snap_to_levels(rows, "id", "p", levels).collect()}
    assert [found[i] for i in range(len(values))] == [None, None, 1, 1, 1, 1, 2, 2, 4, 4, 4]
    none = ordered.snap_to_levels(rows, "id", "p", levels.limit(0))
    assert none.count() == len(values) and none.where(F.col("p").isNotNull()).count() == 0


def test_equal_and_missing_distributions(spark):
    a = spark.createDataFrame([(1.0, None), (2.0, None), (2.0, None)], "x double, y double")
    b = a.union(a).withColumn("y", F.lit(1.0))
    found = {r["column"]: tuple(r)[1:] for r in ordered.distribution_distances(a, b, ["x", "y"]).collect()}
    assert found == {"x": (3, 6, 0, 0, 0.0), "y": (0, 6, 3, 0, None)}
