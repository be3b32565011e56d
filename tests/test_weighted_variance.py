"""Exponentially weighted variance of series that open on a glitch or stay constant, in one piece
and cut into chunks, against a direct weighted sum."""

import numpy as np
import pytest

from seriesflow.operators import windows as W
from seriesflow.operators.series import run_series
from seriesflow.spec import BREATH, Layout


@pytest.mark.parametrize("chunk_rows", [1024, 64, 16])
def test_variance_equals_a_direct_sum(spark, chunk_rows):
    rng = np.random.default_rng(4)
    series = [np.r_[1e6, rng.uniform(0, 50, 399)], np.r_[np.full(90, 0.1), rng.uniform(0, 1, 60)], np.r_[rng.uniform(0, 9, 200), 1e6, rng.uniform(0, 9, 99)], [3.0]]
    rows = [(1000 * b + i, b, i * 0.03, float(v)) for b, values in enumerate(series) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, breath_id long, time_step double, u_in double")
    halflives = (3, 9)
    names = [f"u_in_ewm_{s}_{h}" for h in halflives for s in ("mean", "var")]
    out = run_series(df, BREATH, lambda ctx, d: W.add_ewm(ctx, d, "u_in", halflives), names, Layout(chunk_rows=chunk_rows))
    found = out.toPandas().set_index("id")
    for b, values in enumerate(series):
        for h in halflives:
            for i in range(len(values)):
                w = 2.0 ** (-np.arange(i, -1, -1) / h)
                x = np.asarray(values[: i + 1])
                m = np.sum(w * (x - x[-1])) / w.sum() + x[-1]
                var = np.sum(w * (x - m) ** 2) / (w.sum() - np.sum(w * w) / w.sum()) if i else 0.0
                row = found.loc[1000 * b + i]
                assert np.isclose(row[f"u_in_ewm_mean_{h}"], m, rtol=1e-9) and np.isclose(row[f"u_in_ewm_var_{h}"], var, rtol=1e-6)
                assert b != 1 or i >= 90 or row[f"u_in_ewm_var_{h}"] == 0
