"""A 13-row worked case, values computed by hand from the definitions.

Made-up readings: series 1 starts flat, series 2 has two rising edges of
the phase, series 3 has a single row. Ids run 1 to 13 in time order.
"""

import pytest

from seriesflow.operators import windows as W

T = [0, 0.25, 0.5, 0.75, 1, 1.25]
X = {1: [2, 2, 4, 1, 1, 5], 2: [3, 0, 6, 6, 2, 1], 3: [6]}
FLAG = {1: [0, 0, 0, 1, 1, 1], 2: [0, 1, 0, 0, 1, 1], 3: [0]}

EXPECTED = {
    ("running_sum", "u_in_cumsum", ()): [2, 4, 8, 9, 10, 15, 3, 3, 9, 15, 17, 18, 6],
    ("lags", "u_in_lag_2", ()): [0, 0, 2, 2, 4, 1, 0, 0, 3, 0, 6, 6, 0],
    ("leads", "u_in_lead_1", ()): [2, 4, 1, 1, 5, 0, 0, 6, 6, 2, 1, 0, 0],
    ("lag_differences", "u_in_diff_1", ()): [2, 0, 2, -3, 0, 4, 3, -3, 6, 0, -4, -1, 6],
    ("rolling_median", "u_in_rolling_median_3", ()): [2, 2, 2, 2, 1, 1, 3, 1.5, 3, 6, 6, 2, 6],
    ("expanding_stats", "u_in_expanding_mean_3", ()): [0, 0, 8 / 3, 2.25, 2, 2.5, 0, 0, 3, 3.75, 3.4, 3, 0],
    ("expanding_median", "u_in_expanding_median_3", ()): [0, 0, 2, 2, 2, 2, 0, 0, 3, 4.5, 3, 2.5, 0],
    ("ewm_stats", "u_in_ewm_corr_3", (("stats", ("corr",)),)): [0, 0, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1, 0],
    ("derivative", "u_in_derivative", ()): [0, 0, 8, -12, 0, 16, 0, -12, 24, 0, -16, -4, 0],
    ("derivative", "u_in_derivative", (("boundary", "carry"),)): [0, 0, 8, -12, 0, 16, 1.6, -12, 24, 0, -16, -4, -4],
    ("running_integral", "power_cumsum", ()): [0, 0.5, 1.5, 1.75, 2, 3.25, 0, 0, 1.5, 3, 3.5, 3.75, 0],
    ("running_integral", "power_cumsum", (("boundary", "carry"),)):
        [0, 0.5, 1.5, 1.75, 2, 3.25, -3.75, -3.75, -2.25, -0.75, -0.25, 0, -7.5],
}


@pytest.fixture(scope="module")
def readings(spark):
    rows, i = [], 0
    for key in (1, 2, 3):
        for j, (x, f) in enumerate(zip(X[key], FLAG[key])):
            i += 1
            rows.append((i, key, 5, 10, float(T[j]), float(x), f, 0.0))
    schema = "id long, breath_id long, R int, C int, time_step double, u_in double, u_out int, pressure double"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.mark.parametrize("op,col,kw", sorted(EXPECTED), ids=lambda v: str(v))
def test_worked_values(readings, op, col, kw):
    got = {r["id"]: r[col] for r in getattr(W, op)(readings, **dict(kw)).collect()}
    want = EXPECTED[(op, col, kw)]
    assert [round(got[i], 6) for i in range(1, 14)] == [round(v, 6) for v in want]
