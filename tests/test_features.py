"""Per-reading series features against their SQL statements."""

import pytest

from seriesflow.jobs import features as J
from tests.compare import check_against_sql

CASES = [
    ("running_sum", J.RUNNING_SUM_SQL),
    ("lags", J.LAGS_SQL),
    ("leads", J.LEADS_SQL),
    ("lag_differences", J.LAG_DIFFERENCES_SQL),
    ("step_number", J.STEP_NUMBER_SQL),
    ("running_mean", J.RUNNING_MEAN_SQL),
    ("rolling_stats", J.ROLLING_STATS_SQL),
    ("rolling_median", J.ROLLING_MEDIAN_SQL),
    ("expanding_stats", J.EXPANDING_STATS_SQL),
    ("expanding_median", J.EXPANDING_MEDIAN_SQL),
    ("ewm_mean", J.EWM_MEAN_SQL),
    ("ewm_var_std", J.EWM_VAR_STD_SQL),
    ("ewm_cov_corr", J.EWM_COV_CORR_SQL),
    ("derivative", J.DERIVATIVE_SQL),
    ("derivative_carry", J.DERIVATIVE_CARRY_SQL),
    ("time_delta", J.TIME_DELTA_SQL),
    ("time_delta_carry", J.TIME_DELTA_CARRY_SQL),
    ("running_integral", J.RUNNING_INTEGRAL_SQL),
    ("running_integral_carry", J.RUNNING_INTEGRAL_CARRY_SQL),
    ("series_endpoints", J.SERIES_ENDPOINTS_SQL),
    ("rising_edge_time", J.RISING_EDGE_TIME_SQL),
    ("first_difference", J.FIRST_DIFFERENCE_SQL),
    ("oscillation_score", J.OSCILLATION_SCORE_SQL),
    ("series_stats", J.SERIES_STATS_SQL),
    ("series_median", J.SERIES_MEDIAN_SQL),
    ("series_iqr", J.SERIES_IQR_SQL),
    ("series_deviation", J.SERIES_DEVIATION_SQL),
    ("phase_sum", J.PHASE_SUM_SQL),
    ("masked_stats", J.MASKED_STATS_SQL),
    ("interactions", J.INTERACTIONS_SQL),
    ("mask_signal", J.MASK_SIGNAL_SQL),
    ("filter_edge_rows", J.FILTER_EDGE_ROWS_SQL),
    ("reading_summary_features", J.READING_SUMMARY_FEATURES_SQL),
    ("physics_features", J.PHYSICS_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, small_dir, name, sql):
    check_against_sql(getattr(J, name)(spark, small_dir), small_dir, sql, ["id"])


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, sql):
    check_against_sql(getattr(J, name)(spark, odd_dir), odd_dir, sql, ["id"])
