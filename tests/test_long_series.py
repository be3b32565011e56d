"""Series longer than the chunk size take the chunked path; its results
must equal the SQL statements exactly as the whole-series path does."""

import pytest

from seriesflow.jobs import features as J
from tests.compare import check_against_sql

CASES = [
    ("lags", J.LAGS_SQL),
    ("leads", J.LEADS_SQL),
    ("rolling_median", J.ROLLING_MEDIAN_SQL),
    ("expanding_stats", J.EXPANDING_STATS_SQL),
    ("expanding_median", J.EXPANDING_MEDIAN_SQL),
    ("ewm_var_std", J.EWM_VAR_STD_SQL),
    ("series_median", J.SERIES_MEDIAN_SQL),
    ("series_iqr", J.SERIES_IQR_SQL),
    ("masked_stats", J.MASKED_STATS_SQL),
    ("running_integral_carry", J.RUNNING_INTEGRAL_CARRY_SQL),
    ("rising_edge_time", J.RISING_EDGE_TIME_SQL),
    ("oscillation_score", J.OSCILLATION_SCORE_SQL),
]


SETTINGS = {
    "in_memory": {"chunk_rows": "64", "scan_block": "4"},
    "distributed": {"chunk_rows": "64", "scan_block": "4", "direct_quantile_rows": "100"},
}


@pytest.fixture(params=sorted(SETTINGS))
def short_chunks(spark, request):
    names = [f"seriesflow.layout.{f}" for f in SETTINGS[request.param]]
    for f, v in SETTINGS[request.param].items():
        spark.conf.set(f"seriesflow.layout.{f}", v)
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_chunked_path_matches_sql(spark, request, short_chunks, which, name, sql):
    data_dir = request.getfixturevalue(f"{which}_dir")
    check_against_sql(getattr(J, name)(spark, data_dir), data_dir, sql, ["id"])
