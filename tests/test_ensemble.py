"""Blending jobs against their SQL statements."""

import pytest

from seriesflow.jobs import ensemble as J
from tests.compare import check_against_sql

CASES = [
    ("ensemble_mean", J.ENSEMBLE_MEAN_SQL, ["id"]),
    ("ensemble_median", J.ENSEMBLE_MEDIAN_SQL, ["id"]),
    ("ensemble_mean_excluding_folds", J.ENSEMBLE_MEAN_EXCLUDING_FOLDS_SQL, ["id"]),
    ("blend_submission_mean", J.BLEND_SUBMISSION_MEAN_SQL, None),
    ("blend_submission_median", J.BLEND_SUBMISSION_MEDIAN_SQL, None),
    ("attach_blended_predictions", J.ATTACH_BLENDED_PREDICTIONS_SQL, ["id"]),
    ("rescale_to_range", J.RESCALE_TO_RANGE_SQL, ["id", "fold"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, which, name, sql, key):
    data_dir = request.getfixturevalue(f"{which}_dir")
    sql = sql if key is not None or "submission" not in name else sql + " ORDER BY id"
    check_against_sql(getattr(J, name)(spark, data_dir), data_dir, sql, key)
