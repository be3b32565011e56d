"""Model-input preparation against SQL statements and exact-rank bounds."""

import pytest
from seriesflow.jobs import encoding as J
from seriesflow.operators.quantiles import exact_percentiles
from seriesflow.spec import Layout
from tests.compare import check_against_sql, duck

CASES = [
    ("fill_missing", J.FILL_MISSING_SQL, ["id"]),
    ("replace_values", J.REPLACE_VALUES_SQL, ["id"]),
    ("ensure_target_column", J.ENSURE_TARGET_COLUMN_SQL, ["id"]),
    ("category_keys", J.CATEGORY_KEYS_SQL, ["id"]),
    ("one_hot_settings", J.ONE_HOT_SETTINGS_SQL, ["id", "category", "level"]),
    ("fit_robust_scaler", J.FIT_ROBUST_SCALER_SQL, ["column"]),
    ("apply_robust_scaler", J.APPLY_ROBUST_SCALER_SQL, ["id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, which, name, sql, key):
    data_dir = request.getfixturevalue(f"{which}_dir")
    check_against_sql(getattr(J, name)(spark, data_dir), data_dir, sql, key)


def test_approx_quartiles_within_rank_bound(spark, small_dir):
    got = {r["column"]: r for r in J.approx_robust_scaler_stats(spark, small_dir).collect()}
    con = duck(small_dir)
    for col in J.SCALED_COLUMNS:
        values = con.sql(
            "SELECT CASE WHEN u_in IS NULL OR isnan(u_in) THEN 0.0 ELSE u_in END AS u_in, time_step "
            "FROM breath_train QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"
        ).df()[col].sort_values().to_numpy()
        n = len(values)
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            v = got[col][name]
            lo, hi = (values < v).sum(), (values <= v).sum() - 1
            exact = p * (n - 1)
            assert lo - 0.001 * n <= exact <= hi + 0.001 * n + 1, (col, name, v)


def test_large_groups_are_not_gathered_by_key(spark, capsys):
    rows = spark.range(5000).selectExpr("id % 2 AS g", "id AS v").union(spark.range(11).selectExpr("5L", "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_percentiles(rows, ["g"], "v", [0.5], ["m"], Layout(direct_quantile_rows=1000))
        found.explain()
        assert sorted(map(tuple, found.collect())) == [(0, 2499.0), (1, 2500.0), (5, 5.0)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_scaling_with_columns_above_the_in_memory_limit(spark, small_dir):
    spark.conf.set("seriesflow.layout.direct_quantile_rows", "1000")
    try:
        check_against_sql(J.apply_robust_scaler(spark, small_dir), small_dir, J.APPLY_ROBUST_SCALER_SQL, ["id"])
    finally:
        spark.conf.unset("seriesflow.layout.direct_quantile_rows")
