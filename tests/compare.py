"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("breath_train", "breath_test", "late_readings", "fold_predictions", "submission_template", "pages", "documents")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def frames_match(got: pd.DataFrame, want: pd.DataFrame, key, rtol=1e-9, atol=1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if key:
        got = got.sort_values(list(key)).reset_index(drop=True)
        want = want.sort_values(list(key)).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            x = a.astype("float64").to_numpy()
            y = b.astype("float64").to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True) | (x == y)
            if not ok.all():
                i = np.where(~ok)[0][:5]
                raise AssertionError(f"{c}: {(~ok).sum()} differ, e.g. {x[i]} vs {y[i]} at rows {got.iloc[i].to_dict('records')}")
        else:
            x = a.astype(object).where(a.notna(), None).tolist()
            y = b.astype(object).where(b.notna(), None).tolist()
            bad = [j for j, (u, v) in enumerate(zip(x, y)) if u != v]
            assert not bad, f"{c}: {len(bad)} differ, e.g. {[(x[j], y[j]) for j in bad[:5]]}"


def check_against_sql(df, data_dir: str, sql: str, key) -> None:
    got = df.toPandas()
    want = duck(data_dir).sql(sql).df()
    frames_match(got, want, key)
