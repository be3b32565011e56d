"""Row-wise column operations: fills, substitutions, masks, projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing(c: str | Column) -> Column:
    """True where the value is NULL or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def fill_signal(df: DataFrame, cols: Iterable[str] = ("u_in",), value: float = 0.0) -> DataFrame:
    """Reads NULL and NaN in `cols` as `value`."""
    return df.withColumns({c: F.when(missing(c), F.lit(value)).otherwise(F.col(c)) for c in cols})


def fill_missing(df: DataFrame, value: float = 0.0, cols: Sequence[str] | None = None) -> DataFrame:
    """Replaces NULL and NaN by `value` in `cols` (default: all numeric columns)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    floats = [c for c in cols if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    others = [c for c in cols if c not in floats]
    out = fill_signal(df, floats, value) if floats else df
    return out.na.fill(value, subset=others) if others else out


def replace_values(df: DataFrame, col: str, mapping: Mapping[float, float]) -> DataFrame:
    """Substitutes exact values of `col`; other values, NULL and NaN unchanged."""
    expr = None
    for old, new in mapping.items():
        cond = F.col(col) == F.lit(old)
        expr = (F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new)))
    if expr is None:
        return df
    return df.withColumn(col, expr.otherwise(F.col(col)).cast(df.schema[col].dataType))


def mask_signal(df: DataFrame, x: str = "u_in", flag: str = "u_out", name: str = "u_in_half") -> DataFrame:
    """(1 - flag) * x: the signal in phase 0, 0 otherwise."""
    return df.withColumn(name, (1 - F.col(flag)) * F.col(x))


def interactions(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Products of column pairs; by default cross = u_in * u_out,
    cross2 = time_step * u_out and area = time_step * u_in."""
    pairs = pairs or {"cross": ("u_in", "u_out"), "cross2": ("time_step", "u_out"), "area": ("time_step", "u_in")}
    return df.withColumns({n: F.col(a) * F.col(b) for n, (a, b) in pairs.items()})


def ensure_column(df: DataFrame, name: str, default: float = 0.0, dtype: str = "double") -> DataFrame:
    """Adds a constant column only when it is absent."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(dtype))


def conform_to_template(df: DataFrame, template: DataFrame | T.StructType) -> DataFrame:
    """Projects onto the template's columns, in its order and types."""
    schema = template.schema if isinstance(template, DataFrame) else template
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dedupe_rows(df: DataFrame, row_id: str = "id") -> DataFrame:
    """One row per row id. Rows sharing an id are identical copies, so any
    one is kept; a partial aggregation by id drops most copies map-side."""
    return df.dropDuplicates([row_id])
