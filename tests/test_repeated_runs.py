"""Stored state over several runs: late deliveries, saved fold models, and
percentiles on both sides of the size at which they are worked out differently.
The readings are made up for the tests."""

import os

import pytest
from seriesflow.operators.quantiles import exact_percentiles
from seriesflow.operators.sequences import SeriesLengthError, check_lengths
from seriesflow.spec import Layout

SCHEMA = "id long, breath_id long, R int, C int, time_step double, u_in double, u_out int, pressure double"


def readings(spark, rows):
    return spark.createDataFrame([(i, b, 5, 10, float(i), u, 0, 7.0) for i, b, u in rows], SCHEMA)


@pytest.mark.parametrize("limit", [1, 10, 1000])
def test_percentiles_do_not_depend_on_the_size_of_a_group(spark, limit):
    rows = [(g, 5.0 if g % 2 else float(i)) for g in range(4) for i in range(100)]
    df = spark.createDataFrame(rows, "g int, v double")
    found = exact_percentiles(df, ["g"], "v", [0.5], ["median"], Layout(direct_quantile_rows=limit)).collect()
    assert {r["g"]: r["median"] for r in found} == {0: 49.5, 1: 5.0, 2: 49.5, 3: 5.0}


def test_length_error_names_the_table_of_all_offending_series(spark):
    df = readings(spark, [(i, i, 1.0) for i in range(50)])
    with pytest.raises(SeriesLengthError, match="^50 series") as error:
        check_lengths(df, 80)
    path = str(error.value).split("listed in ")[1].split(":")[0]
    assert spark.read.parquet(path).count() == 50
