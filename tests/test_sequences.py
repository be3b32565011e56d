"""Packing and unpacking of series."""

import pytest
from pyspark.sql import functions as F

from seriesflow.jobs import sequences as J
from seriesflow.operators.sequences import SeriesLengthError, check_lengths
from tests.compare import check_against_sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_unpack_inverts_pack(spark, request, which):
    data_dir = request.getfixturevalue(f"{which}_dir")
    check_against_sql(J.unpack_sequences(spark, data_dir), data_dir, J.UNPACK_SEQUENCES_SQL, ["id"])


def test_pack_orders_and_counts(spark, small_dir):
    packed = J.pack_sequences(spark, small_dir)
    rows = packed.collect()
    for r in rows:
        assert len(r["ids"]) == len(r["features"]) == len(r["target"]) == len(r["phase"]) == r["n_steps"]
        times = [f[2] for f in r["features"]]
        assert times == sorted(times)
    total = sum(r["n_steps"] for r in rows)
    assert total == spark.read.parquet(f"{small_dir}/breath_train.parquet").select("id").distinct().count()


def test_wrong_length_is_an_error(spark):
    df = spark.createDataFrame([(1, 1, 0.0), (2, 1, 0.1), (3, 2, 0.0)], "id long, breath_id long, time_step double")
    with pytest.raises(SeriesLengthError, match="2 \\(1 rows\\)"):
        check_lengths(df, 2)


def test_parts_join_to_the_whole_record(spark, small_dir):
    from seriesflow.jobs import sequences

    whole = {r["breath_id"]: r for r in sequences.pack_sequences(spark, small_dir).collect()}
    parts = {}
    for r in sorted(sequences.pack_sequence_parts(spark, small_dir).collect(), key=lambda r: (r["breath_id"], r["part"])):
        parts.setdefault(r["breath_id"], []).append(r)
    assert parts.keys() == whole.keys()
    for k, own in parts.items():
        assert [r["n_steps"] for r in own[:-1]] == [80] * (len(own) - 1) and 1 <= own[-1]["n_steps"] <= 80
        for c in ("ids", "features", "target", "phase"):
            assert sum((r[c] for r in own), []) == whole[k][c]
