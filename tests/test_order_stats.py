"""Distributed running medians against a brute-force prefix median."""

import math
import random

from seriesflow.operators.order_stats import dense_codes, prefix_medians


def brute(values):
    out, seen = [], []
    for v in values:
        if v is not None and not math.isnan(v):
            seen.append(v)
        s = sorted(seen)
        n = len(s)
        out.append(None if n == 0 else s[n // 2] if n % 2 else 0.5 * s[n // 2 - 1] + 0.5 * s[n // 2])
    return out


def test_prefix_medians_match_brute_force(spark):
    rnd = random.Random(7)
    rows, want = [], {}
    for key, n in ((1, 300), (2, 57), (3, 1), (4, 120)):
        # Made-up signal with many ties, missing and NaN values.
        vals = [None if rnd.random() < 0.05 else float("nan") if rnd.random() < 0.03
                else float(rnd.choice([0, 0, 0, 1.5, 2, -3, rnd.randint(-50, 50)])) for _ in range(n)]
        if key == 3:
            vals = [None]
        if key == 4:
            vals = [float(j) if j % 40 == 0 else None for j in range(n)]
        for step, v in enumerate(vals, start=1):
            rows.append((key, key * 1000 + step, step, v))
        for step, m in enumerate(brute(vals), start=1):
            want[key * 1000 + step] = m
    df = spark.createDataFrame(rows, "k long, id long, step long, v double").repartition(5)
    got = {r["id"]: r["m"] for r in prefix_medians(df, "k", "step", "v", "id", "m", radix_bits=2, block=8,
                                                    scan_block=4).collect()}
    assert set(got) == set(want)
    for i, m in want.items():
        assert (got[i] is None and m is None) or got[i] == m, (i, got[i], m)


def test_dense_codes_follow_value_order(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, -1, 3, 3, 0, -0.0, 7, 5]], "v double").repartition(3)
    codes = sorted((r["v"], r["_code"]) for r in dense_codes(df, "v").collect())
    assert [c for _, c in codes] == list(range(len(codes)))
    assert [v for v, _ in codes] == [-1.0, 0.0, 3.0, 5.0, 7.0]
