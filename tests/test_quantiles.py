"""Exact nearest-rank percentiles against a sort, with a hot value holding a
third of a group and negative values."""

import math
import random

from stationpulse.operators.quantiles import nearest_rank_percentiles


def test_radix_select_is_exact(spark):
    random.seed(11)
    rows = []
    for g in range(3):
        n = 500 + g * 137
        vals = [random.randint(-10**12, 10**12) for _ in range(n)]
        vals += [42] * (n // 2)
        rows += [(g, v) for v in vals]
    rows += [(9, 5)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    probs = [0.01, 0.5, 0.99, 1.0]
    got = {r.g: (r.a, r.b, r.c, r.d) for r in
           nearest_rank_percentiles(df, ["g"], "v", probs, ["a", "b", "c", "d"]).collect()}
    for g in {x[0] for x in rows}:
        vals = sorted(v for k, v in rows if k == g)
        want = tuple(vals[max(1, math.ceil(p * len(vals))) - 1] for p in probs)
        assert got[g] == want, g
