"""The approximate jobs keep their error bounds against exact brute force on
the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from stationpulse.functions.times import utc_date
from stationpulse.operators import availability as av
from stationpulse.operators import quality as q
from stationpulse.plans.common import readings


def test_quantile_ranks_within_one_percent(spark, data_root):
    rd = readings(spark, f"{data_root}/sf0.01")
    approx = {r.town: r for r in av.availability_quantiles_approx(rd).collect()}
    ratios = av.scored_readings(rd).where(F.col("town").isNotNull()).toPandas()
    for town, grp in ratios.groupby("town"):
        values = sorted(grp.ratio)
        n = len(values)
        row = approx[town]
        assert row.readings == n
        for p, got in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            lo = sum(1 for v in values if v < got) + 1
            hi = sum(1 for v in values if v <= got)
            assert lo <= (p + 0.01) * n + 1 and hi >= (p - 0.01) * n, (town, p)


def test_distinct_station_estimates_within_five_percent(spark, data_root):
    rd = readings(spark, f"{data_root}/sf0.01")
    approx = {(r.day, r.town): r.stations for r in q.approx_distinct_stations_per_town_day(rd).collect()}
    exact = {(r.day, r.town): r.n for r in
             rd.where("commune IS NOT NULL")
             .groupBy(utc_date("fetched_at").alias("day"), F.col("commune").alias("town"))
             .agg(F.countDistinct("number").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(math.isclose(approx[k], exact[k], rel_tol=0.05) for k in exact)
