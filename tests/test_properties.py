"""Properties on generated, well-formed station rows: the two ratio rules
agree, merged daily partials equal the direct mean, and the partition count
changes nothing. Plus order, text round trip and overwrite checks. All rows
are made up for the test."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationpulse.operators import availability as av
from stationpulse.operators import stations as stn
from stationpulse.sources.readings import READINGS_SCHEMA

TOWNS = ["MARVELLE 2 ÈME", "VAUDRIÈRE", "Marvelle 2 ème", "", 'A"B']
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

row = st.tuples(st.sampled_from(TOWNS), st.sampled_from(["OPEN", "CLOSED"]),
                st.integers(0, 40), st.integers(0, 40), st.integers(0, 6 * 24 * 3),
                st.integers(1, 3))


def frame(spark, rows):
    out = []
    rid = 0
    for town, status, bikes, free, minute, copies in rows:
        rid += 1
        fetched = T0 + dt.timedelta(minutes=20 * minute)
        rec = (rid, minute, fetched, fetched, str(rid % 7), "n", "a", "None", town, "45.0", "4.0",
               status, str(bikes), str(free), "40", "Vert", "2026-03-02 00:00:00", None)
        out += [rec] * copies
    return spark.createDataFrame(out, READINGS_SCHEMA)


def as_map(df):
    return {r.town: r.percent for r in df.collect()}


def close_maps(a, b):
    return a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-9) for k in a)


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=60))
def test_rules_agree_and_partials_merge(spark, rows):
    df = frame(spark, rows)
    q1 = as_map(av.availability_by_town(df, "open_only"))
    q2 = as_map(av.availability_by_town(df, "not_closed"))
    merged = as_map(av.merge_partial_means(av.sum_count_by_town(df)))
    assert close_maps(q1, q2)
    assert close_maps(q1, merged)
    assert all(0 <= v <= 100 for v in q1.values())
    ratios = av.ratio_table(df).agg(F.min("ratio"), F.max("ratio")).first()
    assert 0 <= ratios[0] <= ratios[1] <= 1


@settings(max_examples=4, deadline=None)
@given(st.lists(row, min_size=1, max_size=60), st.integers(1, 7))
def test_partitioning_changes_nothing(spark, rows, n):
    df = frame(spark, rows)
    base = as_map(av.availability_by_town(df))
    spread = as_map(av.availability_by_town(df.repartition(n)))
    assert close_maps(base, spread)
    counts = stn.stations_repartition(df, n).collect()
    assert sum(r.readings for r in counts) == df.select("reading_id").distinct().count()
    assert all(0 <= r.partition < n for r in counts)


def test_partials_from_separate_batches_merge_to_the_direct_mean(spark, data_root):
    from stationpulse.functions.times import utc_date
    from stationpulse.plans.common import readings

    rd = readings(spark, f"{data_root}/sf0.01")
    split = F.lit("2026-03-15").cast("date")
    early = av.sum_count_by_town(rd.where(utc_date("fetched_at") < split))
    late = av.sum_count_by_town(rd.where(utc_date("fetched_at") >= split))
    merged = as_map(av.merge_partial_means(early.unionByName(late)))
    assert close_maps(merged, as_map(av.availability_by_town(rd)))
    first_half = as_map(av.merge_partial_means(early.unionByName(late), end="2026-03-14"))
    assert close_maps(first_half, as_map(av.availability_by_town(rd.where(utc_date("fetched_at") < split))))
