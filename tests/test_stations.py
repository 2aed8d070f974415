"""Exploration jobs on small made-up rows: distinct values of declared and
undeclared fields, and the per-snapshot counts with their total."""

import datetime as dt

from stationpulse.operators import stations as stn
from stationpulse.sources.readings import READINGS_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def rec(rid, snapshot, town, zone=None, status="OPEN"):
    return (rid, snapshot, T0 + dt.timedelta(minutes=snapshot), T0, "1", "n", "a", "None", town,
            "1", "1", status, "2", "2", "4", "Vert", "x", zone)


ROWS = [rec(1, 1, "A", "Z1"), rec(1, 1, "A", "Z1"), rec(2, 1, None), rec(3, 2, "a ", "Z1"),
        rec(4, 2, "", None, status=None)]


def test_field_factors(spark):
    df = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    assert {r.value for r in stn.field_factors(df, "zone").collect()} == {"Z1", None}
    assert {r.value for r in stn.field_factors(df, "commune").collect()} == {"A", None, "a ", ""}
    assert {r.value for r in stn.field_factors(df, "status").collect()} == {"OPEN", None}
    assert stn.field_factors(df, "colour").collect() == []
    assert stn.field_factors(df, "reading_id").collect() == []


def test_station_count_total_is_the_sum(spark):
    df = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    got = {r.snapshot_id: (r.stations, r.fetched_at) for r in stn.station_count(df).collect()}
    assert got[1][0] == 2 and got[2][0] == 2
    assert got[None] == (4, None)


def test_distinct_towns_and_filter(spark):
    df = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    assert {r.town for r in stn.distinct_towns(df).collect()} == {"A", "a ", ""}
    assert [r.reading_id for r in stn.filter_town(df, "A").collect()] == [1, 1]
    assert stn.filter_town(df, None).collect() == []
    assert stn.filter_town(df, "a").collect() == []
