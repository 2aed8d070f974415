"""The register jobs on small made-up registers."""

import datetime as dt

from pyspark.sql import functions as F

from stationpulse.operators import catalog as ca
from stationpulse.plans.catalog import latest_register_path, merge_into_register
from stationpulse.sources.catalog import CATALOG_SCHEMA
from stationpulse.sources.readings import READINGS_SCHEMA


def ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


REGISTER = [
    (1, "A", "Old A", "1 rue", None, "T1", 45.0, 4.0, 10, ts(1), ts(5)),
    (2, "A", "New A", "1 rue", None, "T1", 45.0, 4.0, 12, ts(5), None),
    (3, "B", "B", "2 rue", "Angle", "T2", None, 4.1, None, ts(1), None),
    (4, "B", "B bis", "2 rue", "Angle", "T2", 45.1, 4.1, 8, ts(1), None),
    (5, "C", "C", "3 rue", None, "T3", 45.2, 4.2, 5, ts(1), ts(2)),
]


def reading(rid, number, fetched, name, commune="T1", lat="45.0", lng="4.0", stands="12", received=None,
            address="1 rue"):
    return (rid, rid, fetched, received or fetched, number, name, address, "None", commune, lat, lng,
            "OPEN", "1", "1", stands, "Vert", "2026-03-01 00:00:00", None)


def test_current_and_as_of(spark):
    reg = spark.createDataFrame(REGISTER, CATALOG_SCHEMA)
    cur = {r.number: r.version_id for r in ca.catalog_current(reg).collect()}
    assert cur == {"A": 2, "B": 4}
    at = {r.number: r.version_id for r in ca.catalog_as_of(reg, F.lit(ts(1, 12))).collect()}
    assert at == {"A": 1, "B": 4, "C": 5}
    at5 = {r.number: r.version_id for r in ca.catalog_as_of(reg, F.lit(ts(5))).collect()}
    assert at5 == {"A": 2, "B": 4}


def test_point_in_time_join_keeps_unmatched(spark):
    reg = spark.createDataFrame(REGISTER, CATALOG_SCHEMA)
    rd = spark.createDataFrame([reading(1, "A", ts(3), "x"), reading(1, "A", ts(3), "x"),
                                reading(2, "A", ts(6), "x"), reading(3, "Z", ts(6), "z"),
                                reading(4, "C", ts(3), "c")], READINGS_SCHEMA)
    got = {r.reading_id: (r.version_id, r.capacity) for r in ca.readings_with_catalog(rd, reg).collect()}
    assert got == {1: (1, 10), 2: (2, 12), 3: (None, None), 4: (None, None)}


def test_scd2_merge_is_idempotent(spark, scratch):
    reg = spark.createDataFrame(REGISTER, CATALOG_SCHEMA)
    rd = spark.createDataFrame([reading(1, "A", ts(6), "Newer A"), reading(2, "A", ts(7), "Newest A"),
                                reading(3, "B", ts(6), "B bis", commune="T2", lat="45.1", lng="4.1",
                                        stands="8", address="2 rue"),
                                reading(4, "D", ts(6), "D", commune="T4", stands="None")], READINGS_SCHEMA)
    root = f"{scratch}/register"
    first = merge_into_register(spark, rd, root, initial=reg)
    after = spark.read.schema(CATALOG_SCHEMA).parquet(first)
    rows = after.collect()
    a = sorted([r for r in rows if r.number == "A"], key=lambda r: r.valid_from)
    assert [r.name for r in a] == ["Old A", "New A", "Newest A"]
    assert a[1].valid_to == dt.datetime(2026, 3, 7) and a[2].valid_to is None
    b = [r for r in rows if r.number == "B"]
    assert len(b) == 2  # unchanged station keeps its versions
    d = [r for r in rows if r.number == "D"]
    assert len(d) == 1 and d[0].bike_stands is None and d[0].valid_to is None
    assert len({r.version_id for r in rows}) == len(rows)
    second = merge_into_register(spark, rd, root)
    assert latest_register_path(spark, root) == second
    again = spark.read.schema(CATALOG_SCHEMA).parquet(second)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
