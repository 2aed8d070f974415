"""Mending of readings, on rows made up for the test."""

import datetime as dt

from stationpulse.operators.repair import repaired_readings
from stationpulse.sources.readings import READINGS_SCHEMA

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def test_values_come_from_the_nearest_reading_before_else_after(spark):
    rows = [  # station, town, lat, lng, capacity
        ("1", None, "None", "4.0", "-1"), ("1", "Lyon", "45.0", "4.0", "20"), ("1", " ", "0", "0", "x"), ("1", "LYON", "46.0", "5.0", " 0 "),
        ("1", " Lyon ", "46.0", None, None), ("2", "None known", None, None, None), ("3", None, "0", "7.5", "9")]
    full = [{"reading_id": i, "snapshot_id": i, "fetched_at": NOON + dt.timedelta(minutes=i), "number": number, "commune": town, "lat": lat,
             "lng": lng, "bike_stands": stands} for i, (number, town, lat, lng, stands) in enumerate(rows)]
    readings = spark.createDataFrame([tuple(row.get(f) for f in READINGS_SCHEMA.names) for row in full * 2], READINGS_SCHEMA)
    repaired = repaired_readings(readings)
    assert repaired.columns == [*READINGS_SCHEMA.names, "town", "position", "capacity", "mended"]
    found = [(r.town, r.position and tuple(r.position), r.capacity, r.mended) for r in repaired.orderBy("reading_id").collect()]
    assert found == [
        ("Lyon", (45, 4), 20, True), ("Lyon", (45, 4), 20, False), ("Lyon", (45, 4), 20, True), ("Lyon", (46, 5), 0, True),
        ("Lyon", (46, 5), 0, True), ("None known", None, None, False), (None, (0, 7.5), 9, False)]
