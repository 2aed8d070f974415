"""How long readings last, on series short enough to work out by hand."""

import datetime as dt

import pytest

from stationpulse.operators import series as se
from stationpulse.sources.readings import READINGS_SCHEMA

UTC = dt.timezone.utc


def readings(spark, *bikes_at):
    """One station's open readings with 20 stands: minutes after noon, bikes."""
    noon = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    rows = [{"reading_id": i, "snapshot_id": i, "fetched_at": noon + dt.timedelta(minutes=minute), "number": "1", "status": "OPEN",
             "available_bikes": str(bikes), "available_bike_stands": str(20 - bikes)} for i, (minute, bikes) in enumerate(bikes_at)]
    return spark.createDataFrame([tuple(row.get(f) for f in READINGS_SCHEMA.names) for row in rows], READINGS_SCHEMA)


@pytest.mark.parametrize("bikes_at, empty, observed", [
    ([(0, 0)], 0, 0), ([(0, 0), (10, 0)], 10, 10), ([(0, 0), (10, 4), (30, 0)], 10, 30), ([(0, 0), (500, 1)], 120, 120)])
def test_the_last_reading_lasts_no_time(spark, bikes_at, empty, observed):
    row = se.empty_minutes_per_station_day(readings(spark, *bikes_at)).first()
    assert (row.empty_minutes, row.observed_minutes) == (empty, observed)


def test_demand_is_lost_only_until_the_next_reading(spark):
    row = se.unmet_demand_by_station(readings(spark, (0, 5), (10, 0), (20, 0))).first()
    # Five bikes left in ten minutes, then the station was empty for ten.
    assert (row.empty_minutes, row.lost_rentals, row.full_minutes) == (10, 5, 0)
