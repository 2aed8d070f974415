"""Similar stations against correlations of all pairs, with several blocks to a town."""

import datetime as dt

import numpy as np

from stationpulse.operators import similarity
from stationpulse.sources.readings import READINGS_SCHEMA


def test_blocks_find_what_all_pairs_find(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_STATIONS", 7)
    monkeypatch.setattr(similarity, "SLICE_SNAPSHOTS", 16)
    random, stations, snapshots = np.random.default_rng(2), 40, 70
    bikes = random.integers(0, 21, size=(stations, snapshots))
    bikes[5] = bikes[6] = bikes[30]  # ties
    bikes[7] = 10  # never changes
    seen = random.random((stations, snapshots)) < 0.92
    seen[8, 20:] = False  # too few snapshots
    noon, names = dt.datetime(2026, 3, 2), READINGS_SCHEMA.names
    rows = [{"reading_id": 1000 * i + s, "snapshot_id": 3 * s, "fetched_at": noon + dt.timedelta(minutes=s), "number": f"S{i}", "status": "OPEN",
             "available_bikes": str(bikes[i, s]), "available_bike_stands": str(20 - bikes[i, s])}
            for i in range(stations) for s in range(snapshots) if seen[i, s]]
    readings = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], READINGS_SCHEMA)
    town = lambda i: "A" if i < 30 or i == 30 else "B"
    positions = spark.createDataFrame([(f"S{i}", 1.0, 1.0, town(i), 1) for i in range(stations)], "number string, lat double, lng double, commune string, readings long")

    expected = {}
    for i in range(stations):
        found = []
        for j in range(stations):
            both = seen[i] & seen[j]
            if i != j and town(i) == town(j) and both.sum() >= 50 and np.ptp(bikes[i][both]) and np.ptp(bikes[j][both]):
                found.append((-round(np.corrcoef(bikes[i][both], bikes[j][both])[0, 1], 10), f"S{j}", int(both.sum())))
        for rank, (r, other, common) in enumerate(sorted(found)[:5], 1):
            expected[f"S{i}", rank] = (other, common, -r)
    actual = {(r.number, r["rank"]): (r.other, r.common, round(r.correlation, 10)) for r in similarity.station_similarity(readings, positions).collect()}
    assert actual == expected


def test_blocks_are_as_small_as_their_readings_require(spark, monkeypatch):
    random, names = np.random.default_rng(3), READINGS_SCHEMA.names
    rows = [{"reading_id": 100 * i + s, "snapshot_id": s, "fetched_at": dt.datetime(2026, 3, 2) + dt.timedelta(minutes=s), "number": f"S{i}",
             "status": "OPEN", "available_bikes": str(random.integers(0, 9)), "available_bike_stands": "5"} for i in range(12) for s in range(60)]
    readings = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], READINGS_SCHEMA)
    positions = spark.createDataFrame([(f"S{i}", "A", 60) for i in range(12)], "number string, commune string, readings long")
    found = lambda: sorted((r.number, r["rank"], r.other, round(r.correlation, 10)) for r in similarity.station_similarity(readings, positions).collect())
    one_block = found()
    monkeypatch.setattr(similarity, "BLOCK_READINGS", 200)
    assert len(one_block) == 60 and found() == one_block
