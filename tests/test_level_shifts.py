"""Level shifts against all ways to cut short series, and planted ones."""

import datetime as dt
import itertools
import random
from fractions import Fraction

import numpy as np

from stationpulse.operators.level_shifts import cuts, station_level_shifts
from stationpulse.sources.readings import READINGS_SCHEMA


def best_of_all(values, penalty):
    def cost(places):
        parts = [values[a:b] for a, b in zip((0, *places), (*places, len(values)))]
        return sum(sum((v - sum(part) / len(part)) ** 2 for v in part) for part in parts) + penalty * len(places)

    choices = (c for k in range(len(values)) for c in itertools.combinations(range(1, len(values)), k))
    return list(min(choices, key=lambda c: (cost(c), len(c), c)))


def test_cuts_equal_an_exhaustive_search():
    random.seed(11)
    for _ in range(150):
        values = [Fraction(random.randrange(5), 4) for _ in range(random.randrange(1, 9))]
        penalty = Fraction(random.randrange(1, 9), 16)
        assert cuts(np.array(values, dtype=float), float(penalty)) == best_of_all(values, penalty)


def test_a_greater_penalty_never_gives_more_cuts():
    values = np.random.default_rng(2).random(120)
    counts = [len(cuts(values, penalty)) for penalty in (0.01, 0.05, 0.1, 0.5, 2)]
    assert counts == sorted(counts, reverse=True)
    assert counts[0] > counts[-1]


def test_planted_shifts_are_found(spark):
    noon = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = []
    for day in [d for d in range(30) if d != 12]:  # one day without readings
        for number, bikes in (("moved", 16 if day < 10 else 4 if day < 20 else 10), ("steady", 8 + day % 2)):
            rows.append({"reading_id": len(rows), "snapshot_id": day, "fetched_at": noon + dt.timedelta(days=day), "number": number,
                         "status": "OPEN", "available_bikes": str(bikes), "available_bike_stands": str(20 - bikes)})
    readings = spark.createDataFrame([tuple(row.get(f) for f in READINGS_SCHEMA.names) for row in rows * 2], READINGS_SCHEMA)
    found = [(r.number, r.day, round(r.level_before, 9), round(r.level_after, 9)) for r in station_level_shifts(readings).orderBy("day").collect()]
    assert found == [("moved", dt.date(2026, 3, 11), 0.8, 0.2), ("moved", dt.date(2026, 3, 21), 0.2, 0.5)]
