"""Days on which a station's usual availability moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stationpulse.operators.quality import station_daily_stats

# Costs that differ by less are equal: the daily means are rounded themselves.
_EQUAL = 1e-9


def cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that the squared distances of its values from the
    mean of their stretch, plus ``penalty`` for each cut, add up to the least.

    Exact: from the end to the beginning, the best way to divide what follows is
    known for every place. Of equal costs the fewest cuts win, then the earliest."""
    n = len(values)
    sums = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values * values)))
    # What the days from a place on cost, with the cut before them; nothing at the end.
    cost, count, following = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        total = sums[ends] - sums[start]
        costs = squares[ends] - squares[start] - total * total / (ends - start) + cost[ends]
        best = np.flatnonzero(costs <= costs.min() + _EQUAL)
        end = ends[best[np.argmin(count[ends[best]])]]
        following[start], cost[start], count[start] = end, costs[end - start - 1] + penalty, count[end] + 1
    found, place = [], 0
    while n and following[place] < n:
        place = int(following[place])
        found.append(place)
    return found


def station_level_shifts(readings: DataFrame, penalty: float = 0.1) -> DataFrame:
    """For each station, the first days of new levels of its daily mean
    availability, with the mean of the days since the shift before and that of the
    days until the next one. A greater ``penalty`` finds fewer shifts. Days
    without readings are skipped. A task holds one value a day of a station."""
    def shifts(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("day")
        values = station["mean_ratio"].to_numpy()
        found = cuts(values, penalty)
        means = np.array([part.mean() for part in np.split(values, found)])
        return pd.DataFrame({"number": station["number"].iloc[0], "day": station["day"].iloc[found],
                             "level_before": means[:-1], "level_after": means[1:]})

    return station_daily_stats(readings).select("number", "day", "mean_ratio").groupBy("number").applyInPandas(
        shifts, "number string, day date, level_before double, level_after double")
