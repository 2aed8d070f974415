"""Stations whose availability moves alike.

The correlations of a town's stations form a matrix. Its stations are dealt
into blocks, and each pair of blocks is one task, which returns the best few
of each of its stations; so no task holds a large town, and no table holds all
pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.numbers import decimal_value
from stationpulse.functions.ratios import open_only_ratio
from stationpulse.sources.readings import station_series

#: Stations and readings of a block, and snapshots that a task multiplies at a
#: time. A series is copied once for each block of its town, so blocks are large.
BLOCK_STATIONS = 500
BLOCK_READINGS = 1_000_000
SLICE_SNAPSHOTS = 4096
#: Correlations that agree in so many decimals are a tie.
DECIMALS = 12


def station_similarity(readings: DataFrame, positions: DataFrame, best: int = 5, min_common: int = 50) -> DataFrame:
    """For each station the ``best`` others of its town (see
    :func:`stationpulse.operators.spatial.station_positions`) whose open-only
    ratio correlates most with its own, over the snapshots that both have:
    ``number``, ``rank``, ``other``, ``correlation`` and ``common``. Pairs with
    fewer than ``min_common`` snapshots, or where one ratio never changes, are
    left out. Ties go to the smaller number."""
    ratio = open_only_ratio(F.col("status"), decimal_value("available_bikes"), decimal_value("available_bike_stands"))
    series = (station_series(readings, "fetched_at", "status", "available_bikes", "available_bike_stands")
              .groupBy("number").agg(F.collect_list(F.struct("snapshot_id", ratio.alias("ratio"))).alias("series"))
              .select("number", F.col("series.snapshot_id").alias("snapshots"), F.col("series.ratio").alias("ratios")))

    towns = positions.where(F.col("commune").isNotNull()).select("number", F.col("commune").alias("town"), "readings")
    needed = F.greatest(F.count("*") / BLOCK_STATIONS, F.sum("readings") / BLOCK_READINGS)
    blocks = towns.groupBy("town").agg(F.ceil(needed).cast("int").alias("blocks"))
    dealt = (towns.join(blocks, "town").withColumn("own", F.pmod(F.xxhash64("number"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("number", "town", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    found = dealt.join(series, "number").groupBy("town", "i", "j").applyInPandas(
        lambda stations: correlate(stations, best, min_common), "number string, other string, correlation double, common long")
    order = Window.partitionBy("number").orderBy(F.round("correlation", DECIMALS).desc(), "other")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("number", "rank", "other", "correlation", "common"))


def correlate(stations: pd.DataFrame, best: int, min_common: int) -> pd.DataFrame:
    """The ``best`` partners of each station among those of the other block, or
    of the same one if there is only one."""
    one_block = (stations["i"] == stations["j"]).all()
    numbers = stations["number"].to_numpy()
    left = np.flatnonzero(stations["own"] == stations["i"])
    right = left if one_block else np.flatnonzero(stations["own"] == stations["j"])
    ids, ratios = list(stations["snapshots"]), list(stations["ratios"])
    snapshots = np.unique(np.concatenate(ids))

    n, x, y, xx, yy, xy = np.zeros((6, len(left), len(right)))
    for a in range(0, len(snapshots), SLICE_SNAPSHOTS):
        values, present = _columns(ids, ratios, snapshots[a:a + SLICE_SNAPSHOTS])
        (v, p), (w, q) = (values[left], present[left]), (values[right], present[right])
        n += p @ q.T
        x += v @ q.T
        y += p @ w.T
        xx += v ** 2 @ q.T
        yy += p @ (w ** 2).T
        xy += v @ w.T
    spread_x, spread_y = n * xx - x ** 2, n * yy - y ** 2
    usable = (n >= min_common) & (spread_x > 0) & (spread_y > 0)
    if one_block:
        np.fill_diagonal(usable, False)
    correlation = np.where(usable, (n * xy - x * y) / np.sqrt(np.where(usable, spread_x * spread_y, 1)), -np.inf)
    # A ratio that hardly changes leaves little but rounding errors in these sums.
    for i, j in np.argwhere(usable & (np.minimum(spread_x, spread_y) < 1e-5 * n ** 2)):
        correlation[i, j] = _exactly(ids, ratios, left[i], right[j])

    result = []
    for own, others, matrix in ((left, right, correlation), *(() if one_block else ((right, left, correlation.T),))):
        for i, row in zip(own, matrix):
            least = np.partition(row, -best)[-best] if len(row) > best else -np.inf
            partners = np.flatnonzero(np.isfinite(row) & (row >= least - 10.0 ** (1 - DECIMALS)))
            order = sorted(partners, key=lambda j: (-round(row[j], DECIMALS), numbers[others[j]]))[:best]
            common = n if own is left else n.T
            result += [(numbers[i], numbers[others[j]], row[j], int(common[np.flatnonzero(own == i)[0], j])) for j in order]
    return pd.DataFrame(result, columns=["number", "other", "correlation", "common"])


def _columns(ids: list[np.ndarray], ratios: list[np.ndarray], snapshots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stations' ratios at some snapshots, and where they have one."""
    values, present = np.zeros((2, len(ids), len(snapshots)))
    for k, (own, ratio) in enumerate(zip(ids, ratios)):
        within = (own >= snapshots[0]) & (own <= snapshots[-1])
        at = np.searchsorted(snapshots, own[within])
        values[k, at], present[k, at] = ratio[within], 1
    return values, present


def _exactly(ids: list[np.ndarray], ratios: list[np.ndarray], a: int, b: int) -> float:
    """The correlation of two stations, from their differences to the mean."""
    _, i, j = np.intersect1d(ids[a], ids[b], return_indices=True)
    x, y = ratios[a][i], ratios[b][j]
    if x.min() == x.max() or y.min() == y.max():
        return -np.inf
    x, y = x - x.mean(), y - y.mean()
    return float((x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum()))
