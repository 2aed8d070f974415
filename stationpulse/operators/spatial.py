"""Spatial jobs over one position per station: nearest neighbours, grid
density, town centroids and k-means clusters."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.numbers import DECIMAL_TEXT, decimal_value
from stationpulse.functions.ratios import open_only_ratio
from stationpulse.session import shared_dir
from stationpulse.sources.readings import distinct_readings, station_series

EARTH_RADIUS_KM = 6371.0088
# Edges of the cubes that the neighbour search can use, each four times the one
# before. The last ones all touch each other, wherever on the globe they are.
_EDGES_KM = [0.05 * 4 ** i for i in range(10)]


def _cubes(positions: DataFrame, edge_km: Column | float) -> DataFrame:
    """Adds ``x``, ``y`` and ``z``, the cube with edges of that length in which a
    position lies in space. A straight line is never longer than the way over
    the ground, so positions that are closer than an edge lie in touching cubes,
    on any part of the globe."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return positions.select("*", *(F.floor(axis * EARTH_RADIUS_KM / edge_km).alias(name) for name, axis in axes.items()))


def _touching(cubes: DataFrame) -> DataFrame:
    """Each row once for its own cube and for each of the 26 around it."""
    steps = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    for name in "xyz":
        cubes = cubes.withColumn("step", F.explode(steps)).withColumn(name, F.col(name) + F.col("step")).drop("step")
    return cubes


def _first_edge(candidates: DataFrame, k: int) -> int:
    """The largest edge at which a station shares its cube with about ``k``
    others on average: it suits where most stations are, wherever a few stand
    far away. One aggregate over the stations."""
    edges = F.posexplode(F.array(*map(F.lit, _EDGES_KM))).alias("i", "edge")
    shared = (_cubes(candidates.select("lat", "lng", edges), F.col("edge")).groupBy("i", "x", "y", "z").count()
              .groupBy("i").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("mean")))
    return shared.where(F.col("mean") <= k + 1).agg(F.coalesce(F.max("i"), F.lit(0))).first()[0]


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371.0088 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def station_positions(readings: DataFrame, materialize: bool = False) -> DataFrame:
    """One position and town per station: its most frequent usable
    (lat, lng) text pair (ties to the smaller texts) and its most frequent
    town (ties to the smaller name), with its reading count. A position is
    usable when both texts are decimal numbers and not both 0.

    The readings are reduced once to counts per (station, lat, lng, town),
    a station-sized table; with ``materialize`` it is checkpointed so the
    three summaries below read it instead of scanning the readings three
    times."""
    combos = (distinct_readings(readings, "number", "lat", "lng", "commune")
              .groupBy("number", "lat", "lng", "commune").agg(F.count(F.lit(1)).alias("n")))
    if materialize:
        shared_dir(readings.sparkSession)
        combos = combos.checkpoint()
    usable = (F.col("lat").rlike(DECIMAL_TEXT) & F.col("lng").rlike(DECIMAL_TEXT)
              & ~((decimal_value("lat") == 0) & (decimal_value("lng") == 0)))
    pos = (combos.where(usable).groupBy("number", "lat", "lng").agg(F.sum("n").alias("n"))
           .groupBy("number").agg(F.min(F.struct((-F.col("n")).alias("neg"), "lat", "lng")).alias("p"))
           .select("number", decimal_value("p.lat").alias("lat"), decimal_value("p.lng").alias("lng")))
    town = (combos.where(F.col("commune").isNotNull()).groupBy("number", "commune")
            .agg(F.sum("n").alias("n"))
            .groupBy("number").agg(F.min(F.struct((-F.col("n")).alias("neg"), "commune")).alias("c"))
            .select("number", F.col("c.commune").alias("commune")))
    counts = combos.groupBy("number").agg(F.sum("n").cast("bigint").alias("readings"))
    return (pos.join(town, "number", "left").join(counts, "number")
            .select("number", "lat", "lng", "commune", "readings"))


def nearest_stations(positions: DataFrame, k: int = 3) -> DataFrame:
    """For each station, its ``k`` nearest other stations by great-circle
    distance (ties to the smaller number), exactly and without comparing
    all pairs.

    Each round compares the stations not yet settled with those in touching
    cubes. A station is settled when its k-th neighbour is no further than a
    cube's edge, since all others are; the rest moves on to cubes four times as
    wide. Stations sharing one exact position are reduced to their ``k + 1``
    smallest numbers on the candidate side, since no other member can rank among
    anyone's k nearest, which keeps a crowded spot from turning into a quadratic
    join. The unsettled stations are checkpointed after each round
    (station-sized), so a round never recomputes the earlier ones."""
    pending = positions.select("number", "lat", "lng")
    same_spot = Window.partitionBy("lat", "lng").orderBy("number")
    candidates = pending.withColumn("spot_rank", F.row_number().over(same_spot)).where(F.col("spot_rank") <= k + 1).drop("spot_rank")
    settled = []
    for edge in _EDGES_KM[_first_edge(candidates, k):]:
        near = _pairs(pending, candidates, edge)
        of_station = Window.partitionBy("number")
        ranked = (near.withColumn("rank", F.row_number().over(of_station.orderBy("distance_km", "neighbour")))
                  .where(F.col("rank") <= k)
                  .withColumn("done", (F.count(F.lit(1)).over(of_station) == k) & (F.max("distance_km").over(of_station) <= edge)))
        # In the widest cubes a station has met all others.
        done = F.lit(True) if edge == _EDGES_KM[-1] else F.col("done")
        settled.append(ranked.where(done).select("number", "rank", "neighbour", "distance_km"))
        if edge == _EDGES_KM[-1]:
            break
        pending = pending.join(settled[-1].select("number").distinct(), "number", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled)


def _pairs(asking: DataFrame, candidates: DataFrame, edge_km: float) -> DataFrame:
    """Distances between different stations in touching cubes."""
    around = _touching(_cubes(asking.select("number", "lat", "lng"), edge_km * (1 + 1e-9)))
    others = _cubes(candidates.select(F.col("number").alias("neighbour"), "lat", "lng"), edge_km * (1 + 1e-9)).select(
        "x", "y", "z", "neighbour", F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"))
    distance = haversine_km(F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng"))
    return (around.join(others, ["x", "y", "z"]).where(F.col("number") != F.col("neighbour"))
            .select("number", "neighbour", distance.alias("distance_km")))


def nearest_points(asking: np.ndarray, offering: np.ndarray, radius_km: float) -> np.ndarray:
    """For each row of ``asking`` the index of the nearest row of ``offering``, both
    x, y and z in km, or -1 if none is within the radius.

    A point looks in touching cubes, which get wider until its nearest neighbour is
    no further than an edge. The first cubes hold about two points of ``offering``,
    so the work does not grow with their density."""
    nearest, best = np.full(len(asking), -1), np.full(len(asking), np.inf)
    if not len(asking) or not len(offering):
        return nearest
    both = np.vstack((asking, offering))
    low, finest = both.min(axis=0), np.ptp(both, axis=0).max() / 2 ** 19
    edge = widest = max(radius_km, finest, 1e-6) * (1 + 1e-9)

    def cubes(points: np.ndarray) -> np.ndarray:
        # Numbers of cubes above each other are consecutive.
        return (np.floor((points - low) / edge).astype(np.int64) + 1) @ [1 << 40, 1 << 20, 1]

    while edge > 2 * max(finest, 1e-6) and 2 * len(np.unique(cubes(offering))) < len(offering):
        edge /= 2
    pending = np.arange(len(asking))
    while True:
        own, others = cubes(asking[pending]), cubes(offering)
        order = np.argsort(others)
        others = others[order]
        for column in (x * (1 << 40) + y * (1 << 20) for x in (-1, 0, 1) for y in (-1, 0, 1)):
            first = np.searchsorted(others, own + column - 1)
            count = np.searchsorted(others, own + column + 1, "right") - first
            starts = np.cumsum(count) - count
            who = np.repeat(pending, count)
            which = order[np.arange(len(who)) + np.repeat(first - starts, count)]
            distance = np.sqrt(((asking[who] - offering[which]) ** 2).sum(axis=1))
            before = best.copy()
            np.minimum.at(best, who, distance)
            closer = (distance == best[who]) & (distance < before[who])
            nearest[who[closer]] = which[closer]
        if edge >= widest:
            return np.where(best <= widest, nearest, -1)
        pending = pending[best[pending] > edge]
        edge = min(2 * edge, widest)


def _nearest_offers(snapshot: pd.DataFrame, radius_km: float) -> pd.DataFrame:
    """The empty stations of a snapshot, each with the position of the nearest
    station that has a bike."""
    empty = snapshot[~snapshot["offers"]]
    offers = snapshot.loc[snapshot["offers"], ["lat", "lng"]].drop_duplicates().to_numpy()

    def in_space(places: np.ndarray) -> np.ndarray:
        lat, lng = np.radians(places).T
        return EARTH_RADIUS_KM * np.column_stack((np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)))

    found = nearest_points(in_space(empty[["lat", "lng"]].to_numpy()), in_space(offers), radius_km)
    other = np.vstack((offers, [np.nan, np.nan]))[found]
    return empty[["number", "lat", "lng"]].assign(other_lat=other[:, 0], other_lng=other[:, 1])


def empty_station_alternatives(readings: DataFrame, positions: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """For riders at an empty station: how often another station within
    ``radius_km`` had a bike in the same snapshot, and how far the nearest such
    station was on average. One row per station with a position that was ever
    empty while open.

    Each snapshot's open stations meet in one group, where every empty one looks
    for its nearest. So no table holds the pairs of neighbours, whose number grows
    with the square of a town's stations."""
    bikes = decimal_value("available_bikes")
    open_stations = (station_series(readings, "fetched_at", "status", "available_bikes")
                     .where((F.col("status") == "OPEN") & ((bikes == 0) | (bikes >= 1)))
                     .select("number", "snapshot_id", (bikes >= 1).alias("offers"))
                     .join(positions.select("number", "lat", "lng"), "number"))
    found = open_stations.groupBy("snapshot_id").applyInPandas(
        lambda snapshot: _nearest_offers(snapshot, radius_km),
        "number string, lat double, lng double, other_lat double, other_lng double")
    away = haversine_km(F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng"))
    distance = F.when(F.col("other_lat").isNotNull() & (away <= radius_km), away)
    return (found.select("number", distance.alias("distance_km")).groupBy("number")
            .agg(F.count("*").alias("empty_readings"), F.count("distance_km").alias("with_alternative"),
                 F.avg("distance_km").alias("mean_distance_km")))


def station_grid_density(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Stations and mean open-only availability per cell of 0.01 degree.
    Ratios are first reduced to one (sum, count) row per station, so the
    join to positions is station-sized, not reading-sized."""
    per_station = (distinct_readings(readings, "number", "status",
                                     decimal_value("available_bikes").alias("b"),
                                     decimal_value("available_bike_stands").alias("f"))
                   .withColumn("ratio", open_only_ratio(F.col("status"), F.col("b"), F.col("f")))
                   .groupBy("number").agg(F.sum("ratio").alias("s"), F.count(F.lit(1)).alias("n")))
    cells = positions.select("number", F.floor(F.col("lat") * 100).cast("int").alias("cell_lat"),
                             F.floor(F.col("lng") * 100).cast("int").alias("cell_lng"))
    return (cells.join(per_station, "number", "left")
            .groupBy("cell_lat", "cell_lng")
            .agg(F.count(F.lit(1)).alias("stations"),
                 (F.sum("s") / F.sum("n") * F.lit(100.0)).alias("percent")))


def town_centroids(positions: DataFrame) -> DataFrame:
    """Per town: stations, mean position and the greatest distance from that
    centre to one of its stations."""
    named = positions.where(F.col("commune").isNotNull())
    centres = named.groupBy("commune").agg(F.count(F.lit(1)).alias("stations"),
                                           F.avg("lat").alias("c_lat"), F.avg("lng").alias("c_lng"))
    spread = (named.join(centres, "commune")
              .withColumn("d", haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("lat"), F.col("lng")))
              .groupBy("commune").agg(F.max("d").alias("max_km")))
    return (centres.join(spread, "commune")
            .select("commune", "stations", F.col("c_lat").alias("lat"), F.col("c_lng").alias("lng"),
                    "max_km"))


def _nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by Euclidean distance in degrees, ties to
    the lower index. The centres are k literals."""
    options = F.array(*[
        F.struct((F.pow(F.col("lat") - F.lit(a), 2) + F.pow(F.col("lng") - F.lit(b), 2)).alias("d"),
                 F.lit(j).alias("j"))
        for j, (a, b) in enumerate(centres)])
    return F.array_min(options)["j"]


def station_clusters(positions: DataFrame, k: int = 8, max_rounds: int = 10_000) -> DataFrame:
    """k-means (Lloyd's algorithm) on station positions.

    Initial centres are the positions of the k stations with the smallest
    numbers. Each round is one aggregate over the stations that returns the k
    new centres and the number of changed assignments; only those k rows
    reach the driver. The loop ends when no assignment changes, which Lloyd's
    algorithm always reaches; ``max_rounds`` only guards against a bug. The
    station table is checkpointed once so each round reads it directly."""
    pts = positions.select("number", "lat", "lng").checkpoint()
    init = pts.orderBy("number").limit(k).collect()
    centres = [(r["lat"], r["lng"]) for r in init]
    if not centres:
        return pts.select("number", F.lit(None).cast("int").alias("cluster"),
                          F.lit(None).cast("double").alias("centre_lat"),
                          F.lit(None).cast("double").alias("centre_lng"))
    previous: list[tuple[float, float]] | None = None
    for _ in range(max_rounds):
        assign = _nearest_centre(centres)
        changed = (assign != _nearest_centre(previous)) if previous else F.lit(True)
        rows = (pts.groupBy(assign.alias("cluster"))
                .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
                     F.sum(F.when(changed, 1).otherwise(0)).alias("changed"))
                .collect())
        moved = list(centres)
        for r in rows:
            moved[r["cluster"]] = (r["lat"], r["lng"])
        if previous is not None and sum(r["changed"] for r in rows) == 0:
            break
        previous, centres = centres, moved
    else:
        raise RuntimeError("k-means did not converge")
    final = _nearest_centre(centres)
    lat_arr = F.array(*[F.lit(a) for a, _ in centres])
    lng_arr = F.array(*[F.lit(b) for _, b in centres])
    return pts.select("number", final.cast("int").alias("cluster")).select(
        "number", "cluster", F.element_at(lat_arr, F.col("cluster") + 1).alias("centre_lat"),
        F.element_at(lng_arr, F.col("cluster") + 1).alias("centre_lng"))

