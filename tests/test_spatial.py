"""Spatial jobs against brute force on made-up positions."""

import math
import random

import numpy as np

from stationpulse.operators import spatial as sp
from stationpulse.sources.readings import READINGS_SCHEMA

R = 6371.0088


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def test_neighbours_across_the_180th_meridian_and_at_the_poles(spark):
    pts = [("A", 10.0, 179.999), ("B", 10.0, -179.999), ("C", 10.0, 179.9), ("D", 89.999, 0.0), ("E", 89.999, 180.0), ("F", 80.0, 0.0)]
    df = spark.createDataFrame(pts, "number string, lat double, lng double")
    nearest = {r.number: r.neighbour for r in sp.nearest_stations(df, k=1).collect()}
    assert nearest == {"A": "B", "B": "A", "C": "A", "D": "E", "E": "D", "F": "D"}


def test_nearest_matches_brute_force(spark):
    random.seed(7)
    pts = [(f"S{i:03d}", 45.7 + random.random() * 0.1, 4.8 + random.random() * 0.1) for i in range(60)]
    pts += [("S900", 45.75, 4.85), ("S901", 45.75, 4.85), ("S902", 45.75, 4.85), ("S903", 45.75, 4.85)]
    pts += [("S950", 48.85, 2.35), ("S951", -33.9, 151.2)]
    df = spark.createDataFrame(pts, "number string, lat double, lng double")
    got = sorted((r.number, r.rank, r.neighbour, r.distance_km)
                 for r in sp.nearest_stations(df, k=3).collect())
    want = []
    for n, la, ln in pts:
        d = sorted((hav((la, ln), (b, c)), m) for m, b, c in pts if m != n)
        want += [(n, i + 1, m, dist) for i, (dist, m) in enumerate(d[:3])]
    want.sort()
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(math.isclose(g[3], w[3], abs_tol=1e-9) for g, w in zip(got, want))


def test_kmeans_matches_lloyd(spark):
    rng = np.random.default_rng(3)
    pts = [(f"{i:03d}", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(80, 2)))]
    df = spark.createDataFrame(pts, "number string, lat double, lng double")
    got = {r.number: r.cluster for r in sp.station_clusters(df, k=4).collect()}
    xy = np.array([[p[1], p[2]] for p in pts])
    centres = xy[:4].copy()
    assign = None
    while True:
        d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(4):
            if (assign == j).any():
                centres[j] = xy[assign == j].mean(axis=0)
    assert got == {p[0]: int(a) for p, a in zip(pts, assign)}
