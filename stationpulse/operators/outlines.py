"""Outlines of towns: the smallest convex polygon around each town's stations.

The outline of a town is the outline of the corners of its parts. So each task
first reduces the stations that it reads to the corners around them, and only
those corners meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame

Point = tuple[float, float]


def _turns_left(a: Point, b: Point, c: Point) -> bool:
    """Whether the way from ``a`` over ``b`` to ``c`` turns left, judged exactly."""
    one, other = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(one - other) > 1e-15 * (abs(one) + abs(other)):  # beyond what rounding can do
        return one > other
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, point) for point in (a, b, c))
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)


def corners(points: list[Point]) -> list[Point]:
    """The corners around points, counter-clockwise from the smallest one. Points
    on a straight line between two corners are none."""
    ordered = sorted(set(points))
    found: list[Point] = []
    for way in (ordered, ordered[::-1]):  # below the points, and back above them
        side: list[Point] = []
        for point in way:
            while len(side) > 1 and not _turns_left(side[-2], side[-1], point):
                side.pop()
            side.append(point)
        found += side[:-1]
    return found or ordered


def _around(town: pd.DataFrame) -> pd.DataFrame:
    found = corners(list(zip(town["lng"], town["lat"])))
    return pd.DataFrame({"commune": town["commune"].iloc[0], "corner": range(1, len(found) + 1),
                         "lat": [lat for _, lat in found], "lng": [lng for lng, _ in found]})


def _of_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, town in frame.groupby("commune"):
            yield _around(town)


def town_outlines(positions: DataFrame) -> DataFrame:
    """The corners of each town's outline, in the plane of ``lng`` and ``lat``,
    counted counter-clockwise from the one with the smallest ``lng`` (then
    ``lat``). Stations without a town are left out; a town at one place has one
    corner, and one along a straight line has two."""
    schema = "commune string, corner int, lat double, lng double"
    parts = positions.where("commune is not null").select("commune", "lat", "lng").mapInPandas(_of_parts, schema)
    return parts.groupBy("commune").applyInPandas(_around, schema)
