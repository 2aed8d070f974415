"""Town outlines against a search over all pairs of points, on made-up positions."""

import random
from fractions import Fraction

from stationpulse.operators.outlines import corners, town_outlines


def is_corner(point, points):
    """A point is a corner when a line through it and another point has all
    others on one side, and none of those on the line lie beyond it."""
    others = [(Fraction(x) - Fraction(point[0]), Fraction(y) - Fraction(point[1])) for x, y in set(points) - {point}]
    return not others or any(
        all(ax * by - ay * bx > 0 or (ax * by == ay * bx and ax * bx + ay * by > 0) for bx, by in others)
        for ax, ay in others)


def test_corners_equal_brute_force():
    random.seed(3)
    for size in [1, 2, 3, 5, 20, 60] * 10:
        points = [(random.randrange(8) / 10, random.randrange(8) / 10) for _ in range(size)]
        found = corners(points)
        assert sorted(found) == sorted(p for p in set(points) if is_corner(p, points))
        assert found[0] == min(points)
        area = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(found, found[1:] + found[:1]))
        assert len(found) < 3 or area > 0  # counter-clockwise


def test_points_that_rounding_would_put_on_a_line():
    a, b, c = (0.0, 0.0), (0.5, 0.5 - 2 ** -54), (1.0, 1.0)
    assert corners([a, b, c]) == [a, b, c]
    assert corners([a, (0.5, 0.5), c]) == [a, c]


def test_outlines_merge_over_tasks(spark):
    random.seed(5)
    square = [("Big", float(x), float(y)) for x, y in [(0, 0), (9, 0), (9, 9), (0, 9)]]
    inside = [("Big", 1 + random.random() * 7, 1 + random.random() * 7) for _ in range(2000)]
    rows = square + inside + [("Line", 1.0, 1.0), ("Line", 2.0, 2.0), ("Line", 3.0, 3.0), ("Spot", 5.0, 6.0), ("Spot", 5.0, 6.0), (None, 50.0, 50.0)]
    random.shuffle(rows)
    positions = spark.createDataFrame([(town, lat, lng) for town, lng, lat in rows], "commune string, lat double, lng double")
    found = [tuple(r) for r in town_outlines(positions.repartition(7)).orderBy("commune", "corner").collect()]
    assert found == [("Big", 1, 0, 0), ("Big", 2, 0, 9), ("Big", 3, 9, 9), ("Big", 4, 9, 0),
                     ("Line", 1, 1, 1), ("Line", 2, 3, 3), ("Spot", 1, 6, 5)]
