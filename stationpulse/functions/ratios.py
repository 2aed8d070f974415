"""The two availability ratio rules.

A station's availability ratio is ``bikes / (bikes + free stands)``; stands
out of service are left out on purpose. Two rules decide when the ratio is
scored 0 instead:

- ``open_only``: only readings whose status is exactly ``OPEN`` with both
  counts usable and a positive total are divided; everything else is 0.
- ``not_closed``: readings whose status is exactly ``CLOSED`` are 0; all other
  statuses (null, ``open``, ``UNKNOWN``) divide when both counts are usable and
  the total is not 0, even a negative one.

Both keep the zero-scored readings in the denominator of any mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES = ("open_only", "not_closed")


def open_only_ratio(status: Column, bikes: Column, free: Column) -> Column:
    total = bikes + free
    usable = bikes.isNotNull() & free.isNotNull()
    return (F.when((status == F.lit("OPEN")) & usable & (total > 0), bikes / total)
            .otherwise(F.lit(0.0)))


def not_closed_ratio(status: Column, bikes: Column, free: Column) -> Column:
    total = bikes + free
    usable = bikes.isNotNull() & free.isNotNull()
    closed = status.eqNullSafe(F.lit("CLOSED"))
    return (F.when(closed, F.lit(0.0))
            .when(usable & (total != 0), bikes / total)
            .otherwise(F.lit(0.0)))


def ratio(rule: str, status: Column, bikes: Column, free: Column) -> Column:
    """The ratio under a named rule."""
    if rule == "open_only":
        return open_only_ratio(status, bikes, free)
    if rule == "not_closed":
        return not_closed_ratio(status, bikes, free)
    raise ValueError(f"unknown ratio rule {rule!r}; expected one of {RULES}")
