"""Helpers for longer column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Computes ``value`` once for all its uses in an expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
