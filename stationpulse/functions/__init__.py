"""Column expressions shared by the jobs. Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation."""

from stationpulse.functions.numbers import (
    decimal_value,
    integer_value,
    is_decimal_text,
)
from stationpulse.functions.ratios import not_closed_ratio, open_only_ratio
from stationpulse.functions.times import (
    utc_date,
    utc_hour,
    utc_hour_start,
    parse_feed_time,
)

__all__ = [
    "decimal_value",
    "integer_value",
    "is_decimal_text",
    "not_closed_ratio",
    "open_only_ratio",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "parse_feed_time",
]
