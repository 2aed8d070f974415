"""Jobs on tables without a single reading give empty results, not errors."""

import pytest
from stationpulse.operators import quality as q
from stationpulse.operators.level_shifts import station_level_shifts
from stationpulse.operators.outlines import town_outlines
from stationpulse.operators.similarity import station_similarity
from stationpulse.sources.readings import READINGS_SCHEMA, STATION_FIELDS


def test_quality_report_lists_every_column_of_an_empty_table(spark):
    rows = q.reading_quality_report(spark.createDataFrame([], READINGS_SCHEMA)).collect()
    assert sorted(r.column_name for r in rows) == sorted(c for c in STATION_FIELDS if c != "number")
    assert all(set(r[1:]) == {0} for r in rows)
