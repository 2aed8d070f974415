"""Copies of readings, on rows made up for the test: only ids and copies are
shuffled, and only the latest readings are compared."""

import datetime as dt

import pytest
from stationpulse.operators.catalog import catalog_drift, latest_readings
from stationpulse.operators.stations import stations_typed
from stationpulse.session import unsorted_partitions
from stationpulse.sources import readings as source
from stationpulse.sources.catalog import CATALOG_SCHEMA

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _readings(spark, folder, ids, **values):
    rows = [{"reading_id": i, "snapshot_id": i // 3, "fetched_at": NOON + dt.timedelta(minutes=i // 3), "received_at": NOON, "number": str(i % 4),
             "name": f"Station {i % 4}", "commune": "Lyon", "available_bikes": str(i)} | values for i in ids]
    (spark.createDataFrame([tuple(row.get(f) for f in source.READINGS_SCHEMA.names) for row in rows], source.READINGS_SCHEMA)
     .write.parquet(f"{folder}/readings"))
    return source.read_readings(spark, f"{folder}/readings")


def _shuffled_columns(df):
    """The columns of each shuffle, as the plan lists them."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    blocks = plan.split("\n\n")
    return [b for b in blocks if ") Exchange" in b.split("\n")[0]]


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_each_reading_once_whatever_shares_a_bit(spark, scratch, monkeypatch, bits):
    monkeypatch.setattr(source, "FILTER_BITS", bits)
    readings = _readings(spark, scratch, [*range(200), *range(0, 200, 7), 7])
    once, others = source.split_repeated(readings)
    single = {r.reading_id for r in once.collect()}
    assert single.isdisjoint(range(0, 200, 7)) and once.count() == len(single)
    assert single | {r.reading_id for r in others.collect()} == set(range(200))
    wide = source.distinct_wide_readings(readings, *readings.columns)
    assert sorted(wide.collect()) == sorted(readings.distinct().collect())


def test_ids_already_stored_count_as_repeated(spark, scratch):
    readings = _readings(spark, scratch, range(20))
    once, others = source.split_repeated(readings, readings.where("reading_id < 5"))
    assert sorted(r.reading_id for r in others.collect()) == [0, 1, 2, 3, 4]
    assert once.count() == 15


def test_typed_stations_shuffle_only_ids_and_copies(spark, scratch):
    typed = stations_typed(_readings(spark, scratch, [*range(20), 3, 3]))
    wide = [b for b in _shuffled_columns(typed) if "address" in b]
    assert len(wide) == 1 and "LeftSemi" in typed._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.reading_id for r in typed.collect()) == list(range(20))


def test_only_latest_readings_enter_the_aggregate_over_whole_rows(spark, scratch):
    readings = _readings(spark, scratch, [*range(20), 19])
    latest = latest_readings(readings, "available_bikes")
    assert "LeftSemi" in latest._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.number, r.available_bikes) for r in latest.collect()) == [("0", "16"), ("1", "17"), ("2", "18"), ("3", "19")]


def test_tables_partitioned_by_few_values_are_written_unsorted(spark, scratch):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    with pytest.raises(ZeroDivisionError), unsorted_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
        spark.range(100).selectExpr("id", "id % 7 as part").write.partitionBy("part").parquet(f"{scratch}/table")
        1 / 0
    assert spark.conf.get(key) == before
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/table").select("id", "part").collect()) == [(i, i % 7) for i in range(100)]


def test_the_last_received_reading_of_the_latest_fetch_is_compared_with_the_register(spark, scratch):
    early = _readings(spark, f"{scratch}/early", [8], number="1", name="Old", fetched_at=NOON, received_at=NOON + dt.timedelta(hours=9))
    first = _readings(spark, f"{scratch}/first", [7], number="1", name="Wrong", fetched_at=NOON + dt.timedelta(hours=1))
    last = _readings(spark, f"{scratch}/last", [5, 5], number="1", name="New", fetched_at=NOON + dt.timedelta(hours=1), received_at=NOON + dt.timedelta(hours=2))
    version = {"version_id": 1, "number": "1", "name": "Old", "address": "a", "commune": "Lyon", "valid_from": NOON}
    register = spark.createDataFrame([tuple(version.get(f) for f in CATALOG_SCHEMA.names)], CATALOG_SCHEMA)
    drift = catalog_drift(early.unionByName(first).unionByName(last), register)
    assert [tuple(r) for r in drift.collect()] == [("1", "name", "Old", "New")]
    assert "LeftSemi" in drift._jdf.queryExecution().executedPlan().toString()
