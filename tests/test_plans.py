"""Plan shape and run-time settings: the headline job scans once with pruned
columns, no union and no Python, combines hot keys before shuffling and stays
in generated code; filters and SQL parameters are pushed down and bound; the
deduplicated-store setting and shuffle sizing work; the command-line runner
lists, runs and writes jobs."""

import importlib

import pytest


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_root):
    jobs = importlib.import_module("stationpulse.plans.availability")
    text = plan(jobs.availability_by_town(spark, f"{data_root}/sf0.001"))
    assert text.count("FileScan parquet") == 1
    assert "Union" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "ReadSchema: struct<reading_id:bigint,commune:string,status:string,available_bikes:string," in text
    for unused in ["last_update", "received_at", "address", "lat:", "zone"]:
        assert unused not in text


def test_filter_is_pushed_down(spark, data_root):
    stations = importlib.import_module("stationpulse.operators.stations")
    readings = importlib.import_module("stationpulse.plans.common").readings(spark, f"{data_root}/sf0.001")
    text = plan(stations.filter_town(readings, 'A"B; --'))
    assert 'PushedFilters: [IsNotNull(commune), EqualTo(commune,A"B; --)]' in text


def test_validation_moves_each_reading_once(spark, data_root):
    jobs = importlib.import_module("stationpulse.plans.quality")
    readings = importlib.import_module("stationpulse.plans.common").readings(spark, f"{data_root}/sf0.001")
    validated = jobs.validated_by_day(readings)
    # Neither finding copies nor gathering the rows of a day needs a shuffle of its own.
    assert plan(validated).count("Exchange") == 1
    assert validated.count() == readings.select("reading_id").distinct().count()


def test_hot_town_and_copies_are_combined_before_the_shuffle(spark):
    """A third of the rows in one town and one reading copied many times:
    both collapse in the map-side partial aggregates, and the result equals
    a brute-force mean. The rows are made up for the test."""
    import datetime as dt

    from stationpulse.operators.availability import availability_by_town
    from stationpulse.sources.readings import READINGS_SCHEMA

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def rec(rid, town, bikes):
        return (rid, 1, t0, t0, "1", "n", "a", "None", town, "1", "1", "OPEN", str(bikes), "4",
                "10", "Vert", "x", None)

    rows = [rec(i, "HOT", i % 5) for i in range(300)]
    rows += [rec(1000 + i, f"T{i % 7}", i % 3) for i in range(600)]
    rows += [rec(5000, "T1", 2)] * 300
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    result = availability_by_town(df)
    text = plan(result)
    assert "partial_avg" in text or "partial_sum" in text
    got = {r.town: r.percent for r in result.collect()}
    want = {}
    for rid, _, _, _, _, _, _, _, town, _, _, _, b, f, *_ in {r[0]: r for r in rows}.values():
        want.setdefault(town, []).append(int(b) / (int(b) + int(f)))
    assert set(got) == set(want)
    assert all(abs(got[t] - 100 * sum(v) / len(v)) < 1e-9 for t, v in want.items())


def test_shuffle_sizing_follows_the_input(spark, data_root):
    from stationpulse.session import input_bytes, size_shuffles

    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    size = input_bytes(spark, f"{data_root}/sf0.01")
    assert size > 0
    previous = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        assert size_shuffles(spark, 100 * 1024 ** 4) == 100_000
        spark.conf.unset(key)
        assert size_shuffles(spark, size) == 200
        assert size_shuffles(spark, 100 * 1024 ** 4) == 200
    finally:
        spark.conf.unset(key)
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        if previous:
            spark.conf.set(key, previous)


def test_sql_town_parameter_is_bound(spark):
    """A town holding quotes and SQL punctuation is matched literally."""
    import datetime as dt

    from stationpulse.operators.stations import town_stations_sql
    from stationpulse.sources.readings import READINGS_SCHEMA

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    odd = 'A"B\'; DROP VIEW stations; --'

    def rec(rid, town):
        return (rid, 1, t0, t0, "1", "n", "a", "None", town, "1", "1", "OPEN", "2", "2", "4", "Vert",
                "x", None)

    df = spark.createDataFrame([rec(1, odd), rec(2, "A"), rec(3, odd), rec(3, odd)], READINGS_SCHEMA)
    got = sorted(r.reading_id for r in town_stations_sql(spark, df, odd).collect())
    assert got == [1, 3]
    assert spark.catalog.tableExists("stations")


def test_flagship_expressions_stay_in_generated_code(spark, data_root):
    """After execution, every projection and aggregate of the headline job
    runs inside a whole-stage code generation stage."""
    jobs = importlib.import_module("stationpulse.plans.availability")
    df = jobs.availability_by_town(spark, f"{data_root}/sf0.001")
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    operators = [line.strip(" +-") for line in final.splitlines()
                 if "Project [" in line or "HashAggregate(" in line or "Filter " in line]
    assert operators
    assert all(op.startswith("*(") for op in operators), operators


def test_session_setting_declares_a_deduplicated_store(spark, data_root):
    from stationpulse.plans.common import DEDUPLICATED_SETTING, readings

    try:
        spark.conf.set(DEDUPLICATED_SETTING, "true")
        jobs = importlib.import_module("stationpulse.plans.availability")
        assert plan(jobs.availability_by_town(spark, f"{data_root}/sf0.001")).count("Exchange") == 2
        assert readings(spark, f"{data_root}/sf0.001").schema["reading_id"].metadata
    finally:
        spark.conf.unset(DEDUPLICATED_SETTING)
    assert not readings(spark, f"{data_root}/sf0.001").schema["reading_id"].metadata


def test_date_range_reaches_the_scan(spark, data_root):
    from stationpulse.plans.availability import merge_partial_means

    ranged = merge_partial_means(spark, f"{data_root}/sf0.001", start="2026-03-03", end="2026-03-04")
    assert "GreaterThanOrEqual(fetched_at" in ranged._jdf.queryExecution().executedPlan().toString()
    days = merge_partial_means(spark, f"{data_root}/sf0.001", start="2026-03-03", end="2026-03-03").agg({"n": "sum"}).first()[0]
    assert 0 < days < ranged.agg({"n": "sum"}).first()[0]
