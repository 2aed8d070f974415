"""Column expressions on small hand-built rows, including odd ones."""

import datetime as dt
from pyspark.sql import functions as F
from stationpulse.functions.numbers import decimal_value, integer_value
from stationpulse.functions.ratios import not_closed_ratio, open_only_ratio
from stationpulse.functions.times import feed_time_label, parse_feed_time, timestamp_label, utc_date


def test_number_parsing(spark):
    texts = ["12", " 7", "-1", "1.5", "3.0", "None", "", None, "1,5", "1.", ".5", "+4", "7 ", "1e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", decimal_value("t").alias("d"), integer_value("t").alias("i")).collect()
    got = {r.t: (r.d, r.i) for r in rows}
    assert got["12"] == (12.0, 12)
    assert got[" 7"] == (7.0, 7)
    assert got["-1"] == (-1.0, -1)
    assert got["1.5"] == (1.5, None)
    assert got["3.0"] == (3.0, None)
    assert got["+4"] == (4.0, 4)
    assert got["7 "] == (7.0, 7)
    for bad in ["None", "", None, "1,5", "1.", ".5", "1e3"]:
        assert got[bad] == (None, None), bad


# (town, status, bikes, free, open_only, not_closed)
RATIO_CASES = [
    ("MARVELLE 2 ÈME", "OPEN", "5", "15", 0.25, 0.25),
    ("MARVELLE 2 ÈME", "OPEN", "6", "2", 0.75, 0.75),
    ("MARVELLE 2 ÈME", "CLOSED", "9", "1", 0.0, 0.0),
    ("PONT", "OPEN", "0", "0", 0.0, 0.0),
    ("X", "UNKNOWN", "1", "3", 0.0, 0.25),
    ("X", "open", "1", "3", 0.0, 0.25),
    ("X", None, "1", "3", 0.0, 0.25),
    ("X", "OPEN", "-2", "1", 0.0, 2.0),
    ("X", "OPEN", "-1", "5", -0.25, -0.25),
    ("X", "OPEN", "1.5", "4.5", 0.25, 0.25),
    ("X", "OPEN", "None", "3", 0.0, 0.0),
    ("X", "OPEN", "2", "", 0.0, 0.0),
    ("X", None, None, "3", 0.0, 0.0),
    ("X", "CLOSED", "None", "None", 0.0, 0.0),
]


def test_ratio_rules(spark):
    df = spark.createDataFrame([c[:4] for c in RATIO_CASES], "town string, status string, b string, f string")
    b, f = decimal_value("b"), decimal_value("f")
    got = df.select(open_only_ratio(F.col("status"), b, f).alias("o"),
                    not_closed_ratio(F.col("status"), b, f).alias("n")).collect()
    for case, row in zip(RATIO_CASES, got):
        assert (row.o, row.n) == (case[4], case[5]), case


def test_time_labels(spark):
    df = spark.createDataFrame([("2026-03-04 07:05:09",), ("2017-05-07 09:03:02",), ("2026-02-30 01:00:00",),
                                ("None",), (None,), ("2026-3-4 7:5:9",)], "t string")
    got = df.select("t", feed_time_label("t").alias("l"), parse_feed_time("t").alias("p")).collect()
    labels = {r.t: r.l for r in got}
    assert labels["2026-03-04 07:05:09"] == "March 4 2026, 7:5:9"
    assert labels["2017-05-07 09:03:02"] == "May 7 2017, 9:3:2"
    assert labels["2026-02-30 01:00:00"] is None
    assert labels["None"] is None and labels[None] is None and labels["2026-3-4 7:5:9"] is None
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 4, 23, 5, 9, tzinfo=dt.timezone.utc),)], "ts timestamp")
    row = ts.select(timestamp_label("ts").alias("l"), utc_date("ts").alias("d")).first()
    assert row.l == "March 4 2026, 23:5:9"
    assert row.d == dt.date(2026, 3, 4)


def test_feed_times_and_numbers_at_their_limits(spark):
    times = ["2026-03-02 07:05:59", "2026-03-02 07:05:60", "2026-03-02 07:05:59\n"]
    got = spark.createDataFrame([(t,) for t in times], "t string").select(parse_feed_time("t").isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False]
    numbers = ["0" * 400 + "7", "9" * 400]
    got = spark.createDataFrame([(t,) for t in numbers], "t string").select(decimal_value("t")).collect()
    assert [r[0] for r in got] == [7.0, None]
