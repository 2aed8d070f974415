"""Feed documents built in the test, with every kind of dirt the archive can
hold. All bodies below are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stationpulse.operators import feed as fd
from stationpulse.sources.feed import FEED_DOCUMENT_SCHEMA
from stationpulse.streaming.feed_ingest import ingested_stations, quarantined_documents, run_feed_ingest

FIELDS = ["number", "name", "address", "address2", "commune", "lat", "lng", "status",
          "available_bikes", "available_bike_stands", "availability", "last_update", "zone"]


def station(number, commune="MARVELLE 2 ÈME", bikes="5", free="15", status="OPEN", **extra):
    rec = {"number": number, "name": f"Station {number}", "address": "1 rue Haute",
           "address2": "None", "commune": commune, "lat": "45.76", "lng": "4.85", "status": status,
           "available_bikes": bikes, "available_bike_stands": free, "availability": "Vert",
           "last_update": "2017-05-07 09:03:02"}
    rec.update(extra)
    return rec


def body(obj) -> bytes:
    return json.dumps(obj).encode("utf-8")


T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)

GOOD = body({"fields": FIELDS, "values": [station("1"), station("2", bikes=6, free=2),
                                          station("3", zone="Z1", commune="VAUDRIÈRE")]})
DOCS = [
    (1, T0, "archive/2026-03-02/feed-080000.json", GOOD),
    (2, T0 + dt.timedelta(hours=1), "archive/2026-03-02/feed-090000.json", b"\xff\xfe not utf-8"),
    (3, T0 + dt.timedelta(hours=2), "archive/2026-03-02/feed-100000.json", GOOD[:-20]),
    (4, T0 + dt.timedelta(hours=3), "archive/2026-03-02/feed-110000.json", body({"values": []})),
    (5, T0 + dt.timedelta(hours=4), "archive/2026-03-02/feed-120000.json", body({"fields": FIELDS})),
    (6, T0 + dt.timedelta(hours=5), "archive/2026-03-02/feed-130000.json", body({"fields": FIELDS, "values": []})),
    (7, T0 + dt.timedelta(days=1), "archive/2026-03-03/feed-080000.json", GOOD),
    (8, T0 + dt.timedelta(days=1, hours=1), "archive/2026-03-03/feed-090000.json",
     body({"fields": FIELDS, "values": [{"number": "9", "status": None, "commune": "A\"B"},
                                        station("9"), station("9")]})),
    (9, T0 + dt.timedelta(days=1, hours=2), "archive/2026-03-03/feed-100000.json", b"[1, 2]"),
    (10, T0 + dt.timedelta(days=1, hours=3), "archive/2026-03-03/feed-110000.json", GOOD + b" " + GOOD),
]


def docs_frame(spark, rows=DOCS):
    return spark.createDataFrame(rows, FEED_DOCUMENT_SCHEMA)


def test_classification_reasons(spark):
    got = {r.doc_id: r.reason for r in fd.classify_documents(docs_frame(spark)).collect()}
    assert got == {1: None, 2: "invalid_utf8", 3: "malformed_json", 4: "missing_fields",
                   5: "missing_values", 6: None, 7: None, 8: None, 9: "malformed_json",
                   10: "malformed_json"}


def test_flatten_keeps_repeats_positions_and_number_text(spark):
    rows = fd.flatten_documents(fd.valid_documents(docs_frame(spark))).collect()
    per_doc = {}
    for r in rows:
        per_doc.setdefault(r.doc_id, []).append(r)
    assert sorted(per_doc) == [1, 7, 8]
    assert [r.position for r in sorted(per_doc[1], key=lambda r: r.position)] == [1, 2, 3]
    second = [r for r in per_doc[1] if r.position == 2][0]
    assert (second.available_bikes, second.available_bike_stands) == ("6", "2")
    third = [r for r in per_doc[1] if r.position == 3][0]
    assert third.zone == "Z1" and second.zone is None
    first8 = [r for r in per_doc[8] if r.position == 1][0]
    assert first8.status is None and first8.name is None and first8.commune == 'A"B'
    assert len(per_doc[8]) == 3


def test_fields_drift_and_schema(spark):
    valid = fd.valid_documents(docs_frame(spark))
    fields = fd.feed_fields(valid).where("doc_id = 1").orderBy("position").collect()
    assert [r.field for r in fields] == FIELDS
    drift = {r.doc_id: r for r in fd.document_field_drift(valid).collect()}
    assert drift[1].declared == len(FIELDS) and drift[1].records == 3
    assert drift[1].records_missing_declared == 2  # two records lack 'zone'
    assert drift[1].undeclared_keys == []
    assert drift[1].numeric_values == 2
    assert drift[6].records == 0 and drift[6].records_missing_declared == 0
    assert drift[8].records_missing_declared == 3
    types = {r.field: (r.data_type, r.nullable) for r in fd.infer_station_schema(valid).collect()}
    assert types["number"] == ("string", False)
    assert types["available_bikes"] == ("string", True)
    assert types["zone"] == ("string", True)
    assert types["status"] == ("string", True)


def test_infer_schema_kinds(spark):
    vals = [{"a": 1, "b": 1.5, "c": True, "d": "x", "e": None, "f": 3.0},
            {"a": 2, "b": 2, "c": False, "d": 3, "f": 7}]
    rows = [(1, T0, "p", body({"fields": ["a"], "values": vals}))]
    got = {r.field: (r.data_type, r.nullable)
           for r in fd.infer_station_schema(fd.valid_documents(docs_frame(spark, rows))).collect()}
    assert got == {"a": ("bigint", False), "b": ("double", False), "c": ("boolean", False),
                   "d": ("string", False), "e": ("string", True), "f": ("bigint", False)}


def test_dedup_keeps_first_copy(spark):
    got = {r.doc_id: (r.keep_doc_id, r.duplicate) for r in fd.document_dedup(docs_frame(spark)).collect()}
    assert got[7] == (1, True) and got[1] == (1, False) and got[2] == (2, False)


def test_incremental_ingest_takes_each_file_once(spark, scratch):
    source = f"{scratch}/feed_documents"
    docs_frame(spark, DOCS[:4]).write.parquet(source)
    out = f"{scratch}/ingest"
    paths = run_feed_ingest(spark, source, out)
    assert ingested_stations(spark, paths).count() == 3
    assert {r.doc_id for r in quarantined_documents(spark, paths).collect()} == {2, 3, 4}
    run_feed_ingest(spark, source, out)
    assert ingested_stations(spark, paths).count() == 3
    docs_frame(spark, DOCS[4:]).write.mode("append").parquet(source)
    run_feed_ingest(spark, source, out)
    stored = ingested_stations(spark, paths)
    assert stored.count() == 3 + 3 + 3
    assert stored.select("fetch_date").distinct().count() == 2
    bad = {r.doc_id: r for r in quarantined_documents(spark, paths).collect()}
    assert set(bad) == {2, 3, 4, 5, 9, 10}
    assert bytes(bad[2].body) == DOCS[1][3]


def test_feed_availability_by_town(spark):
    stations = fd.flatten_documents(fd.valid_documents(docs_frame(spark)))
    got = {(r.doc_id, r.town): (r.percent, r.stations)
           for r in fd.feed_availability_by_town(stations).collect()}
    assert got[(1, "MARVELLE 2 ÈME")] == (50.0, 2)
    assert got[(1, "VAUDRIÈRE")] == (25.0, 1)
    assert (8, None) not in got
    assert got[(8, 'A"B')] == (0.0, 1)
    assert F is not None


def test_document_larger_than_a_variant_value(spark):
    """A whole-network file above 16 MiB (made up for the test) is still
    valid and flattens into one row per record."""
    records = [station(str(100000 + i), bikes=str(i % 30), free=str(30 - i % 30),
                       name=f"Station {i} " + "x" * 200) for i in range(60000)]
    big = body({"fields": FIELDS, "values": records})
    assert len(big) > 16 * 1024 * 1024
    docs = docs_frame(spark, [(42, T0, "archive/big.json", big)])
    classified = fd.classify_documents(docs).select("reason").first()
    assert classified.reason is None
    rows = fd.flatten_documents(fd.valid_documents(docs))
    assert rows.count() == 60000
    assert rows.agg(F.max("position")).first()[0] == 60000


def test_ingest_straight_from_an_archive_folder(spark, scratch):
    """Raw feed files (made up for the test) dropped into an archive folder
    are ingested incrementally, with times and paths from their names."""
    import os

    from stationpulse.sources.feed import read_feed_archive

    root = os.path.join(scratch, "archive")

    def drop(day, hhmmss, payload):
        folder = os.path.join(root, day)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"feed-{hhmmss}.json"), "wb") as out:
            out.write(payload)

    drop("2026-03-02", "080000", GOOD)
    drop("2026-03-02", "090000", GOOD[:-5])
    docs = {r.source_path: r for r in read_feed_archive(spark, root).collect()}
    assert set(docs) == {"archive/2026-03-02/feed-080000.json", "archive/2026-03-02/feed-090000.json"}
    assert docs["archive/2026-03-02/feed-080000.json"].fetched_at == dt.datetime(2026, 3, 2, 8, 0)
    out = os.path.join(scratch, "ingest")
    paths = run_feed_ingest(spark, root, out, source="archive")
    assert ingested_stations(spark, paths).count() == 3
    assert [r.reason for r in quarantined_documents(spark, paths).collect()] == ["malformed_json"]
    drop("2026-03-03", "100000", body({"fields": FIELDS, "values": [station("7")]}))
    run_feed_ingest(spark, root, out, source="archive")
    run_feed_ingest(spark, root, out, source="archive")
    stored = ingested_stations(spark, paths)
    assert stored.count() == 4
    assert sorted(r.fetch_date for r in stored.select("fetch_date").distinct().collect()) == [
        dt.date(2026, 3, 2), dt.date(2026, 3, 3)]


def test_feed_field_factors(spark):
    valid = fd.valid_documents(docs_frame(spark))
    zones = {r.value for r in fd.feed_field_factors(valid, "zone").collect()}
    assert zones == {"Z1", None}
    bikes = {r.value for r in fd.feed_field_factors(valid, "available_bikes").collect()}
    assert bikes == {"5", "6", None}
    assert fd.feed_field_factors(valid, "colour").collect() == []


def test_feed_jobs_match_their_sql_on_odd_documents(spark, scratch):
    """Made-up documents with every JSON kind, non-object records, nested
    values and bad bytes: each feed job returns what its SQL states."""
    from stationpulse.plans import feed as feed_jobs
    from stationpulse.plans.sql import load

    from tests.helpers import same_rows

    vals = [{"a": 1, "b": 1.5, "c": True, "d": "x", "e": None, "f": 3.0, "g": 100.0, "h": "1"},
            {"a": 2, "b": 2, "c": False, "d": 3, "f": 7, "g": -4, "h": 2}, 5, None, "s",
            {"i": [1, 2], "j": {"k": 1}, "commune": "T", "status": "OPEN",
             "available_bikes": 1, "available_bike_stands": "3"}]
    odd = json.dumps({"fields": ["a", "zone"], "values": vals}).encode().replace(b"100.0", b"1e2")
    rows = DOCS + [(11, T0, "archive/odd.json", odd)]
    tables = f"{scratch}/tables"
    docs_frame(spark, rows).coalesce(1).write.parquet(f"{tables}/feed_documents.parquet")
    names = ["feed_fields", "feed_ingest", "feed_quarantine", "document_field_drift",
             "feed_field_factors", "stations_infer_schema", "feed_availability_by_town",
             "document_dedup"]
    con = duck_feed(tables)
    for name in names:
        ok, why = same_rows(getattr(feed_jobs, name)(spark, tables).collect(),
                            con.execute(load(name)).fetchall())
        assert ok, f"{name}: {why}"


def duck_feed(tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW feed_documents AS SELECT * FROM read_parquet('{tables}/feed_documents.parquet')")
    return con


def test_only_strict_json_is_valid_and_numbers_keep_their_text(spark):
    """Bodies made up to break the rules one by one."""
    good = '{"fields":["number"],"values":[{"number":"1","lat":1.50,"lng":1e2,"name":"a -5 \\" 3"}]}'
    bodies = {good: None, good + "]": "malformed_json", good + "] junk": "malformed_json", good + "] , [1": "malformed_json",
              good.replace('"', "'"): "malformed_json", '{"fields":["a\tb"],"values":[]}': "malformed_json",
              good + good: "malformed_json", "": "malformed_json", '{"fields":5,"values":[]}': "missing_fields",
              '{"fields":["a"],"values":{"x":1}}': "missing_values"}
    docs = spark.createDataFrame([(i, T0, "made up", b.encode()) for i, b in enumerate(bodies)], FEED_DOCUMENT_SCHEMA)
    classified = fd.classify_documents(docs)
    assert [r.reason for r in classified.orderBy("doc_id").collect()] == list(bodies.values())
    row = fd.flatten_documents(classified.where("reason is null")).first()
    assert (row.number, row.lat, row.lng, row["name"]) == ("1", "1.50", "1e2", 'a -5 " 3')


def test_ingest_without_a_station(spark, scratch):
    docs = spark.createDataFrame([(1, T0, "made up", body({"fields": FIELDS, "values": []}))], FEED_DOCUMENT_SCHEMA)
    docs.write.parquet(f"{scratch}/in")
    paths = run_feed_ingest(spark, f"{scratch}/in", f"{scratch}/out")
    assert ingested_stations(spark, paths).count() == 0 and quarantined_documents(spark, paths).count() == 0
