"""Station register jobs: current and as-of versions, the register against
the feed, the point-in-time join of readings to versions, and a
history-keeping (type 2) merge of the feed into the register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.functions.labels import address2_clean
from stationpulse.functions.numbers import decimal_value, integer_value
from stationpulse.sources.catalog import CATALOG_COLUMNS
from stationpulse.sources.readings import distinct_readings

VERSION_COLUMNS = ["version_id", "number", "name", "commune", "lat", "lng", "bike_stands",
                   "valid_from"]
# Digits only, white space around allowed.
CAPACITY_TEXT = r"^\s*([0-9]+)\s*$"


def _pick_latest_version(versions: DataFrame, columns: list[str]) -> DataFrame:
    """One row per number: greatest valid_from, then greatest version_id.
    ``max`` over a struct led by the ordering fields is a plain aggregate, so
    it combines on the map side."""
    rest = [c for c in columns if c not in ("number", "valid_from", "version_id")]
    packed = F.struct("valid_from", "version_id", *rest)
    return (versions.groupBy("number").agg(F.max(packed).alias("v"))
            .select("number", "v.*").select(*columns))


def catalog_current(catalog: DataFrame, columns: list[str] = VERSION_COLUMNS) -> DataFrame:
    """The current version of every station (retired stations have none)."""
    return _pick_latest_version(catalog.where(F.col("valid_to").isNull()), columns)


def catalog_as_of(catalog: DataFrame, at: Column, columns: list[str] = VERSION_COLUMNS) -> DataFrame:
    """The register as it stood at ``at``: the version of each station valid
    then."""
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return _pick_latest_version(catalog.where(valid), columns)


def latest_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Each station's latest reading: greatest fetched_at, then received_at,
    then reading_id.

    An aggregate over whole rows sorts all that a task reads, so only readings of
    a station's latest fetch enter it. Those times, one for each station, go to
    every task."""
    newest = readings.groupBy(F.col("number").alias("_number")).agg(F.max("fetched_at").alias("_newest"))
    at_newest = F.col("number").eqNullSafe(F.col("_number")) & F.col("fetched_at").eqNullSafe(F.col("_newest"))
    packed = F.struct("fetched_at", "received_at", "reading_id", *columns)
    return (readings.join(F.broadcast(newest), at_newest, "left_semi")
            .groupBy("number").agg(F.max(packed).alias("r")).select("number", "r.*"))


def _text6(c: Column) -> Column:
    return F.format_string("%.6f", c)


def catalog_drift(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fields where a station's current register entry and its latest feed
    reading disagree, both sides non-null: text exactly, positions by more
    than 1e-6 degrees, capacity as integers."""
    current = catalog_current(catalog, ["version_id", "number", "name", "address", "commune",
                                        "lat", "lng", "bike_stands", "valid_from"])
    latest = latest_readings(readings, "name", "address", "commune", "lat", "lng", "bike_stands")
    feed = latest.select(
        "number", F.col("name").alias("f_name"), F.col("address").alias("f_address"),
        F.col("commune").alias("f_commune"), decimal_value("lat").alias("f_lat"),
        decimal_value("lng").alias("f_lng"),
        F.when(F.col("bike_stands").rlike(CAPACITY_TEXT),
               F.regexp_extract("bike_stands", CAPACITY_TEXT, 1).try_cast("int")).alias("f_cap"))
    both = current.join(feed, "number")

    def diff(field: str, reg: Column, fed: Column, differs: Column, as_text) -> Column:
        return F.when(reg.isNotNull() & fed.isNotNull() & differs,
                      F.struct(F.lit(field).alias("field"), as_text(reg).alias("register_value"),
                               as_text(fed).alias("feed_value")))

    def same_text(c: Column) -> Column:
        return c

    checks = F.array(
        diff("name", F.col("name"), F.col("f_name"), F.col("name") != F.col("f_name"), same_text),
        diff("address", F.col("address"), F.col("f_address"),
             F.col("address") != F.col("f_address"), same_text),
        diff("commune", F.col("commune"), F.col("f_commune"),
             F.col("commune") != F.col("f_commune"), same_text),
        diff("lat", F.col("lat"), F.col("f_lat"), F.abs(F.col("lat") - F.col("f_lat")) > 1e-6, _text6),
        diff("lng", F.col("lng"), F.col("f_lng"), F.abs(F.col("lng") - F.col("f_lng")) > 1e-6, _text6),
        diff("bike_stands", F.col("bike_stands"), F.col("f_cap"),
             F.col("bike_stands") != F.col("f_cap"), lambda c: c.cast("string")))
    return (both.select("number", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("d"))
            .select("number", "d.field", "d.register_value", "d.feed_value"))


def stations_missing_from_catalog(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stations in the feed without a current register version."""
    current = catalog.where(F.col("valid_to").isNull()).select("number").distinct()
    seen = (distinct_readings(readings, "number", "fetched_at")
            .groupBy("number").agg(F.min("fetched_at").alias("first_seen"),
                                   F.max("fetched_at").alias("last_seen"),
                                   F.count(F.lit(1)).alias("readings")))
    return seen.join(current, "number", "left_anti")


def catalog_stations_not_reporting(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current register stations that never appear in the feed."""
    current = catalog_current(catalog, ["number", "name", "commune", "valid_from", "version_id"])
    reporting = readings.select("number").distinct()
    return current.join(reporting, "number", "left_anti").select("number", "name", "commune",
                                                                "valid_from")


def readings_with_catalog(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Point-in-time join: each reading with the register version valid when
    its snapshot was fetched (greatest valid_from, then version_id), kept when
    none matches.

    The equi-join on station number carries the validity range as a join
    condition; AQE splits a station whose readings are skewed. Copies of a
    reading and multiple matching versions are settled by one aggregate per
    ``reading_id`` after the join, which is also the dedup."""
    r = readings.select("reading_id", "number", "fetched_at")
    v = catalog.select(F.col("number").alias("v_number"), "version_id", "valid_from", "valid_to",
                       F.col("name").alias("catalog_name"),
                       F.col("commune").alias("catalog_commune"),
                       F.col("bike_stands").alias("capacity"))
    cond = ((r["number"] == v["v_number"]) & (v["valid_from"] <= r["fetched_at"])
            & (v["valid_to"].isNull() | (v["valid_to"] > r["fetched_at"])))
    joined = r.join(v, cond, "left")
    best = F.max(F.when(F.col("version_id").isNotNull(),
                        F.struct("valid_from", "version_id", "catalog_name", "catalog_commune",
                                 "capacity")))
    return (joined.groupBy("reading_id", "number", "fetched_at")
            .agg(best.alias("b"))
            .select("reading_id", "number", "fetched_at", F.col("b.version_id").alias("version_id"),
                    F.col("b.catalog_name").alias("catalog_name"),
                    F.col("b.catalog_commune").alias("catalog_commune"),
                    F.col("b.capacity").alias("capacity")))


def town_capacity_summary(catalog: DataFrame) -> DataFrame:
    """Stations and stands per town from the current register."""
    current = catalog_current(catalog)
    return current.groupBy("commune").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("bike_stands"), F.lit(0)).cast("bigint").alias("stands"),
        F.count(F.when(F.col("bike_stands").isNull(), 1)).alias("unknown_capacity")) \
        .withColumn("mean_stands",
                    F.when(F.col("stations") - F.col("unknown_capacity") != 0,
                           F.col("stands") / (F.col("stations") - F.col("unknown_capacity"))))


MERGED_FIELDS = ["name", "address", "address2", "commune", "lat", "lng", "bike_stands"]


def scd2_merge(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """The whole register after merging each station's latest feed
    description into it as history-keeping versions.

    A station changes when a field of its latest reading (a null reading
    value keeps the register's) differs from its current version, nulls
    equal to nulls: the current version is closed at that reading's
    fetched_at and a new one starts there. Stations without a current
    version get one. Everything else is kept as it is, so a rerun with the
    same readings changes nothing."""
    latest = latest_readings(readings, "name", "address", "address2", "commune", "lat", "lng",
                             "bike_stands")
    feed = latest.select(
        "number", F.col("fetched_at").alias("seen_at"),
        F.col("name").alias("f_name"), F.col("address").alias("f_address"),
        address2_clean("address2").alias("f_address2"), F.col("commune").alias("f_commune"),
        decimal_value("lat").alias("f_lat"), decimal_value("lng").alias("f_lng"),
        integer_value("bike_stands").try_cast("int").alias("f_bike_stands"))
    current = catalog_current(catalog, CATALOG_COLUMNS)
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in CATALOG_COLUMNS])
    cmp = feed.join(cur, feed["number"] == cur["c_number"], "left")
    merged = {f: F.coalesce(F.col(f"f_{f}"), F.col(f"c_{f}")) for f in MERGED_FIELDS}
    no_current = F.col("c_version_id").isNull()
    changed = no_current | F.exists(
        F.array(*[~merged[f].eqNullSafe(F.col(f"c_{f}")) for f in MERGED_FIELDS]), lambda x: x)
    changes = cmp.where(changed)
    next_id = catalog.select((F.coalesce(F.max("version_id"), F.lit(0)) + 1)).scalar()
    new_versions = changes.select(
        (next_id + F.monotonically_increasing_id()).alias("version_id"), "number",
        *[merged[f].alias(f) for f in MERGED_FIELDS],
        F.col("seen_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    closing = changes.where(~no_current).select(F.col("c_version_id").alias("version_id"),
                                                F.col("seen_at").alias("closed_at"))
    kept = (catalog.join(closing, "version_id", "left")
            .withColumn("valid_to", F.coalesce(F.col("closed_at"), F.col("valid_to")))
            .select(*CATALOG_COLUMNS))
    return kept.unionByName(new_versions.select(*CATALOG_COLUMNS))
