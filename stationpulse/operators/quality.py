"""Data-quality jobs: profiles, validation with a quarantine, impossible
counts, spelling variants, attribute conflicts, delivery delays and feed
completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.numbers import DECIMAL_TEXT, decimal_value
from stationpulse.functions.ratios import open_only_ratio
from stationpulse.functions.times import parse_feed_time, seconds_between, utc_date
from stationpulse.operators.quantiles import nearest_rank_percentiles
from stationpulse.session import shared_dir
from stationpulse.sources.readings import STATION_FIELDS, distinct_readings, is_unique

# Digits only, white space around allowed: a whole, non-negative count.
COUNT_TEXT = r"^\s*[0-9]+\s*$"
BLANK_TEXT = r"^\s*$"

# Validation rules in the order they are checked; the first failure names
# the reason a reading is quarantined.
QUARANTINE_REASONS = ["missing_commune", "bad_status", "bad_bikes", "bad_stands",
                      "bad_position", "bad_update"]


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Per raw text column other than the station code: rows, nulls, 'None', empty text, values padded
    with white space and distinct non-null values.

    Distinct readings are unpivoted to ``(column, value)`` and counted per
    value first (map-side combined), so even a value held by a third of all
    rows is one partial count per task; the per-column profile is then an
    aggregate over the distinct values. A table without readings has all
    columns too, with counts of 0."""
    profiled = [c for c in STATION_FIELDS if c != "number"]
    rows = distinct_readings(readings, *profiled)
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in profiled])).alias("kv")).select("kv.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(v == "None", F.col("n")).otherwise(0)).cast("bigint").alias("none_text"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).cast("bigint").alias("empty_text"),
        F.sum(F.when(v.isNotNull() & (v != F.regexp_replace(v, r"^\s+|\s+$", "")), F.col("n"))
              .otherwise(0)).cast("bigint").alias("blank_padded"),
        F.count(v).alias("distinct_values"))
    names = readings.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, profiled))).alias("column_name"))
    return names.join(profile, "column_name", "left").fillna(0)


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason``: the first validation rule a reading breaks, or null."""
    commune_missing = F.col("commune").isNull() | F.col("commune").rlike(BLANK_TEXT)
    status_bad = ~F.coalesce(F.col("status").isin("OPEN", "CLOSED"), F.lit(False))
    bikes_bad = ~F.coalesce(F.col("available_bikes").rlike(COUNT_TEXT), F.lit(False))
    stands_bad = ~F.coalesce(F.col("available_bike_stands").rlike(COUNT_TEXT), F.lit(False))
    position_bad = ~F.coalesce(F.col("lat").rlike(DECIMAL_TEXT) & F.col("lng").rlike(DECIMAL_TEXT),
                               F.lit(False))
    update_bad = parse_feed_time("last_update").isNull()
    reason = (F.when(commune_missing, "missing_commune").when(status_bad, "bad_status")
              .when(bikes_bad, "bad_bikes").when(stands_bad, "bad_stands")
              .when(position_bad, "bad_position").when(update_bad, "bad_update"))
    return df.withColumn("reason", reason)


def validated_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings, all columns, with their quarantine reason."""
    return quarantine_reason(readings if is_unique(readings) else readings.distinct())


def capacity_mismatch(readings: DataFrame) -> DataFrame:
    """Readings with a negative count, or else more bikes and free stands than
    the station's capacity."""
    rows = distinct_readings(readings, "number",
                             decimal_value("available_bikes").alias("bikes"),
                             decimal_value("available_bike_stands").alias("free"),
                             decimal_value("bike_stands").alias("capacity"))
    b, f, c = F.col("bikes"), F.col("free"), F.col("capacity")
    issue = (F.when((b < 0) | (f < 0), "negative_count")
             .when(b.isNotNull() & f.isNotNull() & c.isNotNull() & (b + f > c), "over_capacity"))
    return (rows.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("reading_id", "number", "bikes", "free", "capacity", "issue"))


def commune_name_variants(readings: DataFrame) -> DataFrame:
    """Raw town spellings that fold (trim, upper case) to the same name as
    another spelling, with their reading counts."""
    folded = F.upper(F.regexp_replace(F.col("commune"), r"^\s+|\s+$", ""))
    per_variant = (distinct_readings(readings, "commune")
                   .where(F.col("commune").isNotNull())
                   .groupBy("commune").agg(F.count(F.lit(1)).alias("readings"))
                   .withColumn("folded", folded)
                   .where(F.col("folded") != ""))
    spellings = Window.partitionBy("folded")
    return (per_variant.withColumn("variants", F.count(F.lit(1)).over(spellings))
            .where(F.col("variants") >= 2)
            .select("folded", F.col("commune").alias("variant"), "readings"))


def station_attribute_conflicts(readings: DataFrame) -> DataFrame:
    """Stations with two or more distinct values of name, address, town or
    position over their readings, and those distinct counts."""
    fields = ["name", "address", "commune", "lat", "lng"]
    outs = ["names", "addresses", "communes", "lats", "lngs"]
    pairs = readings.select("number", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("kv")) \
        .select("number", "kv.field", "kv.value").where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("number").pivot("field", fields).agg(F.count(F.lit(1)))
    counts = counts.select("number", *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(o)
                                       for f, o in zip(fields, outs)])
    return counts.where(F.greatest(*[F.col(o) for o in outs]) >= 2)


def late_readings(readings: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Readings stored more than ``threshold_seconds`` after their fetch."""
    rows = distinct_readings(readings, "number", "fetched_at", "received_at")
    delay = seconds_between("received_at", "fetched_at")
    return (rows.withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > F.lit(float(threshold_seconds)))
            .select("reading_id", "number", "fetched_at", "received_at", "delay_seconds"))


def delivery_latency_stats(readings: DataFrame, late_seconds: float = 3600.0,
                           materialize: bool = True) -> DataFrame:
    """Per UTC fetch day: readings, nearest-rank median and 99th percentile
    delay, the greatest delay and readings later than ``late_seconds``.

    With ``materialize`` the narrow (day, delay) table of distinct readings
    is checkpointed once; the summary and every percentile pass read it."""
    rows = (distinct_readings(readings, "fetched_at", "received_at")
            .select(utc_date("fetched_at").alias("day"),
                    (F.unix_micros("received_at") - F.unix_micros("fetched_at")).alias("delay_us")))
    if materialize:
        shared_dir(readings.sparkSession)
        rows = rows.checkpoint()
    summary = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.max("delay_us") / F.lit(1e6)).alias("max_delay"),
        F.count(F.when(F.col("delay_us") > F.lit(int(late_seconds * 1e6)), 1)).alias("late"))
    pct = nearest_rank_percentiles(rows, ["day"], "delay_us", [0.5, 0.99], ["p50_us", "p99_us"],
                                   checkpoint=not materialize)
    return (summary.join(pct, "day")
            .select("day", "readings", (F.col("p50_us") / F.lit(1e6)).alias("p50"),
                    (F.col("p99_us") / F.lit(1e6)).alias("p99"), "max_delay", "late"))


def update_lag_stats(readings: DataFrame, stale_seconds: float = 1800.0) -> DataFrame:
    """How old each station's own update time is when the feed is fetched."""
    rows = (distinct_readings(readings, "number", "fetched_at",
                              parse_feed_time("last_update").alias("updated_at"))
            .where(F.col("updated_at").isNotNull())
            .withColumn("lag", seconds_between("fetched_at", "updated_at")))
    return rows.groupBy("number").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > F.lit(float(stale_seconds)), 1)).alias("stale"))


def snapshot_completeness(readings: DataFrame) -> DataFrame:
    """Per snapshot: readings, distinct stations reported, known stations
    missed and repeated listings. ``known`` is a scalar subquery."""
    rows = distinct_readings(readings, "snapshot_id", "fetched_at", "number")
    known = readings.select(F.countDistinct("number")).scalar()
    per_station = rows.groupBy("snapshot_id", "number").agg(
        F.max("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("n"))
    per = per_station.groupBy("snapshot_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.sum("n").cast("bigint").alias("readings"),
        F.count(F.lit(1)).alias("reported"))
    return per.select("snapshot_id", "fetched_at", "readings", "reported",
                      (known - F.col("reported")).alias("missing"),
                      (F.col("readings") - F.col("reported")).alias("repeated"))


def snapshot_gaps(readings: DataFrame, threshold_minutes: float = 90.0) -> DataFrame:
    """Consecutive fetch times further apart than ``threshold_minutes``.

    The window runs over the distinct fetch times only (one row per
    snapshot), which is tiny next to the readings."""
    times = readings.select("fetched_at").distinct()
    w = Window.orderBy("fetched_at")
    nxt = times.select(F.col("fetched_at").alias("from_at"),
                       F.lead("fetched_at").over(w).alias("to_at"))
    gap = seconds_between("to_at", "from_at") / F.lit(60.0)
    return (nxt.where(F.col("to_at").isNotNull()).withColumn("gap_minutes", gap)
            .where(F.col("gap_minutes") > F.lit(float(threshold_minutes))))


def network_totals_per_snapshot(readings: DataFrame) -> DataFrame:
    """Per snapshot: readings, open stations, bikes and free stands over the
    open readings, and open readings with an unusable count."""
    rows = distinct_readings(readings, "snapshot_id", "fetched_at", "status",
                             decimal_value("available_bikes").alias("bikes"),
                             decimal_value("available_bike_stands").alias("free"))
    is_open = F.col("status") == "OPEN"
    return rows.groupBy("snapshot_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("stations"),
        F.count(F.when(is_open, 1)).alias("open_stations"),
        F.coalesce(F.sum(F.when(is_open, F.col("bikes"))), F.lit(0.0)).alias("bikes"),
        F.coalesce(F.sum(F.when(is_open, F.col("free"))), F.lit(0.0)).alias("free"),
        F.count(F.when(is_open & (F.col("bikes").isNull() | F.col("free").isNull()), 1)).alias("unusable"))


def out_of_service_stands(readings: DataFrame) -> DataFrame:
    """Per station: open readings with all three counts usable, and the mean
    and greatest ``capacity - bikes - free``."""
    rows = distinct_readings(readings, "number", "status",
                             decimal_value("bike_stands").alias("cap"),
                             decimal_value("available_bikes").alias("bikes"),
                             decimal_value("available_bike_stands").alias("free"))
    used = rows.where((F.col("status") == "OPEN") & F.col("cap").isNotNull()
                      & F.col("bikes").isNotNull() & F.col("free").isNotNull())
    oos = F.col("cap") - F.col("bikes") - F.col("free")
    return used.withColumn("oos", oos).groupBy("number").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("oos").alias("mean_oos"),
        F.max("oos").alias("max_oos"), F.count(F.when(F.col("oos") > 0, 1)).alias("readings_with_oos"))


def station_closed_share(readings: DataFrame) -> DataFrame:
    rows = distinct_readings(readings, "number", "status")
    closed = F.col("status") == "CLOSED"
    other = ~F.coalesce(F.col("status").isin("OPEN", "CLOSED"), F.lit(False))
    return rows.groupBy("number").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(closed, 1)).alias("closed_readings"),
        F.count(F.when(other, 1)).alias("other_readings")) \
        .withColumn("closed_share", F.col("closed_readings") / F.col("readings"))


def station_daily_stats(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, open readings, mean open-only ratio,
    bike range and empty readings."""
    rows = distinct_readings(readings, "number", "fetched_at", "status",
                             decimal_value("available_bikes").alias("bikes"),
                             decimal_value("available_bike_stands").alias("free"))
    is_open = F.col("status") == "OPEN"
    return (rows.withColumn("day", utc_date("fetched_at"))
            .withColumn("ratio", open_only_ratio(F.col("status"), F.col("bikes"), F.col("free")))
            .groupBy("number", "day").agg(
                F.count(F.lit(1)).alias("readings"),
                F.count(F.when(is_open, 1)).alias("open_readings"),
                F.avg("ratio").alias("mean_ratio"),
                F.min("bikes").alias("min_bikes"), F.max("bikes").alias("max_bikes"),
                F.count(F.when(is_open & (F.col("bikes") == 0), 1)).alias("empty_readings")))


def approx_distinct_stations_per_town_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per UTC day and town with a HyperLogLog
    sketch per group: fixed memory per group, mergeable across tasks and
    batches, so it stays cheap for any history length."""
    rows = readings.where(F.col("commune").isNotNull()).select(
        utc_date("fetched_at").alias("day"), F.col("commune").alias("town"), "number")
    return rows.groupBy("day", "town").agg(
        F.approx_count_distinct("number", rsd).cast("bigint").alias("stations"))


def station_reporting_coverage(readings: DataFrame) -> DataFrame:
    """Per station: the snapshots of the whole feed, those listing the
    station, the share reported, and the longest run of consecutive
    snapshots missed between two reports.

    Snapshots are numbered once in fetch order (one row per snapshot, so the
    ordered window is small); each station's reported snapshot numbers then
    give its gaps with a per-station window, bounded by the snapshot count."""
    snaps = readings.select("snapshot_id", "fetched_at").distinct()
    numbered = snaps.select("snapshot_id", F.row_number().over(
        Window.orderBy("fetched_at", "snapshot_id")).alias("seq"))
    total = snaps.select(F.count(F.lit(1))).scalar()
    seen = (readings.select("number", "snapshot_id").distinct()
            .join(numbered, "snapshot_id"))
    gap = F.col("seq") - F.lag("seq").over(Window.partitionBy("number").orderBy("seq")) - 1
    return (seen.withColumn("gap", gap).groupBy("number")
            .agg(F.count(F.lit(1)).alias("reported"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_miss"))
            .select("number", total.alias("snapshots"), "reported",
                    (F.col("reported") / total).alias("coverage"), "longest_miss"))
