"""Per-station time series: episodes, status changes, stale feeds and bike
flows between consecutive readings.

A station's series keeps one reading per snapshot (the greatest
``reading_id``), ordered by fetch time; see
:func:`stationpulse.sources.readings.station_series`. Windows are partitioned
by station. The first one, which leaves one reading per snapshot, also sorts
the copies of a station's readings; those after it hold one row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.numbers import decimal_value
from stationpulse.functions.times import utc_date, utc_hour, utc_hour_start
from stationpulse.sources.readings import station_series

_MAX_SPAN_MINUTES = 120.0


def _minutes_until(following: str | Column, longest: float) -> Column:
    """How long a reading lasts: until the following one, at most ``longest``
    minutes. Null for the last reading, which has none."""
    span = (F.unix_micros(following) - F.unix_micros("fetched_at")) / F.lit(6e7)
    return F.when(span.isNotNull(), F.least(span, F.lit(longest)))


def _ordered() -> Window:
    return Window.partitionBy("number").orderBy("fetched_at", "snapshot_id")


def _running() -> Window:
    return _ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _is_open() -> Column:
    return F.col("status") == F.lit("OPEN")


def episodes(readings: DataFrame, count_column: str) -> DataFrame:
    """Maximal runs of consecutive series readings whose status is exactly
    OPEN and whose ``count_column`` reads as 0. Missing snapshots do not break
    a run; any other reading does."""
    series = station_series(readings, "fetched_at", "status", count_column)
    flag = F.coalesce(_is_open() & (decimal_value(count_column) == 0), F.lit(False))
    marked = (series.withColumn("_in", flag)
              .withColumn("_prev_in", F.lag("_in").over(_ordered()))
              .withColumn("_next_at", F.lead("fetched_at").over(_ordered()))
              .withColumn("_start", F.when(F.col("_in") & ~F.coalesce(F.col("_prev_in"), F.lit(False)), 1)
                          .otherwise(0))
              .withColumn("_run", F.sum("_start").over(_running())))
    return (marked.where("_in")
            .groupBy("number", "_run")
            .agg(F.min("fetched_at").alias("start_at"), F.max("fetched_at").alias("last_at"),
                 F.max_by("_next_at", "fetched_at").alias("end_at"),
                 F.count(F.lit(1)).alias("readings"))
            .select("number", "start_at", "last_at", "end_at", "readings"))


def empty_station_episodes(readings: DataFrame) -> DataFrame:
    return episodes(readings, "available_bikes")


def full_station_episodes(readings: DataFrame) -> DataFrame:
    return episodes(readings, "available_bike_stands")


def station_status_changes(readings: DataFrame) -> DataFrame:
    """Every series reading whose status text differs from the previous one
    (null equals only null); the first reading gives no row."""
    series = station_series(readings, "fetched_at", "status")
    prev = F.lag(F.struct(F.col("status").alias("s"))).over(_ordered())
    return (series.withColumn("_prev", prev)
            .where(F.col("_prev").isNotNull() & ~F.col("_prev.s").eqNullSafe(F.col("status")))
            .select("number", F.col("fetched_at").alias("changed_at"),
                    F.col("_prev.s").alias("from_status"), F.col("status").alias("to_status")))


def stale_station_runs(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive series readings repeating
    the same ``last_update`` text; null and 'None' never join a run."""
    series = station_series(readings, "fetched_at", "last_update")
    valid = F.col("last_update").isNotNull() & (F.col("last_update") != "None")
    prev = F.lag("last_update").over(_ordered())
    same = F.coalesce(valid & (prev == F.col("last_update")), F.lit(False))
    marked = (series.withColumn("_valid", valid)
              .withColumn("_start", F.when(same, 0).otherwise(1))
              .withColumn("_run", F.sum("_start").over(_running())))
    return (marked.where("_valid")
            .groupBy("number", "_run")
            .agg(F.first("last_update").alias("last_update"),
                 F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
                 F.count(F.lit(1)).alias("readings"))
            .where(F.col("readings") >= min_readings)
            .select("number", "last_update", "first_at", "last_at", "readings"))


def bike_deltas(readings: DataFrame) -> DataFrame:
    """Consecutive series pairs where both bike counts are usable:
    ``delta = later - earlier``, with the later reading's time and town."""
    series = station_series(readings, "fetched_at", "commune", "available_bikes")
    bikes = decimal_value("available_bikes")
    return (series.withColumn("_bikes", bikes)
            .withColumn("_prev_bikes", F.lag("_bikes").over(_ordered()))
            .withColumn("_has_prev", F.lag(F.lit(1)).over(_ordered()).isNotNull())
            .where(F.col("_has_prev") & F.col("_bikes").isNotNull() & F.col("_prev_bikes").isNotNull())
            .select("number", "fetched_at", "commune",
                    (F.col("_bikes") - F.col("_prev_bikes")).alias("delta")))


def _flow_aggs() -> list[Column]:
    d = F.col("delta")
    return [F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0.0)).alias("returned")]


def station_bike_flow(readings: DataFrame) -> DataFrame:
    """Bikes taken and returned per station and UTC day of the later reading."""
    return (bike_deltas(readings).withColumn("day", utc_date("fetched_at"))
            .groupBy("number", "day")
            .agg(*_flow_aggs(), F.count(F.lit(1)).alias("pairs")))


def town_net_flow_hourly(readings: DataFrame) -> DataFrame:
    """Bikes taken and returned per town and UTC clock hour of the later
    reading, and the net inflow, the basis for rebalancing."""
    return (bike_deltas(readings).where(F.col("commune").isNotNull())
            .withColumn("hour_start", utc_hour_start("fetched_at"))
            .groupBy(F.col("commune").alias("town"), "hour_start")
            .agg(*_flow_aggs())
            .withColumn("net", F.col("returned") - F.col("taken")))


def empty_minutes_per_station_day(readings: DataFrame,
                                  max_span_minutes: float = _MAX_SPAN_MINUTES) -> DataFrame:
    """Time-weighted minutes empty per station and UTC day. A reading lasts
    until the next one, at most ``max_span_minutes``; the last lasts 0."""
    series = station_series(readings, "fetched_at", "status", "available_bikes")
    span = _minutes_until(F.lead("fetched_at").over(_ordered()), max_span_minutes)
    empty = F.coalesce(_is_open() & (decimal_value("available_bikes") == 0), F.lit(False))
    rows = (series.withColumn("_span", F.coalesce(span, F.lit(0.0)))
            .withColumn("_empty", empty)
            .withColumn("day", utc_date("fetched_at")))
    return rows.groupBy("number", "day").agg(
        F.sum(F.when(F.col("_empty"), F.col("_span")).otherwise(0.0)).alias("empty_minutes"),
        F.sum("_span").alias("observed_minutes"))


def top_empty_stations(per_day: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most empty minutes, ties to the smaller
    number. Spark plans this as a per-partition top-k merged once."""
    totals = per_day.groupBy("number").agg(F.sum("empty_minutes").alias("empty_minutes"),
                                           F.sum("observed_minutes").alias("observed_minutes"))
    top = totals.orderBy(F.col("empty_minutes").desc(), F.col("number")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("empty_minutes").desc(), F.col("number")))
    share = F.when(F.col("observed_minutes") != 0, F.col("empty_minutes") / F.col("observed_minutes"))
    return top.select(rank.cast("int").alias("rank"), "number", "empty_minutes",
                      "observed_minutes", share.alias("empty_share"))


def town_rebalancing_profile(readings: DataFrame) -> DataFrame:
    """Per town and UTC hour of day, the daily rhythm a rebalancing crew
    plans against: over the clock hours seen, the mean bikes taken, returned
    and net per hour, the share of the town's open series readings that were
    empty at that hour, and the bikes to bring (the mean net outflow, 0 when
    bikes accumulate). Built from the hourly net flows and the station
    series, both combinable aggregates."""
    flows = (town_net_flow_hourly(readings)
             .withColumn("hour", utc_hour("hour_start"))
             .groupBy("town", "hour")
             .agg(F.count(F.lit(1)).alias("hours_seen"),
                  F.avg("taken").alias("mean_taken"), F.avg("returned").alias("mean_returned"),
                  F.avg("net").alias("mean_net")))
    series = station_series(readings, "fetched_at", "commune", "status", "available_bikes")
    empty = (series.where(_is_open() & F.col("commune").isNotNull())
             .withColumn("hour", utc_hour("fetched_at"))
             .groupBy(F.col("commune").alias("town"), "hour")
             .agg(F.avg(F.coalesce(decimal_value("available_bikes") == 0, F.lit(False)).cast("double"))
                  .alias("empty_share")))
    return (flows.join(empty, ["town", "hour"], "left")
            .select("town", "hour", "hours_seen", "mean_taken", "mean_returned", "mean_net",
                    "empty_share", F.greatest(F.lit(0.0), -F.col("mean_net")).alias("bikes_to_bring")))


def unmet_demand_by_station(readings: DataFrame,
                            max_span_minutes: float = _MAX_SPAN_MINUTES) -> DataFrame:
    """Rentals a station lost while it was empty, and returns it lost while it
    was full. What customers would have done is taken from the same hour of day
    at times when they could: bikes that left (arrived) per minute over open
    readings with bikes (free stands). A reading lasts until the next one, at
    most ``max_span_minutes``; the last lasts 0."""
    series = station_series(readings, "fetched_at", "status", "available_bikes", "available_bike_stands")
    ahead = F.lead(F.struct("fetched_at", "bikes")).over(_ordered())
    bikes, free, change = F.col("bikes"), F.col("free"), F.col("_next.bikes") - F.col("bikes")
    rows = (series.withColumn("bikes", decimal_value("available_bikes"))
            .withColumn("free", decimal_value("available_bike_stands"))
            .withColumn("_next", ahead)
            .withColumn("_span", _minutes_until("_next.fetched_at", max_span_minutes))
            .withColumn("_change", change))

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(_is_open() & condition, value)), F.lit(0.0))

    rentable, returnable = (bikes > 0) & F.col("_change").isNotNull(), (free > 0) & F.col("_change").isNotNull()
    hours = rows.groupBy("number", utc_hour("fetched_at").alias("hour")).agg(
        total(bikes == 0, F.col("_span")).alias("empty_minutes"), total(free == 0, F.col("_span")).alias("full_minutes"),
        total(rentable, F.greatest(-F.col("_change"), F.lit(0.0))).alias("rented"), total(rentable, F.col("_span")).alias("rentable"),
        total(returnable, F.greatest(F.col("_change"), F.lit(0.0))).alias("returned"), total(returnable, F.col("_span")).alias("returnable"))

    def lost(done: str, possible: str, minutes: str) -> Column:
        return F.sum(F.when(F.col(possible) > 0, F.col(done) / F.col(possible) * F.col(minutes)).otherwise(0.0))

    return hours.groupBy("number").agg(
        F.sum("empty_minutes").alias("empty_minutes"), lost("rented", "rentable", "empty_minutes").alias("lost_rentals"),
        F.sum("full_minutes").alias("full_minutes"), lost("returned", "returnable", "full_minutes").alias("lost_returns"))
