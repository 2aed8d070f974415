"""Availability ratios and their means per town, snapshot, day and hour.

The headline measure is the *unweighted mean of per-reading ratios*, in
percent: every reading of a town counts once, closed and unusable readings
count as 0, and the result is not total bikes over total stands. All means
are computed as ``sum(ratio) / count`` aggregates, so Spark combines them on
the map side and only one small row per group and task crosses the shuffle;
a town holding a large share of the readings causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationpulse.functions.numbers import decimal_value
from stationpulse.functions.ratios import ratio as ratio_rule
from stationpulse.functions.times import utc_date, utc_hour
from stationpulse.sources.readings import distinct_readings

_US_PER_HOUR = 3_600_000_000


def with_counts(df: DataFrame) -> DataFrame:
    """Adds ``bikes`` and ``free`` as doubles (null when unusable)."""
    return (df.withColumn("bikes", decimal_value("available_bikes"))
              .withColumn("free", decimal_value("available_bike_stands")))


def scored_readings(readings: DataFrame, rule: str = "open_only",
                    extra: Sequence[str] = ()) -> DataFrame:
    """One row per distinct reading with ``town`` and ``ratio`` (plus extra
    columns). The raw texts are deduplicated first and parsed after the
    shuffle, so copies are never parsed and the parsing runs spread over the
    post-shuffle tasks."""
    raw = distinct_readings(readings, F.col("commune").alias("town"), "status",
                            "available_bikes", "available_bike_stands", *extra)
    parsed = raw.select(
        "reading_id", "town", "status",
        decimal_value("available_bikes").alias("_bikes"),
        decimal_value("available_bike_stands").alias("_free"), *extra)
    return parsed.select(
        "reading_id", "town",
        ratio_rule(rule, F.col("status"), F.col("_bikes"), F.col("_free")).alias("ratio"),
        *extra)


def operating_stands(readings: DataFrame) -> DataFrame:
    """Bikes and operating stands per reading: ``total = bikes + free`` when
    both are usable. Capacity (``bike_stands``) is not used: out-of-service
    stands are left out on purpose."""
    bikes = decimal_value("available_bikes")
    free = decimal_value("available_bike_stands")
    return distinct_readings(
        readings,
        F.col("commune").alias("town"),
        F.col("status"),
        bikes.alias("bikes"),
        (bikes + free).alias("total"))


def ratio_table(readings: DataFrame, rule: str = "open_only") -> DataFrame:
    """``reading_id, town, ratio`` for every distinct reading."""
    return scored_readings(readings, rule)


def ratio_rejects(readings: DataFrame) -> DataFrame:
    """Readings of stations not closed whose counts cannot be used, with the
    raw values: the error log of the ratio step. These score 0 under both
    rules."""
    unusable = (decimal_value("available_bikes").isNull()
                | decimal_value("available_bike_stands").isNull())
    not_closed = ~F.col("status").eqNullSafe(F.lit("CLOSED"))
    return distinct_readings(
        readings.where(not_closed & unusable),
        F.col("commune").alias("town"), "status", "available_bikes",
        "available_bike_stands")


def _mean_percent(scored: DataFrame, keys: Sequence[str | Column],
                  count_name: str | None = None) -> DataFrame:
    aggs = [(F.avg("ratio") * F.lit(100.0)).alias("percent")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return scored.groupBy(*keys).agg(*aggs)


def town_percents(readings: DataFrame, rule: str = "open_only") -> DataFrame:
    """Percent availability per town, in no particular order.

    One scan, one dedup shuffle of narrow rows, one partial/final aggregate.
    Towns are compared exactly; readings with a null town are left out."""
    scored = scored_readings(readings, rule).where(F.col("town").isNotNull())
    return _mean_percent(scored, ["town"])


def availability_by_town(readings: DataFrame, rule: str = "open_only") -> DataFrame:
    """Percent availability per town, sorted by town in code-point order."""
    return town_percents(readings, rule).orderBy("town")


def availability_by_town_per_snapshot(readings: DataFrame,
                                      rule: str = "open_only") -> DataFrame:
    """The town report for every snapshot in one pass."""
    scored = (scored_readings(readings, rule, extra=["snapshot_id", "fetched_at"])
              .where(F.col("town").isNotNull()))
    return (scored.groupBy("snapshot_id", "town")
            .agg(F.max("fetched_at").alias("fetched_at"),
                 (F.avg("ratio") * F.lit(100.0)).alias("percent"),
                 F.count(F.lit(1)).alias("stations"))
            .select("snapshot_id", "fetched_at", "town", "percent", "stations"))


def _scored_with_day(readings: DataFrame, rule: str) -> DataFrame:
    return (scored_readings(readings, rule, extra=["snapshot_id", "fetched_at"])
            .where(F.col("town").isNotNull())
            .withColumn("day", utc_date("fetched_at")))


def availability_by_town_daily(readings: DataFrame, rule: str = "open_only") -> DataFrame:
    """Percent availability per UTC day and town, with the readings and
    distinct snapshots behind it. Two combinable aggregation levels (per
    snapshot, then per day) count the snapshots without the row expansion
    of a distinct aggregate."""
    per_snapshot = (_scored_with_day(readings, rule)
                    .groupBy("day", "town", "snapshot_id")
                    .agg(F.sum("ratio").alias("s"), F.count(F.lit(1)).alias("n")))
    return (per_snapshot.groupBy("day", "town")
            .agg((F.sum("s") / F.sum("n") * F.lit(100.0)).alias("percent"),
                 F.sum("n").cast("bigint").alias("readings"),
                 F.count(F.lit(1)).alias("snapshots")))


def availability_by_town_hour_of_day(readings: DataFrame,
                                     rule: str = "open_only") -> DataFrame:
    """Typical daily profile: percent per town and UTC hour of day, pooled
    over all days."""
    scored = (scored_readings(readings, rule, extra=["fetched_at"])
              .where(F.col("town").isNotNull())
              .withColumn("hour", utc_hour("fetched_at")))
    return (scored.groupBy("town", "hour")
            .agg((F.avg("ratio") * F.lit(100.0)).alias("percent"),
                 F.count(F.lit(1)).alias("readings")))


def availability_by_town_weekday_hour(readings: DataFrame, rule: str = "open_only") -> DataFrame:
    """Percent per town, ISO weekday (1 = Monday ... 7 = Sunday) and UTC hour:
    commuter towns differ between working days and weekends, which the
    pooled hour-of-day profile hides."""
    scored = (scored_readings(readings, rule, extra=["fetched_at"])
              .where(F.col("town").isNotNull())
              .withColumn("weekday", (F.pmod(F.datediff(utc_date("fetched_at"), F.lit("1970-01-05")),
                                             F.lit(7)) + 1).cast("int"))
              .withColumn("hour", utc_hour("fetched_at")))
    return (scored.groupBy("town", "weekday", "hour")
            .agg((F.avg("ratio") * F.lit(100.0)).alias("percent"),
                 F.count(F.lit(1)).alias("readings")))


def peak_hours_per_town(hourly: DataFrame) -> DataFrame:
    """Hour of day with the lowest and with the highest percent per town;
    ties go to the earliest hour. Pure aggregation over struct ordering."""
    low = F.min(F.struct(F.col("percent"), F.col("hour")))
    high = F.max(F.struct(F.col("percent"), (-F.col("hour")).alias("neg_hour")))
    return (hourly.groupBy("town")
            .agg(low.alias("lo"), high.alias("hi"))
            .select("town",
                    F.col("lo.hour").cast("int").alias("low_hour"),
                    F.col("lo.percent").alias("low_percent"),
                    (-F.col("hi.neg_hour")).cast("int").alias("high_hour"),
                    F.col("hi.percent").alias("high_percent")))


def availability_cube(readings: DataFrame, rule: str = "open_only") -> DataFrame:
    """Percent rolled up by (town, day), town, day and overall.

    Readings are first reduced to ``(town, day, sum, count)``; the cube then
    runs over that small table, so the grouping-set expansion never touches
    the raw rows and the subtotal means stay exact."""
    partial = (_scored_with_day(readings, rule)
               .groupBy("town", "day")
               .agg(F.sum("ratio").alias("s"), F.count(F.lit(1)).alias("n")))
    gid = F.col("gid")
    level = (F.when(gid == 0, "town_day").when(gid == 1, "town")
             .when(gid == 2, "day").otherwise("all"))
    return (partial.cube("town", "day")
            .agg(F.grouping_id("town", "day").alias("gid"), F.sum("s").alias("s"), F.sum("n").alias("n"))
            .select(level.alias("level"), "town", "day",
                    (F.col("s") / F.col("n") * F.lit(100.0)).alias("percent"),
                    F.col("n").cast("bigint").alias("readings")))


def town_rank_by_day(daily: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Competition rank of towns per day, best first, with gaps after ties.

    Percents within ``rel_tol`` (relative) of the previous one in descending
    order join its tie group; a group's rank is the position of its first
    member, which is 1 + the number of strictly better towns. Windows are per
    day, over one row per town."""
    by_day = Window.partitionBy("day").orderBy(F.col("percent").desc(), F.col("town"))
    prev = F.lag("percent").over(by_day)
    scale = F.greatest(F.abs(prev), F.abs(F.col("percent")))
    new_group = F.when(prev.isNull() | ((prev - F.col("percent")) > scale * F.lit(rel_tol)), 1).otherwise(0)
    running = Window.partitionBy("day").orderBy(F.col("percent").desc(), F.col("town")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (daily.select("day", "town", "percent")
              .withColumn("pos", F.row_number().over(by_day))
              .withColumn("new_group", new_group)
              .withColumn("grp", F.sum("new_group").over(running)))
    per_group = Window.partitionBy("day", "grp")
    per_day = Window.partitionBy("day")
    return ranked.select(
        "day", "town", "percent",
        F.min("pos").over(per_group).cast("int").alias("rank"),
        F.count(F.lit(1)).over(per_day).cast("int").alias("towns"))


def town_rolling_availability(readings: DataFrame, hours: int = 3,
                              rule: str = "open_only") -> DataFrame:
    """Trailing availability per town at every snapshot: the mean over the
    town's readings with fetched_at in (t - hours, t].

    Readings are first reduced to one ``(sum, count)`` row per snapshot and
    town; the range window then slides over those rows, one partition per
    town holding one row per snapshot."""
    per_snap = (scored_readings(readings, rule, extra=["snapshot_id", "fetched_at"])
                .where(F.col("town").isNotNull())
                .groupBy("snapshot_id", "town")
                .agg(F.max("fetched_at").alias("fetched_at"),
                     F.sum("ratio").alias("s"), F.count(F.lit(1)).alias("n"))
                .withColumn("t_us", F.unix_micros("fetched_at")))
    span = hours * _US_PER_HOUR
    trailing = Window.partitionBy("town").orderBy("t_us").rangeBetween(-(span - 1), 0)
    return per_snap.select(
        "snapshot_id", "fetched_at", "town",
        (F.sum("s").over(trailing) / F.sum("n").over(trailing) * F.lit(100.0)).alias("percent_3h"),
        F.sum("n").over(trailing).cast("bigint").alias("readings_3h"))


def town_availability_change(daily: DataFrame) -> DataFrame:
    """Day-over-day change of each town's percent; missing days are skipped."""
    w = Window.partitionBy("town").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_pct = F.lag("percent").over(w)
    return daily.select("town", "day", "percent", prev_day.alias("prev_day"),
                        (F.col("percent") - prev_pct).alias("change"))


def sum_count_by_town(readings: DataFrame, rule: str = "open_only") -> DataFrame:
    """Mergeable partial means: ``ratio_sum`` and ``n`` per UTC day and town.
    Partials of separate batches merge exactly with
    :func:`merge_partial_means`."""
    return (_scored_with_day(readings, rule)
            .groupBy("day", "town")
            .agg(F.sum("ratio").alias("ratio_sum"), F.count(F.lit(1)).alias("n")))


def merge_partial_means(partials: DataFrame, start=None, end=None) -> DataFrame:
    """Merge daily partial sums and counts into per-town percents, optionally
    within an inclusive date range."""
    if start is not None:
        partials = partials.where(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        partials = partials.where(F.col("day") <= F.lit(end).cast("date"))
    return (partials.groupBy("town")
            .agg((F.sum("ratio_sum") / F.sum("n") * F.lit(100.0)).alias("percent"),
                 F.sum("n").cast("bigint").alias("n")))


def town_mean(readings: DataFrame, town: str, rule: str = "not_closed") -> DataFrame:
    """Mean ratio (a fraction) of one town, matched exactly. An ungrouped
    aggregate, so a town without readings still gives one row (null, 0)."""
    scored = scored_readings(readings.where(F.col("commune") == F.lit(town)), rule)
    return scored.agg(F.avg("ratio").alias("mean_ratio"),
                      F.count(F.lit(1)).alias("readings")) \
        .select(F.lit(town).cast("string").alias("town"), "mean_ratio", "readings")


def town_ratio_union(readings: DataFrame, towns: DataFrame,
                     rule: str = "open_only") -> DataFrame:
    """Concatenate the per-town ratio tables of a list of towns, repeats kept.

    ``towns`` is a one-column DataFrame (``town``); a town listed twice joins
    twice, which is the UNION ALL of the per-town tables, done as one equi-join
    instead of one scan per town."""
    scored = scored_readings(readings, rule)
    return (scored.join(towns.select(F.col("town").alias("_listed")),
                        F.col("town") == F.col("_listed"))
            .select("reading_id", "town", "ratio"))


def towns_frame(spark: SparkSession, towns: Iterable[str | None]) -> DataFrame:
    """A town list as a one-column DataFrame (order and repeats kept)."""
    schema = T.StructType([T.StructField("town", T.StringType())])
    return spark.createDataFrame([(t,) for t in towns], schema)


def availability_quantiles_approx(readings: DataFrame, rule: str = "open_only",
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of ratios per town.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so memory
    per group is bounded by ``accuracy`` whatever the number of readings; the
    rank error is at most ``n / accuracy``."""
    scored = scored_readings(readings, rule).where(F.col("town").isNotNull())
    q = F.percentile_approx("ratio", [0.1, 0.5, 0.9], accuracy)
    return (scored.groupBy("town")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("town", "readings", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))
