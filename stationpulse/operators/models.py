"""Predictive and descriptive models over station series: a one-hour
forecast of bikes, the risk of running empty within the hour, daily usage
profiles and anomaly scores.

The models are deliberately simple, learned with aggregations (medians,
rates, means per station and hour) so that training is a handful of
combinable aggregates over the whole history, and scoring is an equi-join to
a station-sized table. Hold-out readings are the last 7 days before the
newest fetch; only earlier readings (and labels known before the hold-out
starts) are used to fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.numbers import decimal_value
from stationpulse.functions.ratios import open_only_ratio
from stationpulse.functions.times import utc_hour, utc_hour_start
from stationpulse.sources.readings import station_series

_US_PER_MIN = 60_000_000
HOLDOUT_DAYS = 7


def bike_series(readings: DataFrame) -> DataFrame:
    """Station series with ``t_us`` (fetch time in microseconds), ``bikes``,
    ``free``, the open-only ``ratio``, ``empty`` and the UTC ``hour``."""
    s = station_series(readings, "fetched_at", "status", "available_bikes", "available_bike_stands")
    s = (s.withColumn("t_us", F.unix_micros("fetched_at"))
         .withColumn("bikes", decimal_value("available_bikes"))
         .withColumn("free", decimal_value("available_bike_stands")))
    return (s.withColumn("ratio", open_only_ratio(F.col("status"), F.col("bikes"), F.col("free")))
            .withColumn("empty", F.coalesce((F.col("status") == "OPEN") & (F.col("bikes") == 0),
                                            F.lit(False)))
            .withColumn("hour", utc_hour("fetched_at")))


def holdout_start(series: DataFrame) -> Column:
    """Microseconds of the hold-out start: 7 days before the newest fetch."""
    newest = series.select(F.max("t_us")).scalar()
    return newest - F.lit(HOLDOUT_DAYS * 24 * 60 * _US_PER_MIN)


def value_ahead(series: DataFrame, value: str, lo_min: int, hi_min: int, target_min: int,
                out: str) -> DataFrame:
    """Adds ``out``: the ``value`` of the same station's series reading whose
    time lies in [t + lo, t + hi] minutes and is nearest to t + target
    (null if none), and ``out_t_us``, its time.

    An as-of lookup as an equi-join on (station, time bucket): buckets are
    ``hi - lo`` minutes wide, so the look-ahead range touches at most two of
    them and each reading meets only the few readings of its station in
    those buckets."""
    width = (hi_min - lo_min) * _US_PER_MIN
    lo, hi, target = lo_min * _US_PER_MIN, hi_min * _US_PER_MIN, target_min * _US_PER_MIN
    ahead = series.select(F.col("number").alias("a_number"), F.col("t_us").alias("a_t"),
                          F.col(value).alias("a_value"),
                          F.floor(F.col("t_us") / width).alias("bucket"))
    asks = series.select("number", "snapshot_id", "t_us", F.explode(F.array_distinct(F.array(
        F.floor((F.col("t_us") + lo) / width), F.floor((F.col("t_us") + hi) / width)))).alias("bucket"))
    found = (asks.join(ahead, (asks["number"] == ahead["a_number"]) & (asks["bucket"] == ahead["bucket"]))
             .where((F.col("a_t") >= F.col("t_us") + lo) & (F.col("a_t") <= F.col("t_us") + hi))
             .groupBy("number", "snapshot_id")
             .agg(F.min(F.struct(F.abs(F.col("a_t") - F.col("t_us") - target).alias("gap"),
                                 F.col("a_t"), F.col("a_value"))).alias("m"))
             .select("number", "snapshot_id", F.col("m.a_value").alias(out),
                     F.col("m.a_t").alias(f"{out}_t_us")))
    return series.join(found, ["number", "snapshot_id"], "left")


def availability_forecast(readings: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """Bikes one hour ahead for every hold-out series reading with usable
    bikes: the current bikes plus the median one-hour change the station
    showed at that hour of day in training (falling back to the network's
    median for the hour, then to no change), never below 0. Medians minimise
    absolute error, and with no pattern they stay at 0, i.e. the current
    value."""
    base = series if series is not None else bike_series(readings)
    series = value_ahead(base, "bikes", 50, 70, 60, "truth")
    start = holdout_start(base)
    train = (series.where((F.col("t_us") <= start) & (F.col("truth_t_us") <= start)
                          & F.col("bikes").isNotNull() & F.col("truth").isNotNull())
             .withColumn("delta", F.col("truth") - F.col("bikes")))
    per_station = train.groupBy("number", "hour").agg(
        F.percentile_approx("delta", 0.5, 1000).alias("station_delta"))
    per_hour = train.groupBy("hour").agg(F.percentile_approx("delta", 0.5, 1000).alias("hour_delta"))
    hold = series.where((F.col("t_us") > start) & F.col("bikes").isNotNull())
    scored = hold.join(per_station, ["number", "hour"], "left").join(F.broadcast(per_hour), "hour", "left")  # 24 rows
    change = F.coalesce(F.col("station_delta"), F.col("hour_delta"), F.lit(0.0))
    return scored.select("number", "snapshot_id", "fetched_at",
                         F.greatest(F.lit(0.0), F.col("bikes") + change).alias("predicted"))


def _bike_band(bikes: Column) -> Column:
    """Bikes in bands: unusable, negative, exact counts up to 5, 6-9, 10-14 and 15+."""
    return (F.when(bikes.isNull(), F.lit(-1)).when(bikes < 0, F.lit(-2))
            .when(bikes <= 5, F.floor(bikes).cast("int"))
            .when(bikes < 10, F.lit(6)).when(bikes < 15, F.lit(10)).otherwise(F.lit(15)))


def empty_labels(series: DataFrame, minutes: int = 60, count: str = "bikes") -> DataFrame:
    """Adds ``label``: 1 when the station has an open series reading whose
    ``count`` is 0 with fetch time in (t, t + minutes], else 0. A range window
    per station, whose rows are bounded by its snapshots."""
    ahead = (Window.partitionBy("number").orderBy("t_us")
             .rangeBetween(1, minutes * _US_PER_MIN))
    out = F.coalesce((F.col("status") == "OPEN") & (F.col(count) == 0), F.lit(False))
    return series.withColumn("label", F.coalesce(F.max(out.cast("int")).over(ahead), F.lit(0)))


def run_out_risk(series: DataFrame, count: str = "bikes", smoothing: float = 20.0) -> DataFrame:
    """The hold-out rows of a :func:`bike_series` with ``probability``: the chance
    that the station's ``count`` (``bikes`` or ``free`` stands) reaches 0 within
    the next hour. The model is the smoothed rate of this among training readings
    in the same count band, status and hour of day, shrunk towards the band's
    rate, and adjusted by the station's own rate relative to its band (the
    station table is station-sized)."""
    labelled = empty_labels(series.withColumn("band", _bike_band(F.col(count)))
                            .withColumn("is_open", F.coalesce(F.col("status") == "OPEN", F.lit(False))), count=count)
    start = holdout_start(series)
    train = labelled.where(F.col("t_us") + F.lit(60 * _US_PER_MIN) <= start)
    # At most 11 bands, with two states and 24 hours: small enough to send to every task.
    band = F.broadcast(train.groupBy("band", "is_open").agg(F.avg("label").alias("band_rate")))
    cell = (train.groupBy("band", "is_open", "hour")
            .agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
            .join(band, ["band", "is_open"])
            .withColumn("cell_rate", (F.col("pos") + F.lit(smoothing) * F.col("band_rate"))
                        / (F.col("n") + F.lit(smoothing))))
    station = (train.join(band, ["band", "is_open"])
               .groupBy("number").agg(F.sum("label").alias("s_pos"), F.sum("band_rate").alias("s_exp"))
               .withColumn("lift", (F.col("s_pos") + F.lit(smoothing)) / (F.col("s_exp") + F.lit(smoothing))))
    cells = cell.select("band", "is_open", "hour", "cell_rate")
    scored = (labelled.where(F.col("t_us") > start)
              .join(F.broadcast(cells), ["band", "is_open", "hour"], "left")
              .join(band, ["band", "is_open"], "left")
              .join(station.select("number", "lift"), "number", "left"))
    base = F.coalesce(F.col("cell_rate"), F.col("band_rate"), F.lit(0.0))
    prob = F.least(F.lit(1.0), F.greatest(F.lit(0.0), base * F.coalesce(F.col("lift"), F.lit(1.0))))
    return scored.select(*series.columns, prob.alias("probability"))


def empty_risk_classifier(readings: DataFrame, smoothing: float = 20.0,
                          series: DataFrame | None = None) -> DataFrame:
    """Probability that a station runs empty within the next hour, for every
    hold-out series reading (see :func:`run_out_risk`)."""
    base = series if series is not None else bike_series(readings)
    return run_out_risk(base, "bikes", smoothing).select("number", "snapshot_id", "fetched_at", "probability")


def station_rebalancing_needs(series: DataFrame) -> DataFrame:
    """What a crew has to bring to or take from each station, per UTC clock hour
    of the hold-out week: judged at the station's first reading of that hour.

    ``net_flow`` is the usual change of its bikes in that hour of day, learnt
    from earlier readings. A station that is likely to run empty gets enough
    bikes to keep one after that change; one that is likely to fill up loses
    enough to keep a stand free (``bikes_to_move`` is negative)."""
    in_time = Window.partitionBy("number").orderBy("fetched_at", "snapshot_id")
    flows = (series.where(F.col("t_us") <= holdout_start(series))
             .withColumn("change", F.col("bikes") - F.lag("bikes").over(in_time)).where(F.col("change").isNotNull())
             .groupBy("number", "hour", utc_hour_start("fetched_at").alias("hour_start")).agg(F.sum("change").alias("change"))
             .groupBy("number", "hour").agg(F.avg("change").alias("net_flow")))
    first = F.row_number().over(Window.partitionBy("number", "hour_start").orderBy("fetched_at", "snapshot_id"))
    risks = (run_out_risk(series, "bikes").withColumnRenamed("probability", "empty_probability")
             .withColumn("hour_start", utc_hour_start("fetched_at")).withColumn("first", first).where("first = 1")
             .join(run_out_risk(series, "free").select("number", "snapshot_id", F.col("probability").alias("full_probability")),
                   ["number", "snapshot_id"])
             .join(flows, ["number", "hour"], "left").withColumn("net_flow", F.coalesce("net_flow", F.lit(0.0))))
    empty, full, bikes, free, flow = map(F.col, ("empty_probability", "full_probability", "bikes", "free", "net_flow"))
    bring = F.when(bikes.isNotNull(), F.greatest(F.lit(1), F.ceil(1 - bikes - flow)))
    take = F.when(free.isNotNull(), -F.greatest(F.lit(1), F.ceil(1 - free + flow)))
    move = F.when((empty >= 0.5) & (empty >= full), bring).when(full >= 0.5, take).otherwise(0)
    return risks.select("number", "hour_start", "snapshot_id", "bikes", "free", "net_flow", "empty_probability", "full_probability",
                        move.cast("long").alias("bikes_to_move"))


def station_anomaly_scores(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """How far each reading's bikes depart from the station's usual count at
    that hour of day: ``score = |bikes - mean| / stddev`` over the station's
    readings at that hour (null when the hour shows no variation), and
    ``anomalous`` when the score exceeds ``threshold``."""
    series = bike_series(readings).where(F.col("bikes").isNotNull())
    usual = series.groupBy("number", "hour").agg(F.avg("bikes").alias("expected"),
                                                 F.stddev_samp("bikes").alias("spread"),
                                                 F.count(F.lit(1)).alias("n"))
    scored = series.join(usual, ["number", "hour"])
    score = F.when(F.col("spread") > 0, F.abs(F.col("bikes") - F.col("expected")) / F.col("spread"))
    return scored.select("reading_id", "number", "fetched_at", "bikes", "expected",
                         score.alias("score"), F.coalesce(score > threshold, F.lit(False)).alias("anomalous"))


def usage_profiles(readings: DataFrame) -> DataFrame:
    """Each station's daily profile: mean open-only ratio per UTC hour, minus
    the station's overall mean, as 24 columns ``h00``..``h23``."""
    series = bike_series(readings)
    per_hour = series.groupBy("number", "hour").agg(F.avg("ratio").alias("r"))
    overall = series.groupBy("number").agg(F.avg("ratio").alias("m"))
    wide = per_hour.groupBy("number").pivot("hour", list(range(24))).agg(F.first("r"))
    cols = [F.coalesce(F.col(str(h)), F.col("m")) - F.col("m") for h in range(24)]
    return wide.join(overall, "number").select(
        "number", *[c.alias(f"h{h:02d}") for h, c in enumerate(cols)])


def station_usage_profile_clusters(readings: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Groups stations by the shape of their daily profile with k-means, and
    names each cluster by its centre: bikes leaving in the morning peak
    ('commuter_origin'), arriving then ('commuter_destination'), or
    neither ('leisure')."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = usage_profiles(readings)
    hours = [f"h{h:02d}" for h in range(24)]
    vectors = VectorAssembler(inputCols=hours, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    morning = (F.col("h09") + F.col("h10")) / 2 - (F.col("h05") + F.col("h06")) / 2
    evening = (F.col("h19") + F.col("h20")) / 2 - (F.col("h15") + F.col("h16")) / 2
    assigned = model.transform(vectors).select("number", "cluster", *hours) \
        .withColumn("morning_change", morning).withColumn("evening_change", evening)
    centre = assigned.groupBy("cluster").agg(F.avg("morning_change").alias("c_morning"))
    kind = (F.when(F.col("c_morning") < -0.05, "commuter_origin")
            .when(F.col("c_morning") > 0.05, "commuter_destination").otherwise("leisure"))
    return (assigned.join(centre, "cluster")
            .select("number", F.col("cluster").cast("int").alias("cluster"), kind.alias("profile"),
                    "morning_change", "evening_change"))
