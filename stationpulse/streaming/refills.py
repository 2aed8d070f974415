"""How long riders wait at empty stations: for each reading without bikes, the next
one of its station that has some."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stationpulse.functions.numbers import decimal_value
from stationpulse.sources.readings import distinct_readings
from stationpulse.streaming.readings import arriving_readings

WAIT_SCHEMA = "reading_id long, number string, fetched_at timestamp, refilled_at timestamp, wait_minutes double"


def _open_with(bikes: Column) -> Column:
    return (F.col("status") == "OPEN") & bikes


def _waits(rows: DataFrame, refilled: str) -> DataFrame:
    """Adds the waits to rows with the time of the refill in microseconds."""
    return rows.select("reading_id", "number", "fetched_at", F.timestamp_micros(refilled).alias("refilled_at"),
                       ((F.col(refilled) - F.unix_micros("fetched_at")) / F.lit(6e7)).alias("wait_minutes"))


def refill_times(readings: DataFrame, limit_hours: int = 6) -> DataFrame:
    """For each reading of an open station without bikes, the first later one
    with bikes that was fetched at most ``limit_hours`` after it, and the minutes
    between the two; nulls if there is none."""
    bikes, at = decimal_value("available_bikes"), F.unix_micros("fetched_at")
    rows = distinct_readings(readings, "number", "fetched_at", _open_with(bikes == 0).alias("empty"),
                             F.when(_open_with(bikes >= 1), at).alias("stocked"))
    ahead = Window.partitionBy("number").orderBy(at).rangeBetween(1, limit_hours * 3_600_000_000)
    return _waits(rows.withColumn("refilled", F.min("stocked").over(ahead)).where("empty"), "refilled")


_STATE = "ids array<long>, empty array<long>, stocked array<long>"


def _waits_of_station(limit: int, lateness: int):
    """The state function for waits of at most ``limit`` microseconds. A station's
    state holds its empty readings that are still open, and when it had bikes.

    The next watermark is at least ``lateness`` behind the station's own newest
    reading, and rows behind it count no more. So a reading whose time limit lies
    before that is final at once, and a long history leaves no more state than a
    short one."""
    def waits(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, empty, stocked = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [], [])))
        horizon = watermark = state.getCurrentWatermarkMs()
        for frame in () if state.hasTimedOut else frames:
            frame = frame[frame["at"] // 1000 >= watermark]
            if len(frame):
                horizon = max(horizon, (int(frame["at"].max()) - lateness) // 1000)
                without = frame[~frame["stocked"]]
                ids, first = np.unique(np.concatenate((ids, without["reading_id"])), return_index=True)
                empty = np.concatenate((empty, without["at"]))[first]
                stocked = np.unique(np.concatenate((stocked, frame.loc[frame["stocked"], "at"])))
        final = (empty + limit) // 1000 < horizon
        refilled = pd.Series(np.append(stocked, np.iinfo(np.int64).max)[np.searchsorted(stocked, empty[final], "right")], dtype="Int64")
        yield pd.DataFrame({"reading_id": ids[final], "number": key[0], "at": empty[final],
                            "refilled": refilled.mask(refilled > empty[final] + limit)})
        ids, empty = ids[~final], empty[~final]
        stocked = stocked[stocked // 1000 >= min([horizon, *empty // 1000])]
        if len(ids) or len(stocked):
            state.update((ids.tolist(), empty.tolist(), stocked.tolist()))
            state.setTimeoutTimestamp(int(empty.min() + limit if len(ids) else stocked.max()) // 1000)
        elif state.exists:
            state.remove()

    return waits


def run_refill_times(spark: SparkSession, source: str, root: str, limit_hours: int = 6, lateness: str = "48 hours",
                     max_files_per_trigger: int | None = None) -> str:
    """Appends what :func:`refill_times` says of each empty reading once no reading
    can change it any more: when the watermark, ``lateness`` behind the newest fetch
    time, has passed its time limit. Rows later than that are dropped. Returns
    the table path. Copies count once. The waits that are still open are kept in the
    checkpoint, and the file sink commits each batch once, so a restart neither
    loses nor repeats a row."""
    table = os.path.join(root, "refills")
    bikes = decimal_value("available_bikes")
    rows = (arriving_readings(spark, source, max_files_per_trigger).withWatermark("fetched_at", lateness)
            .where(_open_with((bikes == 0) | (bikes >= 1)))
            .select("reading_id", "number", "fetched_at", F.unix_micros("fetched_at").alias("at"), (bikes >= 1).alias("stocked")))
    waits = rows.groupBy("number").applyInPandasWithState(
        _waits_of_station(limit_hours * 3_600_000_000, pd.Timedelta(lateness) // pd.Timedelta(microseconds=1)),
        "reading_id long, number string, at long, refilled long", _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    (_waits(waits.withColumn("fetched_at", F.timestamp_micros("at")), "refilled")
     .writeStream.outputMode("append").format("parquet").option("path", table)
     .option("checkpointLocation", os.path.join(root, "_checkpoints", "refills"))
     .trigger(availableNow=True).start().awaitTermination())
    return table
