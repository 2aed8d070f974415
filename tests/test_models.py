"""Quality laws of the models on the sf0.01 tables: the forecast beats
"no change" on the hold-out week, and the empty-risk scores rank well."""

import datetime as dt

import numpy as np
import pandas as pd

from stationpulse.operators import models as md
from stationpulse.plans.common import readings


def test_forecast_beats_persistence(spark, data_root):
    rd = readings(spark, f"{data_root}/sf0.01")
    fc = md.availability_forecast(rd)
    truth = md.value_ahead(md.bike_series(rd), "bikes", 50, 70, 60, "truth")
    ev = (fc.join(truth.select("number", "snapshot_id", "bikes", "truth"), ["number", "snapshot_id"])
          .where("truth IS NOT NULL").toPandas())
    assert len(ev) > 1000
    assert (ev.predicted >= 0).all()
    assert (ev.predicted - ev.truth).abs().mean() <= (ev.bikes - ev.truth).abs().mean()


def test_value_ahead_matches_brute_force(spark, data_root):
    rd = readings(spark, f"{data_root}/sf0.001")
    series = md.bike_series(rd)
    got = md.value_ahead(series, "bikes", 50, 70, 60, "truth").toPandas()
    pdf = series.select("number", "snapshot_id", "t_us", "bikes").toPandas()
    want = {}
    for number, grp in pdf.groupby("number"):
        ts = grp.t_us.to_numpy()
        for sid, t in zip(grp.snapshot_id, ts):
            ok = (ts >= t + 50 * 60e6) & (ts <= t + 70 * 60e6)
            if ok.any():
                cand = grp[ok]
                j = np.lexsort((cand.t_us.to_numpy(), np.abs(cand.t_us.to_numpy() - t - 60 * 60e6)))[0]
                want[(number, sid)] = cand.bikes.iloc[j]
    got_map = {(r.number, r.snapshot_id): r.truth for r in got.itertuples() if not pd.isna(r.truth_t_us)}
    assert set(got_map) == set(want)
    assert all((pd.isna(got_map[k]) and pd.isna(want[k])) or got_map[k] == want[k] for k in want)


def test_empty_risk_auc(spark, data_root):
    rd = readings(spark, f"{data_root}/sf0.01")
    scores = md.empty_risk_classifier(rd)
    labels = md.empty_labels(md.bike_series(rd)).select("number", "snapshot_id", "label")
    ev = scores.join(labels, ["number", "snapshot_id"]).toPandas()
    assert ev.probability.between(0, 1).all()
    ranks = ev.probability.rank().to_numpy()
    y = ev.label.to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.75


def test_empty_labels_match_brute_force(spark, data_root):
    rd = readings(spark, f"{data_root}/sf0.001")
    labelled = md.empty_labels(md.bike_series(rd)).select("number", "snapshot_id", "t_us", "empty", "label")
    pdf = labelled.toPandas()
    for _, grp in pdf.groupby("number"):
        ts = grp.t_us.to_numpy()
        empty = grp["empty"].to_numpy()
        for t, label in zip(ts, grp["label"].to_numpy()):
            window = (ts > t) & (ts <= t + 60 * 60_000_000)
            assert label == int(empty[window].any())


def test_rebalancing_needs_follow_risk_and_flow(spark, data_root):
    series = md.bike_series(readings(spark, f"{data_root}/sf0.01")).cache()
    needs = md.station_rebalancing_needs(series).toPandas()
    assert len(needs) and not needs.duplicated(["number", "hour_start"]).any()

    rows = series.select("number", "snapshot_id", "fetched_at", "t_us", "status", "bikes", "free").toPandas()
    rows = rows.sort_values(["number", "fetched_at", "snapshot_id"])
    rows["hour_start"] = rows.t_us // 3_600_000_000
    start = rows.t_us.max() - 7 * 86_400_000_000
    learnt = rows[rows.t_us <= start].copy()
    learnt["change"] = learnt.bikes - learnt.groupby("number").bikes.shift()
    sums = learnt.dropna(subset="change").groupby(["number", "hour_start"]).change.sum().reset_index()
    flow = sums.groupby(["number", sums.hour_start % 24]).change.mean().to_dict()
    first = rows[rows.t_us > start].groupby(["number", "hour_start"]).head(1).set_index(["number", "snapshot_id"])
    assert set(zip(needs.number, needs.snapshot_id)) == set(first.index)
    for r in needs.itertuples():
        hour = first.hour_start[(r.number, r.snapshot_id)] % 24
        assert np.isclose(r.net_flow, flow.get((r.number, hour), 0.0))
        if r.empty_probability >= 0.5 and r.empty_probability >= r.full_probability:
            want = max(1, np.ceil(1 - r.bikes - r.net_flow)) if not pd.isna(r.bikes) else None
        elif r.full_probability >= 0.5:
            want = -max(1, np.ceil(1 - r.free + r.net_flow)) if not pd.isna(r.free) else None
        else:
            want = 0
        assert pd.isna(r.bikes_to_move) if want is None else r.bikes_to_move == want
    assert (needs.bikes_to_move > 0).any() and (needs.bikes_to_move < 0).any()

    labels = md.empty_labels(series, count="free").select("number", "snapshot_id", "label").toPandas()
    scored = needs.merge(labels, on=["number", "snapshot_id"])
    full = scored.label == 1
    ranks = scored.full_probability.rank()
    assert (ranks[full].sum() - full.sum() * (full.sum() + 1) / 2) / (full.sum() * (~full).sum()) >= 0.75


def made_up_readings(spark, bikes_at, stations, days=6):
    """Hourly readings of stations with 20 stands, made up for the test."""
    first = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for hour in range(24 * days):
        for station in stations:
            bikes = bikes_at(station, hour)
            rows.append((len(rows), hour, first + dt.timedelta(hours=hour), station, "OPEN", str(bikes), str(20 - bikes)))
    return spark.createDataFrame(rows, "reading_id long, snapshot_id long, fetched_at timestamp, number string, "
                                       "status string, available_bikes string, available_bike_stands string")


def test_planted_fault_is_an_anomaly(spark):
    days = 16
    fault = 24 * 9 + 5
    made_up = made_up_readings(spark, lambda s, hour: 19 if (s, hour) == ("B", fault) else 5 + hour // 24 % 2, "AB", days)
    scores = md.station_anomaly_scores(made_up).toPandas()
    found = scores[scores.anomalous]
    assert len(scores) == 2 * 24 * days
    assert [(r.number, r.bikes) for r in found.itertuples()] == [("B", 19.0)]


def test_planted_profiles_are_recognised(spark):
    def bikes_at(station, hour):
        working = 8 <= hour % 24 < 18
        return {"h": 3 if working else 17, "o": 17 if working else 3, "p": 10}[station[0]]

    stations = [f"{kind}{i}" for kind in "hop" for i in range(4)]
    found = md.station_usage_profile_clusters(made_up_readings(spark, bikes_at, stations)).collect()
    names = {"h": "commuter_origin", "o": "commuter_destination", "p": "leisure"}
    assert {r.number: r.profile for r in found} == {s: names[s[0]] for s in stations}
