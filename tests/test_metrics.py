"""Metric-sample jobs and alert episodes against DuckDB statements, plus
hand-made series with resets, gaps and holds."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir

from cardwatch.operators import alerts as al


def _samples(spark, rows):
    t0 = dt.datetime(2026, 11, 1, 0, 0, 0)
    data = [(t0 + dt.timedelta(seconds=s), m, labels, v) for s, m, labels, v in rows]
    return spark.createDataFrame(data, "ts timestamp, metric string, labels map<string,string>, value double")


def test_alert_hold_and_clear(spark):
    lab = {"instance": "a"}
    # made-up recall gauge: dips below 0.8 for 20 s (clears before the 30 s
    # hold of the warning rule), then dips again for 60 s
    rows = [(0, "fraud_model_recall", lab, 0.9), (10, "fraud_model_recall", lab, 0.75), (30, "fraud_model_recall", lab, 0.76),
            (40, "fraud_model_recall", lab, 0.85), (50, "fraud_model_recall", lab, 0.6), (80, "fraud_model_recall", lab, 0.65),
            (110, "fraud_model_recall", lab, None)]
    out = al.alert_states(_samples(spark, rows), al.rules_frame(spark)).toPandas()
    warn = out[out.rule == "FraudRecallWarning"].sort_values("started_at")
    assert len(warn) == 2
    assert warn.iloc[0]["firing_at"] is pd_nat() or str(warn.iloc[0]["firing_at"]) == "NaT"
    assert str(warn.iloc[1]["firing_at"]).endswith("00:01:20")
    assert str(warn.iloc[1]["ended_at"]).endswith("00:01:50")
    crit = out[out.rule == "FraudRecallCritical"]
    assert len(crit) == 1 and crit.iloc[0]["value_at_firing"] == 0.65


def pd_nat():
    import pandas as pd

    return pd.NaT


def test_derived_rules(spark):
    # made-up scrapes every two minutes: for an hour one prediction a second at
    # 0.1 s, then for an hour one a minute at 3 s with every request failing
    rows, slow = [], 0
    for i in range(61):
        fast = 120.0 * min(i, 30)
        slow = 2.0 * max(i - 30, 0)
        for metric, low, high in (("prediction_latency_seconds_bucket", "0.5", "4"), ("fraud_probability_bucket", "0.2", "0.8")):
            for le, v in ((low, fast), (high, fast + slow), ("+Inf", fast + slow)):
                rows.append((120 * i, metric, {"instance": "a", "le": le}, v))
        rows.append((120 * i, "fraud_predictions_total", {"instance": "a"}, fast + slow))
        rows.append((120 * i, "api_requests_total", {"instance": "a", "status": "200"}, fast))
        rows.append((120 * i, "api_requests_total", {"instance": "a", "status": "503"}, slow))
    out = al.alert_states(al.derived_samples(_samples(spark, rows)), al.rules_frame(spark, al.DERIVED_RULES)).toPandas()
    found = {r.rule: (str(r.started_at)[11:16], str(r.firing_at)[11:16]) for r in out.itertuples()}
    assert len(out) == len(found)
    # fast answers fill the windows up to 01:00; the five-minute window that ends
    # at 01:05 is the first without any
    assert found["FraudPredictionVolumeDrop"] == ("01:05", "01:10")
    assert found["APIHighErrorRate"] == ("01:05", "01:08")
    assert found["APIHighLatency"] == ("01:05", "01:10")
    # one slow answer in thirty already lifts the 99th percentile
    assert found["APILatencyCritical"] == ("01:04", "01:07")
    # the median stays low while most predictions are, and ends with them
    assert found["LowConfidencePredictions"] == ("00:02", "00:12")


def test_prediction_alerts_brute_force(spark):
    from cardwatch.plans import monitoring as pm

    d = data_dir("sf0.01")
    gauges = pm.prediction_gauges(spark, d).toPandas()
    ends = gauges.groupby("metric")["ts"].agg(["min", "max", "count"])
    assert ends["max"].nunique() == 1
    assert (((ends["max"] - ends["min"]).dt.total_seconds() / 60 + 1) == ends["count"]).all()
    want = set()
    for rule in al.THRESHOLD_RULES:
        g = gauges[gauges.metric == rule.metric].sort_values("ts")
        start = fired = None
        for ts, v in [*zip(g.ts, g.value, strict=True), (None, None)]:
            met = v is not None and (v < rule.threshold if rule.op == "<" else v > rule.threshold)
            if met:
                start = start or ts
                if fired is None and (ts - start).total_seconds() >= rule.hold_seconds:
                    fired = ts
            elif start is not None:
                want.add((rule.name, start, fired, ts))
                start = fired = None
    got = pm.prediction_alerts(spark, d).toPandas()
    rows = {(r.rule, r.started_at, *(None if t is pd_nat() or str(t) == "NaT" else t for t in (r.firing_at, r.ended_at))) for r in got.itertuples()}
    assert rows == want and want
