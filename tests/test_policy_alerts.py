"""Retraining policies and alert deliveries: worked examples, DuckDB
statements and edge cases of made-up payloads."""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
import pytest
from conftest import check_against_sql, data_dir

from cardwatch.operators import policy as pol
from cardwatch.plans import alerting as pa
from cardwatch.sources import payloads as pl


def _history(spark, days, recall, auc, psi):
    t0 = dt.datetime(2026, 8, 1, 0, 0, 0)
    rows = [("m", t0 + dt.timedelta(days=d), int(d), r, a, p) for d, r, a, p in zip(days, recall, auc, psi)]
    return spark.createDataFrame(rows, "model_id string, ts timestamp, days_elapsed int, recall double, auc double, max_psi double")


def test_backtest_example(spark):
    days = list(range(0, 90, 5))
    h = _history(spark, days, [0.85 - 0.005 * d for d in days], [0.9] * len(days), [0.05 + 0.005 * d for d in days])
    out = {r["policy"]: (r["retrain_count"], r["missed_alerts"]) for r in pol.backtest(pol.policy_decisions(h)).collect()}
    assert out == {"threshold_based": (13, 0), "periodic_weekly": (8, 6), "periodic_biweekly": (5, 8), "hybrid": (14, 0)}


def test_periodic_counts(spark):
    days = list(range(0, 90, 3))
    h = _history(spark, days, [0.9] * len(days), [0.9] * len(days), [0.1] * len(days))
    out = {r["policy"]: r["retrain_count"] for r in pol.backtest(pol.policy_decisions(h)).collect()}
    assert out["periodic_weekly"] == 9 and out["periodic_biweekly"] == 5


def test_threshold_reason_text(spark):
    h = _history(spark, [0, 1], [0.65, 0.9], [0.9, 0.9], [0.1, 0.1])
    rows = sorted(pol.threshold_decisions(h).collect(), key=lambda r: r["ts"])
    assert rows[0]["reason"] == "recall=0.6500 < 0.75" and rows[0]["fired"]
    assert rows[1]["reason"] == "no trigger" and not rows[1]["fired"]


def test_hybrid_cooldown(spark):
    t0 = dt.datetime(2026, 8, 1)
    rows = [("m", t0, 0, 0.6, 0.9, 0.1), ("m", t0 + dt.timedelta(hours=3), 0, 0.6, 0.9, 0.1)]
    h = spark.createDataFrame(rows, "model_id string, ts timestamp, days_elapsed int, recall double, auc double, max_psi double")
    d = sorted(pol.policy_decisions(h).where("policy = 'hybrid'").collect(), key=lambda r: r["ts"])
    assert d[0]["fired"] and d[0]["reason"].startswith("Threshold trigger: recall=0.6000")
    assert not d[1]["fired"] and d[1]["reason"] == "Cooldown: 3.0h < 12h"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retrain_threshold_sql(spark, folder):
    d = data_dir(folder)
    check_against_sql(pa.retrain_threshold(spark, d), d, pa.RETRAIN_THRESHOLD_SQL, ["model_id", "ts"])


def _payloads(spark, bodies):
    t0 = dt.datetime(2026, 11, 1)
    rows = [(i, t0 + dt.timedelta(minutes=10 * i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, received_at timestamp, payload string")


def _alert(name, status="firing", severity="critical", value=None, team="ml"):
    a = {"status": status, "labels": {"alertname": name, "severity": severity, "team": team}, "annotations": {}}
    if value is not None:
        a["annotations"]["value"] = value
    return a


def test_interpretation(spark):
    # made-up webhook bodies, including broken ones
    bodies = [
        json.dumps({"alerts": [_alert("Other"), _alert("FraudRecallWarning", value="0.61"), _alert("DataDriftDetected", value=" 0.4 "),
                               _alert("FraudRecallCritical", value="n/a"), _alert("FraudRecallCritical", value="NaN", status="resolved")]}),
        json.dumps({"alerts": [_alert("Other")]}),
        json.dumps({"alerts": []}),
        '{"alerts": [',
        "{}",
        "[1, 2]",
    ]
    out = {r["payload_id"]: r for r in pl.interpret(_payloads(spark, bodies)).collect()}
    assert out[0]["trigger_reason"] == "recall_drop" and out[0]["current_recall"] == 0.61 and out[0]["drift_score"] == 0.4
    assert out[0]["alert_names"] == ["Other", "FraudRecallWarning", "DataDriftDetected", "FraudRecallCritical"]
    assert out[1]["trigger_reason"] == "performance_degradation"
    assert out[2]["trigger_reason"] is None and out[2]["alert_names"] == []
    assert out[3]["parse_ok"] is False and out[3]["alert_names"] is None
    assert out[4]["parse_ok"] is True and out[4]["trigger_reason"] is None
    assert out[5]["parse_ok"] is False


def test_routing_and_inhibition(spark):
    bodies = [
        json.dumps({"alerts": [_alert("FraudRecallCritical"), _alert("X", severity="warning"), _alert("X", severity="critical")]}),
        json.dumps({"alerts": [_alert("FraudRecallCritical")]}),
    ]
    df = _payloads(spark, bodies)
    r = {(x["payload_id"], x["pos"]): x for x in pl.routing(df).collect()}
    assert r[(0, 0)]["receiver"] == "ci-cd-retrain" and r[(0, 0)]["repeat_interval_s"] == 1800 and r[(0, 0)]["notify"]
    assert not r[(1, 0)]["notify"]  # ten minutes later, inside the 30-minute repeat interval
    assert r[(0, 1)]["receiver"] == "log-only" and r[(0, 1)]["group_wait_s"] == 30
    inh = {(x["payload_id"], x["pos"]): x["inhibited"] for x in pl.inhibition(df).collect()}
    assert inh[(0, 1)] is True and inh[(0, 2)] is False and inh[(0, 0)] is False


def test_alert_decisions_default_values(spark):
    bodies = [json.dumps({"alerts": [_alert("FraudAPIDown")]}), json.dumps({"alerts": [_alert("FraudAPIDown")]})]
    out = sorted(pa.retrain_decisions(_payloads(spark, bodies)).collect(), key=lambda r: r["payload_id"])
    assert out[0]["recall"] == 0.5 and out[0]["psi"] == 0.3 and out[0]["retrain"]
    assert out[0]["decision_reason"] == "Threshold trigger: recall=0.5000 < 0.75; PSI=0.3000 > 0.2"
    assert not out[1]["retrain"] and out[1]["decision_reason"].startswith("Cooldown: 0.2h")


def test_odd_payloads(spark):
    # made-up webhook bodies: text after the object, an element that is no alert, a type suffix
    recall = _alert("FraudRecallCritical", value="0.5d")
    bodies = ['{"alerts": []} x', json.dumps({"alerts": [7, _alert("FraudRecallWarning", value="0.61"), recall]})]
    got = {r["payload_id"]: r for r in pl.interpret(_payloads(spark, bodies)).collect()}
    assert not got[0]["parse_ok"]
    assert got[1]["alert_names"] == ["FraudRecallWarning", "FraudRecallCritical"] and got[1]["current_recall"] == 0.61
    assert [r["pos"] for r in pl.firing_alerts(_payloads(spark, bodies)).orderBy("pos").collect()] == [1, 2]


def _brute_decisions(events):
    """Hybrid policy, one event after the other: which fire."""
    clock, last, fired = events[0][1], None, []
    for _, ts, recall in events:
        hit = recall < 0.75
        if last is None or ts - last >= dt.timedelta(hours=12):
            over = ts - clock >= dt.timedelta(days=14)
            clock = ts if over else clock
            last = ts if hit or over else last
            fired.append(hit or over)
        else:
            fired.append(False)
    return fired


def test_one_long_sequence_decides_like_one_event_at_a_time(spark):
    rng = random.Random(5)
    hours = sorted(rng.choice([rng.uniform(0, 2000), 6.0 * rng.randrange(300)]) for _ in range(400))
    # Few breaches, so that the schedule fires too; tied times keep the order of their ids.
    events = [(i, dt.datetime(2026, 1, 1) + dt.timedelta(hours=h), 0.5 if rng.random() < 0.01 else 0.9) for i, h in enumerate(hours)]
    df = spark.createDataFrame(events, "event_id long, ts timestamp, recall double").selectExpr("*", "0.9D AS auc", "0.1D AS max_psi")
    one = sorted(pol.hybrid_sequence(df).collect(), key=lambda r: r["event_id"])
    assert [r["fired"] for r in one] == _brute_decisions(events)
    assert {r["reason"].split()[0] for r in one if r["fired"]} == {"Threshold", "Periodic"}

    distinct = list({ts: (i, ts, recall) for i, ts, recall in events}.values())
    history = df.where(df["event_id"].isin([e[0] for e in distinct])).selectExpr("'m' AS model_id", "ts", "0 AS days_elapsed", "recall", "auc", "max_psi")
    model = sorted(pol.policy_decisions(history, {"hybrid": pol.POLICIES["hybrid"]}).collect(), key=lambda r: r["ts"])
    assert [r["fired"] for r in model] == _brute_decisions(distinct)


def test_repeats_are_suppressed_across_batches():
    # Made-up alerts: group a goes on in the second batch, where group b begins.
    rows = [("a", 0), ("a", 50), ("a", 100), ("a", 150), ("a", 210), ("b", 215), ("b", 220)]
    alerts = pd.DataFrame([(g, "", "", pd.Timestamp(t, unit="s"), 100, i, 0) for i, (g, t) in enumerate(rows)], columns=[*pl.ROUTE_GROUP, "received_at", "repeat_interval_s", "payload_id", "pos"])
    got = pd.concat(pl._suppress_repeats(iter([alerts[:3], alerts[3:]])))
    assert got["notify"].tolist() == [True, False, True, False, True, True, False]
