"""Alert-router webhook deliveries: parsing, interpretation, routing and
inhibition.

Every delivery is handled with higher-order functions over its own
``alerts`` array, so interpretation is a projection with no shuffle;
only repeat suppression in routing needs an ordered pass per group.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.text import parse_float
from cardwatch.runtime import ship_package, stored
from cardwatch.sources import json_text

PAYLOAD = "parse_ok boolean, alerts array<struct<status:string,labels:map<string,string>,annotations:map<string,string>>>"
_TEXTS = pa.map_(pa.string(), pa.string())
PARSED = pa.struct(
    {"parse_ok": pa.bool_(), "alerts": pa.list_(pa.struct({"status": pa.string(), "labels": _TEXTS, "annotations": _TEXTS}))}
)
PAYLOADS_AT_ONCE = 200

# Alert names that map to a retraining reason.
RECALL_ALERTS = ["FraudRecallCritical", "FraudRecallWarning"]
DRIFT_ALERTS = ["DataDriftCritical", "DataDriftDetected"]
PERFORMANCE_ALERTS = ["LowConfidencePredictions", "APILatencyCritical", "APIHighErrorRate", "FraudAPIDown"]

# Alert names routed straight to the retraining receiver.
RETRAIN_ROUTE_ALERTS = ["FraudRecallCritical", "DataDriftCritical", "DataDriftDetected", "APILatencyCritical", "FraudAPIDown"]


def _text_map(value) -> dict[str, str | None]:
    """String values as they are, others as JSON text, null as null."""
    if not isinstance(value, dict):
        return {}
    return {k: v if v is None or type(v) is str else json_text.to_text(v) for k, v in value.items()}


def _parse_payload(text: str | None) -> dict:
    doc = json_text.parse(text)
    alerts = doc.get("alerts") if isinstance(doc, dict) else None
    # An element that is not an object keeps its place and never fires.
    alerts = [a if isinstance(a, dict) else {} for a in alerts] if isinstance(alerts, list) else []
    own = [
        {
            "status": a["status"] if type(a.get("status")) is str else None,
            "labels": list(_text_map(a.get("labels")).items()),
            "annotations": list(_text_map(a.get("annotations")).items()),
        }
        for a in alerts
    ]
    return {"parse_ok": isinstance(doc, dict), "alerts": own}


def _parse_payloads(payloads: pa.Array) -> pa.Array:
    """Parse a few texts at a time: as Python objects they take many times the memory
    that they take in the result."""
    parts = [payloads[i : i + PAYLOADS_AT_ONCE] for i in range(0, len(payloads), PAYLOADS_AT_ONCE)]
    return pa.concat_arrays([pa.array([_parse_payload(text.as_py()) for text in part], PARSED) for part in parts] or [pa.array([], PARSED)])


def parsed(payloads: DataFrame, col: str = "payload") -> DataFrame:
    """Add ``parse_ok`` (the text is a JSON object) and ``doc`` with its alerts."""
    ship_package(payloads.sparkSession)
    return payloads.withColumn("doc", F.arrow_udf(_parse_payloads, PAYLOAD)(col)).withColumn("parse_ok", F.col("doc.parse_ok"))


def reason_of(name: Column) -> Column:
    return (
        F.when(name.isin(RECALL_ALERTS), F.lit("recall_drop"))
        .when(name.isin(DRIFT_ALERTS), F.lit("drift_alert"))
        .when(name.isin(PERFORMANCE_ALERTS), F.lit("performance_degradation"))
    )


def _firing(doc: Column) -> Column:
    alerts = F.coalesce(doc["alerts"], F.array().cast("array<struct<status:string,labels:map<string,string>,annotations:map<string,string>>>"))
    return F.filter(alerts, lambda a: F.coalesce(a["status"] == "firing", F.lit(False)))


def interpret(payloads: DataFrame) -> DataFrame:
    """One row per delivery: parse flag, retraining reason, latest recall
    and drift values and the names of firing alerts."""
    p = parsed(payloads)
    firing = _firing(F.col("doc"))
    names = F.transform(firing, lambda a: a["labels"]["alertname"])
    reasons = F.filter(F.transform(names, reason_of), lambda r: r.isNotNull())
    trigger = F.when(F.size(firing) == 0, F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(reasons, F.lit(1)), F.lit("performance_degradation"))
    )

    def last_value(kind: str) -> Column:
        vals = F.filter(
            F.transform(
                F.filter(firing, lambda a: reason_of(a["labels"]["alertname"]) == kind),
                lambda a: parse_float(a["annotations"]["value"]),
            ),
            lambda v: v.isNotNull(),
        )
        return F.try_element_at(vals, F.lit(-1))

    return p.select(
        "payload_id",
        "received_at",
        "parse_ok",
        F.when(F.col("parse_ok"), trigger).alias("trigger_reason"),
        F.when(F.col("parse_ok"), last_value("recall_drop")).alias("current_recall"),
        F.when(F.col("parse_ok"), last_value("drift_alert")).alias("drift_score"),
        F.when(F.col("parse_ok"), names).alias("alert_names"),
    )


def firing_alerts(payloads: DataFrame) -> DataFrame:
    """One row per firing alert of every valid delivery, with its position
    in the delivery's alert list."""
    p = parsed(payloads).where("parse_ok")
    alerts = F.coalesce(F.col("doc.alerts"), F.array().cast("array<struct<status:string,labels:map<string,string>,annotations:map<string,string>>>"))
    e = p.select("payload_id", "received_at", F.posexplode(alerts).alias("pos", "a"))
    e = e.where(F.col("a.status") == "firing")
    return e.select(
        "payload_id",
        "received_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.labels").alias("labels"),
        F.col("a.labels")["alertname"].alias("alertname"),
        F.col("a.labels")["severity"].alias("severity"),
        F.col("a.labels")["team"].alias("team"),
    )


def route(alertname: Column, severity: Column):
    """Receiver, group wait and repeat interval by the routing tree (first
    match wins)."""
    named = alertname.isin(RETRAIN_ROUTE_ALERTS)
    crit = severity == "critical"
    warn = severity == "warning"
    receiver = F.when(named, "ci-cd-retrain").when(crit, "ci-cd-retrain").when(warn, "log-only").otherwise("log-only")
    wait = F.when(named, 10).when(crit, 15).when(warn, 30).otherwise(30)
    repeat = F.when(named, 1800).when(crit, 3600).when(warn, 7200).otherwise(14400)
    return receiver, wait.cast("int"), repeat.cast("int")


ROUTE_SCHEMA = "payload_id long, pos int, notify boolean"
ROUTE_GROUP = ["_g_alertname", "_g_severity", "_g_team"]


def _suppress_repeats(frames):
    """Decide in order of group and time; only the last notification of the
    current group is kept from one batch to the next."""
    group, last = None, None
    for pdf in frames:
        notify = []
        for *key, t, rep in zip(*(pdf[c] for c in ROUTE_GROUP), pdf["received_at"], pdf["repeat_interval_s"]):
            if key != group:
                group, last = key, None
            secs = pd.Timestamp(t).value / 1e9
            if last is None or secs - last >= rep:
                notify.append(True)
                last = secs
            else:
                notify.append(False)
        yield pd.DataFrame({"payload_id": pdf["payload_id"].astype("int64"), "pos": pdf["pos"].astype("int32"), "notify": notify})


def routing(payloads: DataFrame) -> DataFrame:
    """Route every firing alert and decide whether it is notified or
    suppressed as a repeat within its (alertname, severity, team) group."""
    a = firing_alerts(payloads)
    receiver, wait, repeat = route(F.col("alertname"), F.col("severity"))
    a = a.select("payload_id", "received_at", "pos", "alertname", "severity", "team", receiver.alias("receiver"),
                 wait.alias("group_wait_s"), repeat.alias("repeat_interval_s"))
    group = [F.coalesce(F.col(c), F.lit("\u0000")).alias(f"_g_{c}") for c in ("alertname", "severity", "team")]
    a = stored(a, "firing-alerts")  # parsed once for the decisions and the result
    keyed = a.select("payload_id", "pos", "received_at", "repeat_interval_s", *group)
    ordered = keyed.repartition(*ROUTE_GROUP).sortWithinPartitions(*ROUTE_GROUP, F.col("received_at").asc_nulls_last(), "payload_id", "pos")
    flags = ordered.mapInPandas(_suppress_repeats, ROUTE_SCHEMA)
    return a.join(flags, ["payload_id", "pos"]).select(
        "payload_id", "pos", "alertname", "severity", "receiver", "group_wait_s", "repeat_interval_s", "notify"
    )


def inhibition(payloads: DataFrame, equal=("alertname",)) -> DataFrame:
    """Mark firing warnings hidden by a firing critical alert of the same
    delivery whose ``equal`` labels match (absent on both counts as equal)."""
    p = parsed(payloads).where("parse_ok")
    firing = _firing(F.col("doc"))
    p = p.select("payload_id", "doc", firing.alias("firing"))
    alerts = F.coalesce(F.col("doc.alerts"), F.array().cast("array<struct<status:string,labels:map<string,string>,annotations:map<string,string>>>"))
    e = p.select("payload_id", "firing", F.posexplode(alerts).alias("pos", "a")).where(F.col("a.status") == "firing")

    def same_labels(c):
        cond = F.lit(True)
        for name in equal:
            cond = cond & c["labels"][name].eqNullSafe(F.col("a.labels")[name])
        return cond

    hidden = F.exists(F.col("firing"), lambda c: F.coalesce(c["labels"]["severity"] == "critical", F.lit(False)) & same_labels(c))
    is_warning = F.coalesce(F.col("a.labels")["severity"] == "warning", F.lit(False))
    return e.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.labels")["alertname"].alias("alertname"),
        F.col("a.labels")["severity"].alias("severity"),
        (is_warning & hidden).alias("inhibited"),
    )
