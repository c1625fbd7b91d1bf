"""Alert delivery and retraining-decision jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import policy as pol
from cardwatch.runtime import recorded, stored
from cardwatch.sources import payloads as pl
from cardwatch.sources.tables import alert_payloads, monitor_history

DEFAULT_RECALL = 0.5
DEFAULT_PSI = 0.3


def alert_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpret each webhook delivery: reason, latest recall and drift
    values, and firing alert names."""
    return pl.interpret(alert_payloads(spark, data_dir)).drop("received_at")


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route firing alerts and suppress repeats within the repeat interval."""
    return pl.routing(alert_payloads(spark, data_dir))


def alert_inhibition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firing warnings hidden by a matching firing critical alert."""
    return pl.inhibition(alert_payloads(spark, data_dir))


def actionable_alerts(payloads: DataFrame) -> DataFrame:
    """Valid deliveries with a retraining reason, with recall and PSI rounded
    to four decimals or defaulted."""
    parsed = pl.interpret(payloads).where(F.col("parse_ok") & F.col("trigger_reason").isNotNull())
    return parsed.select(
        "payload_id",
        "received_at",
        "trigger_reason",
        F.coalesce(F.round("current_recall", 4), F.lit(DEFAULT_RECALL)).alias("recall"),
        F.coalesce(F.round("drift_score", 4), F.lit(DEFAULT_PSI)).alias("psi"),
    )


def retrain_decisions(payloads: DataFrame) -> DataFrame:
    """Hybrid-policy decision for every actionable delivery, in
    ``(received_at, payload_id)`` order as one sequence."""
    acts = stored(actionable_alerts(payloads), "actionable-alerts")
    return with_decisions(acts, pol.hybrid_sequence(policy_events(acts)))


def policy_events(acts: DataFrame) -> DataFrame:
    """Actionable deliveries as events of the retraining policy."""
    return acts.select(
        F.col("payload_id").alias("event_id"),
        F.col("received_at").alias("ts"),
        "recall",
        F.lit(None).cast("double").alias("auc"),
        F.col("psi").alias("max_psi"),
    )


def with_decisions(acts: DataFrame, decided: DataFrame) -> DataFrame:
    """Actionable deliveries with what the policy decided on each."""
    return acts.join(decided.withColumnRenamed("event_id", "payload_id"), "payload_id").select(
        "payload_id",
        "received_at",
        "trigger_reason",
        "recall",
        "psi",
        F.col("fired").alias("retrain"),
        F.col("reason").alias("decision_reason"),
    )


def alert_retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retraining decisions from actionable alert deliveries, recorded in the table
    of decisions."""
    return recorded(retrain_decisions(alert_payloads(spark, data_dir)), "retrain-decisions", data_dir)


def retrain_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold-rule breaches of every model check."""
    return pol.threshold_decisions(monitor_history(spark, data_dir))


RETRAIN_THRESHOLD_SQL = """
WITH h AS (
  SELECT DISTINCT model_id, ts,
         CASE WHEN isnan(recall) THEN NULL ELSE recall END AS r, CASE WHEN isnan(auc) THEN NULL ELSE auc END AS a,
         CASE WHEN isnan(max_psi) THEN NULL ELSE max_psi END AS p
  FROM monitor_history
),
x AS (
  SELECT model_id, ts, concat_ws('; ',
           CASE WHEN r < 0.75 THEN printf('recall=%.4f < 0.75', r) END,
           CASE WHEN a < 0.82 THEN printf('auc=%.4f < 0.82', a) END,
           CASE WHEN p > 0.2 THEN printf('PSI=%.4f > 0.2', p) END) AS rs
  FROM h
)
SELECT model_id, ts, rs <> '' AS fired, CASE WHEN rs <> '' THEN rs ELSE 'no trigger' END AS reason FROM x
"""


def _decisions(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Decisions of the named policies, or of all."""
    return pol.policy_decisions(monitor_history(spark, data_dir), {n: pol.POLICIES[n] for n in names or pol.POLICIES})


def retrain_periodic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly schedule decisions per model (fires 7 whole days after the
    last firing)."""
    d = _decisions(spark, data_dir, "periodic_weekly")
    return d.select("model_id", "ts", "days_since", "fired", "reason")


def retrain_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid decisions per model: threshold breach or 14-day schedule,
    at most once per 12-hour cooldown."""
    d = _decisions(spark, data_dir, "hybrid")
    return d.select("model_id", "ts", "fired", "reason")


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrains, missed drops and compute cost of four policies per model. The
    firings are recorded in the retraining log."""
    decisions = stored(_decisions(spark, data_dir), "policy-decisions")
    recorded(pol.retrain_log(decisions), "retrain-log", data_dir)
    return pol.backtest(decisions)


def policy_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrains per missed drop per compute hour of each policy."""
    return pol.efficiency(pol.backtest(_decisions(spark, data_dir)))


def retrain_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of every policy with its reason and metrics."""
    return pol.retrain_log(_decisions(spark, data_dir))
