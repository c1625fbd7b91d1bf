"""Alert rules over metric series, and the webhook side of alerting.

Rule evaluation is gaps-and-islands per ``(rule, series)``: a running count
of failing samples labels each run of consecutive passing samples, and each
run becomes one episode with its start, firing time (first sample held for
the rule's hold time) and end (the sample that broke the run).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators.metrics import (
    MICROS,
    bucket_bound,
    bucket_quantiles,
    level_shift,
    series_key,
    series_ratio,
    sliding_increases,
    with_series,
)


@dataclass(frozen=True)
class ThresholdRule:
    name: str
    metric: str
    op: str  # one of "<", ">", "=="
    threshold: float
    hold_seconds: int
    severity: str


# Threshold alert rules on scraped gauges: name, metric, comparison,
# threshold, hold time in seconds and severity.
THRESHOLD_RULES = [
    ThresholdRule("FraudRecallCritical", "fraud_model_recall", "<", 0.70, 15, "critical"),
    ThresholdRule("FraudRecallWarning", "fraud_model_recall", "<", 0.80, 30, "warning"),
    ThresholdRule("FraudFalsePositiveRateHigh", "fraud_model_fpr", ">", 0.15, 15 * 60, "warning"),
    ThresholdRule("DataDriftDetected", "feature_psi_max", ">", 0.20, 5 * 60, "warning"),
    ThresholdRule("DataDriftCritical", "feature_psi_max", ">", 0.50, 2 * 60, "critical"),
    ThresholdRule("MissingValueRateIncrease", "missing_value_rate", ">", 0.15, 10 * 60, "warning"),
    ThresholdRule("FraudAPIDown", "up", "==", 0.0, 60, "critical"),
    ThresholdRule("PodOOMKilled", "container_oom_events", "==", 1.0, 0, "critical"),
]

# Alert rules on values derived from several samples, in the same form.
DERIVED_RULES = [
    ThresholdRule("FraudPredictionVolumeDrop", "prediction_rate", "<", 0.1, 5 * 60, "warning"),
    ThresholdRule("LowConfidencePredictions", "probability_median", "<", 0.3, 10 * 60, "warning"),
    ThresholdRule("APIHighLatency", "latency_p95", ">", 0.5, 5 * 60, "warning"),
    ThresholdRule("APILatencyCritical", "latency_p99", ">", 2.0, 3 * 60, "critical"),
    ThresholdRule("APIHighErrorRate", "error_ratio", ">", 0.05, 3 * 60, "critical"),
    ThresholdRule("TransactionAmountAnomalous", "amount_shift", ">", 0.5, 30 * 60, "warning"),
    ThresholdRule("HighCPUUsage", "cpu_ratio", ">", 0.85, 10 * 60, "warning"),
    ThresholdRule("HighMemoryUsage", "memory_ratio", ">", 0.90, 5 * 60, "critical"),
]

RULE_SCHEMA = "rule string, metric string, op string, threshold double, hold_seconds long, severity string"


def rules_frame(spark: SparkSession, rules=THRESHOLD_RULES) -> DataFrame:
    return spark.createDataFrame(
        [(r.name, r.metric, r.op, float(r.threshold), int(r.hold_seconds), r.severity) for r in rules], RULE_SCHEMA
    )


def condition(value, op, threshold):
    """Rule condition; a NULL value never meets it."""
    met = (
        F.when(op == "<", value < threshold)
        .when(op == ">", value > threshold)
        .when(op == "==", value == threshold)
        .otherwise(F.lit(False))
    )
    return F.coalesce(met, F.lit(False))


def evaluate_series(points: DataFrame, keys=("rule", "series_key")) -> DataFrame:
    """Episodes from ``(keys..., ts, value, met, hold_seconds, severity)``
    points, one row per maximal run of consecutive points with ``met``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ts")
    p = points.select(
        "*",
        F.sum(F.when(F.col("met"), 0).otherwise(1)).over(w).alias("_run"),
        F.lead("ts").over(w).alias("_next_ts"),
    ).where("met")
    start = F.min("ts").over(Window.partitionBy(*keys, "_run"))
    p = p.withColumn("_start", start)
    held = (F.unix_micros("ts") - F.unix_micros("_start")) >= F.col("hold_seconds") * F.lit(MICROS)
    fire_ts = F.when(held, F.col("ts"))
    return p.groupBy(*keys, "severity", "_run").agg(
        F.min("ts").alias("started_at"),
        F.min(fire_ts).alias("firing_at"),
        F.max_by("_next_ts", "ts").alias("ended_at"),
        F.min_by(F.col("value"), fire_ts).alias("value_at_firing"),
    ).drop("_run")


def alert_states(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Pending and firing episodes of threshold rules over gauge series.

    The rule table is small (one row per rule) and broadcast onto the
    samples of the metrics it names.
    """
    s = with_series(samples)
    j = s.join(F.broadcast(rules), "metric")
    v = F.when(~F.isnan("value"), F.col("value"))
    points = j.select(
        "rule",
        "series_key",
        "ts",
        v.alias("value"),
        condition(v, F.col("op"), F.col("threshold")).alias("met"),
        "hold_seconds",
        "severity",
    )
    ep = evaluate_series(points)
    return ep.select("rule", "series_key", "severity", "started_at", "firing_at", "ended_at", "value_at_firing")


def _mark_gaps(values: DataFrame, seconds: int) -> DataFrame:
    """Add an empty sample where a series lacks its next value, ``seconds``
    later, so that a condition does not hold across the gap."""
    w = Window.partitionBy("metric", series_key()).orderBy("ts")
    due = F.timestamp_micros(F.unix_micros("ts") + F.lit(seconds * MICROS))
    gaps = values.select(due.alias("ts"), "metric", "labels", F.lead("ts").over(w).alias("next")).where("next > ts")
    return values.unionByName(gaps.select("ts", "metric", "labels", F.lit(None).cast("double").alias("value")))


def derived_samples(samples: DataFrame) -> DataFrame:
    """The values that ``DERIVED_RULES`` test, as samples of their own.

    Rates, quantiles and the error ratio are taken each minute over the last
    five minutes (the median probability over ten); a rate divides by the time
    that its samples cover. Utilisation is taken every ten minutes, the shift of
    the mean amount at each sample.
    """

    def named(df: DataFrame, metric: str, value, labels="labels") -> DataFrame:
        return df.select("ts", F.lit(metric).alias("metric"), F.col(labels).alias("labels"), value.alias("value"))

    def quantiles(metric: str, minutes: int, names: dict[float, str]) -> DataFrame:
        s = sliding_increases(samples, metric, minutes).withColumn("le", bucket_bound(F.col("labels")["le"]))
        s = s.withColumn("labels", F.map_filter("labels", lambda k, _: k != "le")).withColumn("series", series_key(F.lit(metric)))
        buckets = s.groupBy("series", "ts", "le").agg(F.sum("delta").alias("raw"))
        labels = s.groupBy("series").agg(F.any_value("labels").alias("labels"))
        q = bucket_quantiles(buckets, ["series", "ts"], list(names)).join(labels, "series")
        name = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("quantile"))
        return q.select("ts", name.alias("metric"), "labels", "value")

    rate = named(sliding_increases(samples, "fraud_predictions_total", 5), "prediction_rate", F.col("delta") / F.col("elapsed_s"))
    failed = F.coalesce(F.col("labels")["status"].rlike("^5..$"), F.lit(False))
    requests = sliding_increases(samples, "api_requests_total", 5).groupBy("ts").agg(
        F.sum(F.when(failed, F.col("delta")).otherwise(0.0)).alias("errors"), F.sum("delta").alias("total")
    )
    requests = requests.withColumn("labels", F.expr("CAST(map() AS map<string, string>)"))
    errors = named(requests, "error_ratio", F.try_divide("errors", "total"))
    minutely = rate.unionByName(errors)
    minutely = minutely.unionByName(quantiles("fraud_probability_bucket", 10, {0.5: "probability_median"}))
    minutely = minutely.unionByName(quantiles("prediction_latency_seconds_bucket", 5, {0.95: "latency_p95", 0.99: "latency_p99"}))
    use = series_ratio(samples).withColumn("ts", F.col("window_start") + F.expr("INTERVAL 10 MINUTES"))
    use = use.withColumn("labels", F.create_map(F.lit("instance"), "instance"))
    ratios = named(use, "cpu_ratio", F.col("cpu_ratio")).unionByName(named(use, "memory_ratio", F.col("memory_ratio")))
    shift = named(level_shift(samples, keep=["labels"]), "amount_shift", F.col("shift"))
    return _mark_gaps(minutely, 60).unionByName(_mark_gaps(ratios, 600)).unionByName(shift)


def gauge_timeline(values: DataFrame, end) -> DataFrame:
    """Samples at every whole minute from the changes ``ts, metric, value`` of
    some gauges: each keeps its last value up to and including ``end``."""
    minute = F.expr("INTERVAL 1 MINUTE")
    known = values.where(F.col("value").isNotNull() & (F.col("ts") <= F.lit(end)))
    until = F.lead(F.col("ts") - minute).over(Window.partitionBy("metric").orderBy("ts"))
    held = known.withColumn("until", F.coalesce(until, F.lit(end)))
    labels = F.expr("CAST(map() AS map<string, string>)").alias("labels")
    return held.select(F.explode(F.sequence("ts", "until", minute)).alias("ts"), "metric", labels, "value")


def alert_history(states: DataFrame, patterns=("DataDrift.*", "FraudRecall.*")) -> DataFrame:
    """Firing episodes whose rule name fully matches one of ``patterns``."""
    full = "^(?:" + "|".join(f"(?:{p})" for p in patterns) + ")$"
    f = states.where(F.col("firing_at").isNotNull() & F.col("rule").rlike(full))
    secs = (F.unix_micros("ended_at") - F.unix_micros("firing_at")).cast("double") / F.lit(float(MICROS))
    return f.select("rule", "series_key", "firing_at", F.col("ended_at").alias("resolved_at"), secs.alias("firing_seconds"))
