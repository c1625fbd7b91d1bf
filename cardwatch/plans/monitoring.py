"""Monitoring jobs over the live prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts as al
from cardwatch.operators import monitoring as mon
from cardwatch.plans.drift import rolling_drift
from cardwatch.runtime import stored
from cardwatch.sources.tables import predictions


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prediction counts by model version and predicted class."""
    return mon.event_counters(predictions(spark, data_dir))


EVENT_COUNTERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log)
SELECT date_trunc('hour', ts) AS window_start, model_version,
       CASE WHEN prob >= 0.5 THEN '1' ELSE '0' END AS predicted_class, count(*)::BIGINT AS n_predictions
FROM d WHERE prob IS NOT NULL AND NOT isnan(prob)
GROUP BY 1, 2, 3
"""


def rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and FPR over one-hour windows sliding by one minute."""
    return mon.rolling_performance(predictions(spark, data_dir))


ROLLING_PERFORMANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log),
l AS (
  SELECT epoch_us(ts) // 60000000 AS m, ground_truth AS y, prob AS p FROM d
  WHERE ground_truth IS NOT NULL AND prob IS NOT NULL AND NOT isnan(prob)
),
starts AS (SELECT DISTINCT m - k AS s FROM l, range(0, 60) r(k)),
w AS (
  SELECT s, count(*) AS n, count(*) FILTER (WHERE y = 1) AS npos,
         count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND y <> 1) AS tn, count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn
  FROM starts JOIN l ON l.m >= starts.s AND l.m < starts.s + 60
  GROUP BY s
)
SELECT make_timestamp(s * 60000000) AS window_start, make_timestamp((s + 60) * 60000000) AS window_end,
       n::BIGINT AS n_labelled, npos::BIGINT AS n_pos,
       tp::DOUBLE / (tp + fn + 1e-8) AS recall, fp::DOUBLE / (fp + tn + 1e-8) AS fpr
FROM w WHERE n >= 50 AND npos >= 1
"""


def rolling_input_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly row count, missing-cell share and mean amount of live traffic."""
    return mon.rolling_input_stats(predictions(spark, data_dir))


ROLLING_INPUT_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log)
SELECT date_trunc('hour', ts) AS window_start, count(*)::BIGINT AS n_rows,
       avg(((TransactionAmt IS NULL OR isnan(TransactionAmt))::INT + (ProductCD IS NULL)::INT + (card1 IS NULL)::INT
            + (card2 IS NULL OR isnan(card2))::INT + (addr1 IS NULL OR isnan(addr1))::INT + (P_emaildomain IS NULL)::INT
            + (C1 IS NULL OR isnan(C1))::INT + (D1 IS NULL OR isnan(D1))::INT + (V13 IS NULL OR isnan(V13))::INT
            + (V38 IS NULL OR isnan(V38))::INT)::DOUBLE / 10.0) AS missing_cell_rate,
       avg(CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS mean_amount
FROM d GROUP BY 1
"""


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly cumulative histograms of amount and probability."""
    return mon.bucket_histograms(
        predictions(spark, data_dir),
        {
            "amount": ("TransactionAmt", mon.AMOUNT_BUCKETS),
            "probability": ("prob", mon.PROBABILITY_BUCKETS),
        },
    )


BUCKET_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log),
v AS (
  SELECT date_trunc('hour', ts) AS h, 'amount' AS measure,
         CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS x FROM d
  UNION ALL
  SELECT date_trunc('hour', ts), 'probability', CASE WHEN isnan(prob) THEN NULL ELSE prob END FROM d
),
b AS (
  SELECT 'amount' AS measure, unnest([1.0, 5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 2500.0, 5000.0, 10000.0,
                                      'inf'::DOUBLE]) AS le
  UNION ALL
  SELECT 'probability', unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 'inf'::DOUBLE])
)
SELECT v.h AS window_start, v.measure, b.le::DOUBLE AS le,
       count(x) FILTER (WHERE x <= b.le)::BIGINT AS cum_count, sum(x)::DOUBLE AS sum, count(x)::BIGINT AS count
FROM v JOIN b ON v.measure = b.measure
GROUP BY 1, 2, 3
"""


def newest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10,000 newest logged predictions by event time."""
    return mon.newest(predictions(spark, data_dir).select("pred_id", "ts"), 10_000)


NEWEST_ROWS_SQL = """
WITH d AS (SELECT DISTINCT pred_id, ts FROM prediction_log)
SELECT pred_id, ts, row_number() OVER (ORDER BY ts DESC, pred_id DESC)::INTEGER AS recency
FROM d ORDER BY ts DESC, pred_id DESC LIMIT 10000
"""


def prediction_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, false-positive rate, drift and missing share of the prediction
    log as metric samples at every whole minute."""
    log = predictions(spark, data_dir)
    performance = mon.rolling_performance(log)
    drift = rolling_drift(spark, data_dir)
    inputs = mon.rolling_input_stats(log)
    hour = F.expr("INTERVAL 1 HOUR")
    values = [
        (performance, F.col("window_end"), "fraud_model_recall", "recall"),
        (performance, F.col("window_end"), "fraud_model_fpr", "fpr"),
        (drift, F.col("eval_time"), "feature_psi_max", "max_psi"),
        (inputs, F.col("window_start") + hour, "missing_value_rate", "missing_cell_rate"),
    ]
    changes = None
    for df, ts, metric, value in values:
        part = df.select(ts.alias("ts"), F.lit(metric).alias("metric"), F.col(value).alias("value"))
        changes = part if changes is None else changes.unionByName(part)
    end = log.agg(F.date_trunc("hour", F.max("ts")) + hour).first()[0]
    return stored(al.gauge_timeline(changes, end), "gauges")


def prediction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of the model, drift and missing-value alert rules on gauges taken
    from the prediction log, which are written first."""
    states = al.alert_states(prediction_gauges(spark, data_dir), al.rules_frame(spark))
    return states.drop("series_key")
