"""Evaluation jobs over logged predictions that carry a ground truth.

Each job evaluates every model version separately on the prediction log
(repeated ``pred_id`` rows once; rows without a label or a score left out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import evaluation as ev
from cardwatch.runtime import recorded
from cardwatch.sources.tables import labelled_scores, predictions

# Shared prefix of the statements below: distinct logged predictions with a
# label and a score.
_SCORES = """
WITH d AS (SELECT DISTINCT * FROM prediction_log),
s AS (
  SELECT model_version, ground_truth AS y, prob AS p FROM d
  WHERE ground_truth IS NOT NULL AND prob IS NOT NULL AND NOT isnan(prob)
)
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and FPR at 0.5 per version."""
    return ev.classification_metrics(labelled_scores(spark, data_dir), 0.5)


CLASSIFICATION_METRICS_SQL = (
    _SCORES
    + """,
c AS (
  SELECT model_version,
         count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND y <> 1) AS tn, count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn
  FROM s GROUP BY model_version
),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS pr,
            CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS rc
  FROM c
)
SELECT model_version, 0.5::DOUBLE AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       pr AS precision, rc AS recall, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1,
       fp::DOUBLE / (fp + tn + 1e-8) AS fpr
FROM m
"""
)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model version (ties count one half)."""
    return ev.roc_auc(labelled_scores(spark, data_dir))


ROC_AUC_SQL = (
    _SCORES
    + """,
lv AS (
  SELECT model_version, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
  FROM s GROUP BY model_version, p
),
c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM lv
)
SELECT model_version, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos::DOUBLE * (below::DOUBLE + neg::DOUBLE / 2)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
FROM c GROUP BY model_version
"""
)

_LEVELS = (
    _SCORES
    + """,
lv AS (
  SELECT model_version, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
  FROM s GROUP BY model_version, p
),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_version) AS n_pos, sum(neg) OVER (PARTITION BY model_version) AS n_neg
  FROM lv
  WINDOW w AS (PARTITION BY model_version ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""
)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision per model version."""
    return ev.average_precision(labelled_scores(spark, data_dir))


AVERAGE_PRECISION_SQL = (
    _LEVELS
    + """
SELECT model_version, max(n_pos)::BIGINT AS n_pos,
       CASE WHEN max(n_pos) > 0 THEN sum(pos::DOUBLE * tp::DOUBLE / (tp + fp)::DOUBLE) / max(n_pos)::DOUBLE END AS average_precision
FROM c GROUP BY model_version
"""
)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points per model version, one per distinct score."""
    return ev.roc_curve(labelled_scores(spark, data_dir))


ROC_CURVE_SQL = (
    _LEVELS
    + """
SELECT model_version, p AS threshold,
       CASE WHEN n_neg > 0 THEN fp::DOUBLE / n_neg::DOUBLE END AS fpr,
       CASE WHEN n_pos > 0 THEN tp::DOUBLE / n_pos::DOUBLE END AS tpr
FROM c
"""
)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points per model version."""
    return ev.pr_curve(labelled_scores(spark, data_dir))


PR_CURVE_SQL = (
    _LEVELS
    + """
SELECT model_version, p AS threshold, tp::DOUBLE / (tp + fp)::DOUBLE AS precision,
       CASE WHEN n_pos > 0 THEN tp::DOUBLE / n_pos::DOUBLE END AS recall
FROM c
"""
)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid threshold maximising F1 with recall >= 0.80, per model version."""
    return ev.best_threshold(labelled_scores(spark, data_dir), 0.80)


BEST_THRESHOLD_SQL = (
    _SCORES
    + """,
g AS (SELECT i, 0.1::DOUBLE + i * ((0.1::DOUBLE + 0.01::DOUBLE) - 0.1::DOUBLE) AS t FROM range(80) r(i)),
m AS (SELECT DISTINCT model_version FROM s),
c AS (
  SELECT m.model_version, g.i, g.t,
         (SELECT count(*) FROM s WHERE s.model_version = m.model_version AND s.p >= g.t AND s.y = 1) AS tp,
         (SELECT count(*) FROM s WHERE s.model_version = m.model_version AND s.p >= g.t AND s.y <> 1) AS fp,
         (SELECT count(*) FROM s WHERE s.model_version = m.model_version AND s.y = 1) AS np
  FROM m, g
),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS pr,
            CASE WHEN np > 0 THEN tp::DOUBLE / np ELSE 0 END AS rc
  FROM c
),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM r),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, i) AS k FROM f WHERE rc >= 0.80
  ) WHERE k = 1
),
half AS (
  SELECT model_version,
         count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
         count(*) FILTER (WHERE y = 1) AS np
  FROM s GROUP BY model_version
),
hm AS (
  SELECT model_version, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS pr,
         CASE WHEN np > 0 THEN tp::DOUBLE / np ELSE 0 END AS rc
  FROM half
)
SELECT hm.model_version,
       coalesce(best.t, 0.5) AS threshold,
       CASE WHEN best.t IS NOT NULL THEN best.pr ELSE hm.pr END AS precision,
       CASE WHEN best.t IS NOT NULL THEN best.rc ELSE hm.rc END AS recall,
       CASE WHEN best.t IS NOT NULL THEN best.f1
            ELSE CASE WHEN hm.pr + hm.rc > 0 THEN 2 * hm.pr * hm.rc / (hm.pr + hm.rc) ELSE 0 END END AS f1,
       best.t IS NOT NULL AS qualified
FROM hm LEFT JOIN best ON hm.model_version = best.model_version
"""
)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return ev.class_report(labelled_scores(spark, data_dir), 0.5)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin score density per model version and true class."""
    return ev.score_distribution(labelled_scores(spark, data_dir), 50)


SCORE_DISTRIBUTION_SQL = (
    _SCORES
    + """,
r0 AS (SELECT model_version, y AS label, count(*) AS n, min(p) AS lo0, max(p) AS hi0 FROM s GROUP BY 1, 2),
r AS (
  SELECT model_version, label, n,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN lo0 + 0.5 ELSE hi0 END AS hi
  FROM r0
),
rw AS (SELECT *, (hi - lo) / 50.0 AS width FROM r),
b AS (
  SELECT s.model_version, s.y AS label,
         (SELECT count(*) FROM range(1, 50) q(i) WHERE rw.lo + i::DOUBLE * rw.width <= s.p) AS bin
  FROM s JOIN rw ON s.model_version = rw.model_version AND s.y = rw.label
),
cnt AS (SELECT model_version, label, bin, count(*) AS c FROM b GROUP BY 1, 2, 3),
full_bins AS (SELECT rw.*, q.i AS bin FROM rw, range(0, 50) q(i))
SELECT f.model_version, f.label::BIGINT AS label, f.bin::INTEGER AS bin,
       f.lo + f.bin::DOUBLE * f.width AS bin_left, f.lo + (f.bin + 1)::DOUBLE * f.width AS bin_right,
       coalesce(cnt.c, 0)::BIGINT AS count,
       coalesce(cnt.c, 0)::DOUBLE / (f.n::DOUBLE * f.width) AS density
FROM full_bins f LEFT JOIN cnt ON f.model_version = cnt.model_version AND f.label = cnt.label AND f.bin = cnt.bin
"""
)


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed-fraud loss, review cost, savings and net value per version."""
    return ev.business_impact(labelled_scores(spark, data_dir))


BUSINESS_IMPACT_SQL = (
    _SCORES
    + """,
c AS (
  SELECT model_version,
         count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn
  FROM s GROUP BY model_version
)
SELECT model_version, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
       (500.0 * fn)::DOUBLE AS missed_fraud_cost, (10.0 * fp)::DOUBLE AS false_alarm_cost, (500.0 * fn + 10.0 * fp)::DOUBLE AS total_cost,
       (500.0 * tp)::DOUBLE AS savings, (500.0 * (tp + fn))::DOUBLE AS exposure, (500.0 * tp - 10.0 * fp)::DOUBLE AS net_value
FROM c
"""
)


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """DEPLOY / NO_DEPLOY per version from ROC AUC and recall, recorded in the
    table of releases."""
    return recorded(ev.release_gate(labelled_scores(spark, data_dir)), "releases", data_dir)


def confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision and confidence band of each logged prediction."""
    return ev.confidence_bands(predictions(spark, data_dir), 0.5)


CONFIDENCE_BAND_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log)
SELECT pred_id, prob, prob >= 0.5 AS is_fraud,
       CASE WHEN abs(prob - 0.5) > 0.3 THEN 'HIGH' WHEN abs(prob - 0.5) > 0.1 THEN 'MEDIUM' ELSE 'LOW' END AS confidence
FROM d WHERE prob IS NOT NULL AND NOT isnan(prob)
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """True fraud rate of each run of neighbouring scores per model version, and from which
    score a review pays."""
    return ev.calibration(labelled_scores(spark, data_dir))
