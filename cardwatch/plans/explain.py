"""Explainability reports over a linear attribution table of the
transactions.

The reports (global importance, local explanations, attribution summary
and dependence) take any long-form attribution table; these jobs feed them
a fixed linear attribution so that their results can be stated exactly
without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import explain as ex
from cardwatch.sources.tables import transactions

# Linear attribution weights per feature (feature -> weight).
LINEAR_WEIGHTS = {
    "TransactionAmt": 0.004,
    "C1": 0.05,
    "C2": 0.05,
    "C13": 0.02,
    "D1": -0.002,
    "D15": 0.001,
    "V13": 0.4,
    "V20": 0.4,
    "V33": 0.4,
    "V38": 0.003,
    "dist1": 0.001,
    "card2": 0.0005,
}


def _attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = transactions(spark, data_dir, list(LINEAR_WEIGHTS))
    return ex.linear_attributions(txn, LINEAR_WEIGHTS)


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution; the top twenty."""
    return ex.global_importance(_attributions(spark, data_dir), 20).select("feature", "mean_abs", "rank")


def local_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest attributions of every transaction."""
    txn = transactions(spark, data_dir, list(LINEAR_WEIGHTS))
    return ex.local_explanations_wide(txn, LINEAR_WEIGHTS, 10)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of attributions of the top thirty features."""
    attr = _attributions(spark, data_dir)
    top = ex.global_importance(attr, 30)
    return ex.attribution_summary(attr, top)


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value against attribution of the most important feature."""
    attr = _attributions(spark, data_dir)
    top = ex.global_importance(attr, 1).select("feature").first()
    return ex.attribution_dependence(attr, top["feature"])


_WEIGHTS_SQL = "(VALUES " + ", ".join(f"('{f}', {w!r})" for f, w in LINEAR_WEIGHTS.items()) + ") w(feature, weight)"
_COLS = ", ".join(f'"{f}"::DOUBLE AS "{f}"' for f in LINEAR_WEIGHTS)

_ATTR = f"""
WITH t AS (SELECT DISTINCT TransactionID, {_COLS} FROM card_txn),
u AS (
  SELECT TransactionID, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS x
  FROM (UNPIVOT t ON {", ".join(f'"{f}"' for f in LINEAR_WEIGHTS)} INTO NAME feature VALUE value)
),
ids AS (SELECT DISTINCT TransactionID FROM t),
full_u AS (
  SELECT ids.TransactionID, w.feature, w.weight, u.x
  FROM ids CROSS JOIN {_WEIGHTS_SQL} LEFT JOIN u ON u.TransactionID = ids.TransactionID AND u.feature = w.feature
),
m AS (SELECT feature, avg(x) AS mu FROM full_u GROUP BY feature),
a AS (
  SELECT f.TransactionID, f.feature, f.x, CASE WHEN f.x IS NULL OR m.mu IS NULL THEN 0.0 ELSE f.weight * (f.x - m.mu) END AS attr
  FROM full_u f JOIN m ON f.feature = m.feature
)
"""

GLOBAL_IMPORTANCE_SQL = (
    _ATTR
    + """
SELECT feature, mean_abs, rk::INTEGER AS rank FROM (
  SELECT feature, avg(abs(attr)) AS mean_abs, row_number() OVER (ORDER BY avg(abs(attr)) DESC, feature) AS rk
  FROM a GROUP BY feature
) WHERE rk <= 20
"""
)

LOCAL_EXPLANATION_SQL = (
    _ATTR
    + """
SELECT TransactionID, rk::INTEGER AS rank, feature, x AS value, attr AS contribution, 0.0::DOUBLE AS base_value FROM (
  SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY abs(attr) DESC, feature) AS rk FROM a
) WHERE rk <= 10
"""
)

ATTRIBUTION_SUMMARY_SQL = (
    _ATTR
    + """
SELECT feature, count(*)::BIGINT AS n, avg(attr) AS mean, min(attr) AS min,
       quantile_cont(attr, 0.25) AS p25, quantile_cont(attr, 0.5) AS median, quantile_cont(attr, 0.75) AS p75, max(attr) AS max
FROM a GROUP BY feature
"""
)

ATTRIBUTION_DEPENDENCE_SQL = (
    _ATTR
    + """,
top AS (SELECT feature FROM a GROUP BY feature ORDER BY avg(abs(attr)) DESC, feature LIMIT 1)
SELECT TransactionID, x AS feature_value, attr AS attribution FROM a WHERE feature = (SELECT feature FROM top) AND x IS NOT NULL
"""
)
