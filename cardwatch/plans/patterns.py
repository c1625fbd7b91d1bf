"""Jobs that follow up a drift alert or a wave of frauds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import patterns as pt
from cardwatch.operators.splits import era_split
from cardwatch.runtime import stored
from cardwatch.sources.tables import identities, read_table, transactions


def fraud_pattern_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of transactions turned more or less fraudulent between the eras: by every
    text column, the amount band, and any two of them."""
    texts = [c for c, kind in read_table(spark, data_dir, "card_txn").dtypes if kind == "string"]
    # Stored, as finding the eras reads the rows too.
    rows = stored(transactions(spark, data_dir, ["TransactionDT", "isFraud", "TransactionAmt", *texts]), "transactions")
    return pt.segment_shift(era_split(rows).withColumn("amount_band", pt.amount_band()), [*texts, "amount_band"])


FRAUD_PATTERN_SHIFT_SQL = """
WITH t AS (
  SELECT DISTINCT TransactionID, TransactionDT, isFraud, ProductCD, card4, card6, P_emaildomain, R_emaildomain,
         M1, M2, M3, M4, M5, M6, M7, M8, M9,
         CASE WHEN TransactionAmt IS NULL OR isnan(TransactionAmt) THEN NULL
              ELSE coalesce((SELECT min(b) FROM (VALUES (1), (5), (10), (25), (50), (100), (250), (500), (1000), (2500), (5000), (10000)) v(b)
                             WHERE b >= TransactionAmt)::VARCHAR, '+Inf') END AS amount_band
  FROM card_txn
),
r AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) <= floor(count(*) OVER () * 0.60::DOUBLE) AS old FROM t),
l AS (
  SELECT TransactionID, isFraud, old, attr, val
  FROM (SELECT * FROM r WHERE isFraud IS NOT NULL) UNPIVOT INCLUDE NULLS (
    val FOR attr IN (ProductCD, card4, card6, P_emaildomain, R_emaildomain, M1, M2, M3, M4, M5, M6, M7, M8, M9, amount_band))
),
s AS (
  SELECT attr AS attr_1, val AS value_1, NULL AS attr_2, NULL AS value_2, old, isFraud FROM l
  UNION ALL
  SELECT a.attr, a.val, b.attr, b.val, a.old, a.isFraud FROM l a JOIN l b ON a.TransactionID = b.TransactionID AND a.attr < b.attr
),
c AS (
  SELECT attr_1, value_1, attr_2, value_2,
         count(*) FILTER (WHERE old) AS n_baseline, count(*) FILTER (WHERE old AND isFraud = 1) AS fraud_baseline,
         count(*) FILTER (WHERE NOT old) AS n_current, count(*) FILTER (WHERE NOT old AND isFraud = 1) AS fraud_current
  FROM s GROUP BY ALL
),
x AS (
  SELECT *, CASE WHEN n_baseline > 0 AND n_current > 0 THEN fraud_current / n_current - fraud_baseline / n_baseline END AS rate_change,
         (fraud_baseline + fraud_current) / (n_baseline + n_current) AS p
  FROM c
)
SELECT * EXCLUDE (p), CASE WHEN p > 0 AND p < 1 THEN rate_change / sqrt(p * (1 - p) * (1 / n_baseline + 1 / n_current)) END AS z FROM x
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of frauds that share cards or devices, and how many other transactions each
    ring touches."""
    columns = ["isFraud", "card1", "TransactionAmt", "TransactionDT"]
    return pt.fraud_rings(transactions(spark, data_dir, columns), identities(spark, data_dir))
