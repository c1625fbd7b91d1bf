"""Data quality jobs over the raw and merged transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import quality as q
from cardwatch.operators.splits import time_split
from cardwatch.sources.tables import merged_transactions, raw_transactions, read_table, transactions


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the merged transaction table."""
    return q.dataset_stats(merged_transactions(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-training validation report of the merged table (PASS / FAIL in
    its 'report' row)."""
    return q.validation_report(merged_transactions(spark, data_dir))


def contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions checked against the data contract."""
    return q.contract_validation(raw_transactions(spark, data_dir))


CONTRACT_VALIDATION_SQL = """
WITH t AS (
  SELECT TransactionID, isFraud, TransactionDT,
         CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS a
  FROM card_txn
),
s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE isFraud IS NOT NULL AND (isFraud < 0 OR isFraud > 1)) AS bad_label,
         count(*) FILTER (WHERE a IS NOT NULL AND (a < 0.01 OR a > 50000)) AS bad_amt,
         count(*) FILTER (WHERE TransactionID IS NULL) AS n_id,
         count(*) FILTER (WHERE isFraud IS NULL) AS n_label,
         count(*) FILTER (WHERE TransactionDT IS NULL) AS n_dt,
         count(*) FILTER (WHERE a IS NULL) AS n_amt,
         avg(isFraud::DOUBLE) AS fr
  FROM t
)
SELECT 'required' AS rule, c AS "column", 1.0::DOUBLE AS observed, NULL::DOUBLE AS "limit", true AS passed
FROM (VALUES ('TransactionID'), ('isFraud'), ('TransactionDT'), ('TransactionAmt')) v(c)
UNION ALL
SELECT 'numeric_type', c, 1.0, NULL, true
FROM (VALUES ('TransactionID'), ('isFraud'), ('TransactionDT'), ('TransactionAmt'), ('card1')) v(c)
UNION ALL SELECT 'range', 'isFraud', bad_label, 1.0, bad_label = 0 FROM s
UNION ALL SELECT 'range', 'TransactionAmt', bad_amt, 50000.0, bad_amt = 0 FROM s
UNION ALL SELECT 'null_fraction', 'TransactionID', n_id / n, 0.0, n_id / n <= 0.0 FROM s
UNION ALL SELECT 'null_fraction', 'isFraud', n_label / n, 0.0, n_label / n <= 0.0 FROM s
UNION ALL SELECT 'null_fraction', 'TransactionDT', n_dt / n, 0.0, n_dt / n <= 0.0 FROM s
UNION ALL SELECT 'null_fraction', 'TransactionAmt', n_amt / n, 0.01, n_amt / n <= 0.01 FROM s
UNION ALL SELECT 'fraud_rate', NULL, fr, 0.5, coalesce(fr >= 0.001 AND fr <= 0.5, false) FROM s
UNION ALL SELECT 'min_rows', NULL, n, 10000.0, n >= 10000 FROM s
"""


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality gate on raw transactions as delivered."""
    return q.quality_checks(raw_transactions(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether transaction ids are unique, and whether repeats are copies."""
    return q.key_uniqueness(read_table(spark, data_dir, "card_txn"))


KEY_UNIQUENESS_SQL = """
WITH per_id AS (SELECT TransactionID, count(*) AS c FROM card_txn GROUP BY TransactionID),
rows_per_id AS (
  SELECT TransactionID, count(*) AS v FROM (SELECT DISTINCT * FROM card_txn) GROUP BY TransactionID
)
SELECT (SELECT sum(c) FROM per_id)::BIGINT AS n_rows,
       (SELECT count(*) FROM per_id)::BIGINT AS n_distinct_ids,
       (SELECT count(*) FROM per_id WHERE c > 1)::BIGINT AS n_repeated_ids,
       (SELECT count(*) FROM rows_per_id WHERE v > 1)::BIGINT AS n_conflicting_ids,
       (SELECT count(*) FROM per_id) = (SELECT sum(c) FROM per_id) AS passed
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight from the train split's class counts."""
    df = time_split(transactions(spark, data_dir, ["TransactionDT", "isFraud"]))
    return q.class_weights(df.where("split = 'train'"))


CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, TransactionDT, isFraud FROM card_txn),
r AS (
  SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rn, count(*) OVER () AS n FROM t
),
tr AS (SELECT isFraud FROM r WHERE rn <= floor(n * 0.70::DOUBLE) AND isFraud IS NOT NULL)
SELECT count(*) FILTER (WHERE isFraud = 0)::BIGINT AS n_neg,
       count(*) FILTER (WHERE isFraud = 1)::BIGINT AS n_pos,
       (count(*) FILTER (WHERE isFraud = 0))::DOUBLE / count(*) FILTER (WHERE isFraud = 1) AS pos_weight,
       3 * (count(*) FILTER (WHERE isFraud = 0))::DOUBLE / count(*) FILTER (WHERE isFraud = 1) AS cost_sensitive_weight
FROM tr
"""
