"""Split jobs: time order cuts, drift eras, stratified splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import splits as sp
from cardwatch.operators.velocity import entity_velocity
from cardwatch.sources.tables import identities, read_table, transactions


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct transaction to train / val / test by its position
    in ``(TransactionDT, TransactionID)`` order, cutting at 70% and 85%."""
    df = transactions(spark, data_dir, ["TransactionDT"])
    return sp.time_split(df).select("TransactionID", "TransactionDT", "split")


TIME_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, TransactionDT FROM card_txn),
r AS (
  SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rn, count(*) OVER () AS n FROM t
)
SELECT TransactionID, TransactionDT,
       CASE WHEN rn <= floor(n * 0.70::DOUBLE) THEN 'train'
            WHEN rn <= floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split
FROM r
"""


def era_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline era (first 60% in time) and current era of distinct
    transactions, for drift checks."""
    df = transactions(spark, data_dir, ["TransactionDT"])
    return sp.era_split(df).select("TransactionID", "TransactionDT", "era")


ERA_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, TransactionDT FROM card_txn),
r AS (
  SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rn, count(*) OVER () AS n FROM t
)
SELECT TransactionID, TransactionDT,
       CASE WHEN rn <= floor(n * 0.60::DOUBLE) THEN 'baseline' ELSE 'current' END AS era
FROM r
"""


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, fraud count and fraud rate of each time split."""
    df = sp.time_split(transactions(spark, data_dir, ["TransactionDT", "isFraud"]))
    agg = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("isFraud") == 1).alias("n_fraud"),
        F.count("isFraud").alias("n_labelled"),
    )
    return agg.select(
        "split",
        "n_rows",
        "n_fraud",
        "n_labelled",
        F.try_divide(F.col("n_fraud").cast("double"), F.col("n_labelled").cast("double")).alias("fraud_rate"),
    )


SPLIT_STATS_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, TransactionDT, isFraud FROM card_txn),
r AS (
  SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rn, count(*) OVER () AS n FROM t
),
s AS (
  SELECT CASE WHEN rn <= floor(n * 0.70::DOUBLE) THEN 'train'
              WHEN rn <= floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split, isFraud
  FROM r
)
SELECT split, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE isFraud = 1)::BIGINT AS n_fraud,
       count(isFraud)::BIGINT AS n_labelled,
       CASE WHEN count(isFraud) > 0 THEN (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / count(isFraud) END AS fraud_rate
FROM s GROUP BY split
"""


def split_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and fraud rate by time split, product and identity match, with the
    mean ratio of amounts to their card's mean."""
    txn = sp.time_split(transactions(spark, data_dir, ["TransactionDT", "isFraud", "ProductCD", "card1", "TransactionAmt"]))
    known = identities(spark, data_dir).select("TransactionID").distinct().withColumn("has_identity", F.lit(True))
    rows = entity_velocity(txn).join(known, "TransactionID", "left")
    agg = rows.groupBy("split", "ProductCD", F.coalesce("has_identity", F.lit(False)).alias("has_identity")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("isFraud").alias("n_labelled"),
        F.count_if(F.col("isFraud") == 1).alias("n_fraud"),
        F.avg("amt_vs_card_mean").alias("mean_amt_ratio"),
    )
    rate = F.try_divide(F.col("n_fraud").cast("double"), F.col("n_labelled").cast("double")).alias("fraud_rate")
    return agg.select("split", "ProductCD", "has_identity", "n_rows", "n_labelled", "n_fraud", rate, "mean_amt_ratio")


SPLIT_PRODUCT_SUMMARY_SQL = """
WITH t AS (
  SELECT DISTINCT TransactionID, TransactionDT, isFraud, ProductCD, card1,
         CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS a
  FROM card_txn
),
r AS (
  SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rn, count(*) OVER () AS n,
         a / (avg(a) OVER (PARTITION BY card1) + 1e-8) AS ratio,
         TransactionID IN (SELECT TransactionID FROM txn_identity) AS has_identity
  FROM t
)
SELECT CASE WHEN rn <= floor(n * 0.70::DOUBLE) THEN 'train'
            WHEN rn <= floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split,
       ProductCD, has_identity, count(*) AS n_rows, count(isFraud) AS n_labelled,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       CASE WHEN count(isFraud) > 0 THEN (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / count(isFraud) END AS fraud_rate,
       avg(ratio) AS mean_amt_ratio
FROM r GROUP BY ALL
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 split within each class (seed 42)."""
    df = transactions(spark, data_dir, ["isFraud"])
    return sp.stratified_split(df, seed=42)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of 2,000 distinct transaction ids (seed 42)."""
    return sp.sample_ids(read_table(spark, data_dir, "card_txn"), n=2000, seed=42)
