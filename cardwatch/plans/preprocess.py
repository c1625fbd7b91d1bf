"""Preprocessing jobs fitted on the train split of the merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import features as fx
from cardwatch.operators import preprocess as pp
from cardwatch.operators.splits import TRAIN_FRACTION, VAL_END_FRACTION, assign_time_split, time_cuts
from cardwatch.operators.training import dealt
from cardwatch.runtime import stored
from cardwatch.sources.tables import TXN_KEY, identities, merge_identities, merged_transactions, transactions


def split_merged(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """The ingest merge with each row's time split (cut on distinct
    transactions, then applied to the merged rows by comparison). ``spread`` deals
    the transactions to all cores first, for long work on each row."""
    cuts = time_cuts(transactions(spark, data_dir, ["TransactionDT"]), [TRAIN_FRACTION, VAL_END_FRACTION])
    if not spread:
        return assign_time_split(merged_transactions(spark, data_dir), cuts)
    # Dealt by the key that identities are joined on, so that a shuffle join doesn't move them again.
    return assign_time_split(merge_identities(dealt(transactions(spark, data_dir), TXN_KEY), identities(spark, data_dir)), cuts)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_merged(spark, data_dir).where(F.col("split") == "train").drop("split")


def sparse_column_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop / flag / keep decision of every column from its train null rate."""
    return pp.sparse_column_plan(train_rows(spark, data_dir))


def _plan_and_train(spark: SparkSession, data_dir: str):
    # Stored, as every fit reads a few columns of them.
    train = stored(train_rows(spark, data_dir), "train-rows")
    plan = pp.sparse_column_plan(train).collect()  # one row per column
    return train, plan


def impute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median / most frequent fill values learned on train rows."""
    train, plan = _plan_and_train(spark, data_dir)
    return pp.fill_values(train, plan, exact=True)


def approx_impute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values with approximate medians, for very large inputs."""
    train, plan = _plan_and_train(spark, data_dir)
    return pp.fill_values(train, plan, exact=False)


def _string_columns(train: DataFrame, plan) -> list[str]:
    kept = pp.kept_columns(train, plan)
    types = {f.name: f.dataType for f in train.schema.fields}
    return [c for c in kept if isinstance(types[c], T.StringType)]


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardinality route and label codes of every kept string column."""
    train, plan = _plan_and_train(spark, data_dir)
    return pp.category_vocabulary(train, _string_columns(train, plan))


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed fraud-rate encoding of high-cardinality string columns."""
    train, plan = _plan_and_train(spark, data_dir)
    strings = _string_columns(train, plan)
    vocab = pp.category_vocabulary(train, strings)
    target_cols = [r["column"] for r in vocab.where("route = 'target'").select("column").distinct().collect()]
    target_cols = [c for c in strings if c in set(target_cols)]
    fills = pp.string_modes(train, pp.columns_with_nulls(train, target_cols)).collect()
    return pp.target_encoding(train, target_cols, {r["column"]: r["fill_text"] for r in fills})


CODE_COLUMNS = ["card1_card2", "card1_addr1", "card_type_bank", "P_emaildomain_domain", "R_emaildomain_domain"]


def derived_keys(df: DataFrame) -> DataFrame:
    """Composite card keys and e-mail top-level domains from raw values."""
    keys = fx.composite_keys(df)
    mails = fx.email_features()
    return df.select(
        "*",
        *[e.alias(n) for n, e in keys.items()],
        *[mails[f"{c}_domain"].alias(f"{c}_domain") for c in fx.EMAIL_COLUMNS],
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes of the derived text keys, fitted on train rows."""
    return pp.dense_codes(derived_keys(train_rows(spark, data_dir)), CODE_COLUMNS)


# Columns of the merged table by kind, used by the statements below.
_TXN_NUMERIC = (
    ["TransactionDT", "TransactionAmt", "card1", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2"]
    + [f"C{i}" for i in range(1, 15)]
    + [f"D{i}" for i in range(1, 16)]
    + [f"V{i}" for i in range(1, 41)]
)
_ID_NUMERIC = ["id_01", "id_02", "id_03", "id_05", "id_06", "id_09", "id_11", "id_19"]
_STRINGS = (
    ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"]
    + [f"M{i}" for i in range(1, 10)]
    + ["id_12", "id_15", "id_30", "id_31", "id_33", "id_38", "DeviceType", "DeviceInfo"]
)
_NUMERIC = _TXN_NUMERIC + _ID_NUMERIC


def _q(cols):
    return ", ".join(f'"{c}"' for c in cols)


_TRAIN = f"""
WITH t AS (SELECT DISTINCT * FROM card_txn),
r AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rn, count(*) OVER () AS n FROM t),
tr AS (SELECT TransactionID FROM r WHERE rn <= floor(n * 0.70::DOUBLE)),
m AS (
  SELECT t.TransactionID, t.isFraud,
         {", ".join(f'CASE WHEN isnan("{c}"::DOUBLE) THEN NULL ELSE "{c}"::DOUBLE END AS "{c}"' for c in _NUMERIC)},
         {_q(_STRINGS)}
  FROM t JOIN tr USING (TransactionID) LEFT JOIN txn_identity i USING (TransactionID)
),
mn AS (SELECT {_q(_NUMERIC)} FROM m),
ms AS (SELECT {_q(_STRINGS)} FROM m),
num AS (SELECT column_name, value FROM mn UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_q(_NUMERIC)}))),
str AS (SELECT column_name, value FROM ms UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_q(_STRINGS)}))),
rates AS (
  SELECT column_name, avg((value IS NULL)::INT::DOUBLE) AS null_rate, count(*) FILTER (WHERE value IS NULL) AS nulls FROM num GROUP BY 1
  UNION ALL
  SELECT column_name, avg((value IS NULL)::INT::DOUBLE), count(*) FILTER (WHERE value IS NULL) FROM str GROUP BY 1
)
"""

SPARSE_COLUMN_PLAN_SQL = (
    _TRAIN
    + """
SELECT column_name AS "column", null_rate,
       CASE WHEN null_rate > 0.90 THEN 'drop' WHEN null_rate > 0.05 THEN 'flag' ELSE 'keep' END AS action
FROM rates
"""
)

IMPUTE_VALUES_SQL = (
    _TRAIN
    + """,
keep AS (SELECT column_name FROM rates WHERE null_rate <= 0.90 AND nulls > 0),
med AS (
  SELECT column_name, quantile_cont(value, 0.5) AS fill_number FROM num
  WHERE column_name IN (SELECT column_name FROM keep) AND value IS NOT NULL GROUP BY 1
),
cnt AS (
  SELECT column_name, value, count(*) AS c FROM str
  WHERE column_name IN (SELECT column_name FROM keep) AND value IS NOT NULL GROUP BY 1, 2
),
mode AS (
  SELECT column_name, value AS fill_text FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) AS k FROM cnt
  ) WHERE k = 1
)
SELECT column_name AS "column", 'numeric' AS kind, fill_number, NULL::VARCHAR AS fill_text FROM med
UNION ALL
SELECT column_name, 'string', NULL::DOUBLE, fill_text FROM mode
"""
)

CATEGORY_VOCABULARY_SQL = (
    _TRAIN
    + """,
keep AS (SELECT column_name FROM rates WHERE null_rate <= 0.90),
v AS (SELECT DISTINCT column_name, value FROM str WHERE value IS NOT NULL AND column_name IN (SELECT column_name FROM keep)),
c AS (SELECT column_name, count(*) AS n_values FROM v GROUP BY 1)
SELECT v.column_name AS "column", v.value, c.n_values::BIGINT AS n_values,
       CASE WHEN c.n_values <= 50 THEN 'label' ELSE 'target' END AS route,
       CASE WHEN c.n_values <= 50 THEN (row_number() OVER (PARTITION BY v.column_name ORDER BY v.value COLLATE "C") - 1)::INTEGER END AS code
FROM v JOIN c USING (column_name)
"""
)
