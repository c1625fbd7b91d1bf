"""Readers for the raw fraud tables.

Every reader returns a lazy DataFrame; callers select the columns they need
so that Catalyst prunes the Parquet scan. NaN in floating-point columns means
"missing" in this domain, so ``clean_nan`` turns it into SQL NULL (Spark sorts
NaN above every number and counts it as a value).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.runtime import join_small, stored

TXN_KEY = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
AMOUNT = "TransactionAmt"
# Up to so many columns, shuffling the rows costs less than looking copies up first.
NARROW_COLUMNS = 8


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def nan_as_null(c) -> F.Column:
    """Expression that maps NaN to NULL for one floating-point column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def clean_nan(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns of ``df``.

    One projection; non-float columns pass through untouched.
    """
    wanted = set(columns) if columns is not None else None
    exprs = []
    for f in df.schema.fields:
        if is_float_type(f.dataType) and (wanted is None or f.name in wanted):
            exprs.append(nan_as_null(f.name).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def dedupe_by_key(df: DataFrame, keys) -> DataFrame:
    """Keep one row per key when rows equal in ``keys`` are identical copies.

    ``dropDuplicates`` on the key compiles to a hash aggregate with a
    map-side partial step, so repeated deliveries are collapsed before the
    shuffle.
    """
    return df.dropDuplicates(list(keys))


def one_delivery_each(table: DataFrame, columns, key: str) -> DataFrame:
    """``columns`` of a table read from files, with one row per ``key`` when rows equal in
    it are identical copies.

    Only keys are shuffled. The places of surplus copies are looked up first and then
    left out while the files are read, so that wide rows stay where they are.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    repeated = table.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = stored(repeated.select("_key"), "repeated-keys")
    # A missing key equals another one.
    own = table.select(F.struct(key).alias("_own"), *place)
    copies = join_small(own, repeated.select(F.struct(F.col("_key").alias(key)).alias("_own")), "_own")
    first = copies.groupBy("_own").agg(F.min(F.struct("_file", "_row")).alias("_first"))
    surplus = copies.join(first, "_own").where(F.struct("_file", "_row") != F.col("_first"))
    surplus = stored(surplus.select("_file", "_row"), "surplus-copies")
    return join_small(table.select(*columns, *place), surplus, ["_file", "_row"], "left_anti").select(*columns)


def transactions(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Distinct transactions of ``card_txn`` with NaN read as NULL.

    Rows repeated with the same TransactionID are identical deliveries and
    count once.
    """
    df = read_table(spark, data_dir, "card_txn")
    cols = df.columns if columns is None else list(dict.fromkeys([TXN_KEY, *columns]))
    if len(cols) > NARROW_COLUMNS:
        return clean_nan(one_delivery_each(df, cols, TXN_KEY))
    return clean_nan(dedupe_by_key(df.select(*cols), [TXN_KEY]))


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``card_txn`` as delivered (every row counts), NaN read as NULL."""
    return clean_nan(read_table(spark, data_dir, "card_txn"))


def identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and network details keyed by TransactionID, NaN read as NULL."""
    return clean_nan(read_table(spark, data_dir, "txn_identity"))


def merge_identities(txn: DataFrame, ident: DataFrame) -> DataFrame:
    """Left-join identities onto transactions by TransactionID.

    Unmatched transactions get NULL identity columns; a key repeated on the
    identity side fans out, as a relational left join does. Clashing column
    names on the identity side get an ``_identity`` suffix.
    """
    clash = (set(txn.columns) & set(ident.columns)) - {TXN_KEY}
    right = ident.select(
        *[
            F.col(c).alias(f"{c}_identity") if c in clash else F.col(c)
            for c in ident.columns
        ]
    )
    return txn.join(right, TXN_KEY, "left")


def merged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest merge: distinct transactions left-joined to identities."""
    return merge_identities(transactions(spark, data_dir), identities(spark, data_dir))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction log with repeated ``pred_id`` rows counted once."""
    return clean_nan(dedupe_by_key(read_table(spark, data_dir, "prediction_log"), ["pred_id"]))


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(model_version, y, p)`` rows of logged predictions that carry both a
    ground truth and a probability."""
    df = predictions(spark, data_dir)
    return df.where(F.col("ground_truth").isNotNull() & F.col("prob").isNotNull()).select(
        "model_version",
        F.col("ground_truth").alias("y"),
        F.col("prob").alias("p"),
    )


def monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model checks with repeated ``(model_id, ts)`` rows counted once."""
    return clean_nan(dedupe_by_key(read_table(spark, data_dir, "monitor_history"), ["model_id", "ts"]))


def alert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert webhook deliveries with repeated ``payload_id`` rows counted once."""
    return dedupe_by_key(read_table(spark, data_dir, "alert_payloads"), ["payload_id"])


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scoring requests with client retries (same request_id) counted once."""
    return dedupe_by_key(read_table(spark, data_dir, "score_requests"), ["request_id"])


def metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped metric samples."""
    return read_table(spark, data_dir, "metric_samples")
