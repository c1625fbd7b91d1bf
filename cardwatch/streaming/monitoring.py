"""Streaming hourly input statistics over the prediction log.

Rows may arrive hours late and some ``pred_id`` rows arrive twice, so no
row may be dropped for lateness and none counted twice. Each micro-batch
(``foreachBatch``, replay-safe):

1. keeps the batch's ``pred_id`` values not yet seen (anti-join against the
   seen-rows table, which is partitioned by hour), and appends them;
2. recomputes the statistics of every hour the batch touched from the seen
   rows of those hours only (partition pruning), and overwrites those hour
   partitions of the monitoring table.

A replayed batch finds its rows already seen and rewrites the same hours
with the same values, so the final table is exact after any stop and
restart. The streaming checkpoint keeps the source offsets.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.monitoring import rolling_input_stats
from cardwatch.sources.tables import clean_nan, table_path
from cardwatch.streaming.files import read_stream, resumable_folder

HOUR_KEY = "hour_key"


def _hour_key(ts_col: str = "ts"):
    # A non-numeric partition value, so readers keep it as a string.
    return F.concat(F.lit("h"), F.date_format(F.date_trunc("hour", F.col(ts_col)), "yyyyMMddHH"))


def process_batch(batch: DataFrame, seen_path: str, out_path: str) -> None:
    """Apply one micro-batch to the seen-rows and monitoring tables."""
    spark = batch.sparkSession
    rows = clean_nan(batch.dropDuplicates(["pred_id"])).withColumn(HOUR_KEY, _hour_key())
    hours = [r[HOUR_KEY] for r in rows.select(HOUR_KEY).distinct().collect()]  # hours touched
    if not hours:
        return
    try:
        seen = spark.read.parquet(seen_path).where(F.col(HOUR_KEY).isin(hours)).select("pred_id")
        rows = rows.join(seen, "pred_id", "left_anti")
    except AnalysisException as exc:  # first batch: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    rows.write.mode("append").partitionBy(HOUR_KEY).parquet(seen_path)
    touched = spark.read.parquet(seen_path).where(F.col(HOUR_KEY).isin(hours))
    stats = rolling_input_stats(touched).withColumn(HOUR_KEY, _hour_key("window_start"))
    (
        stats.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(HOUR_KEY)
        .parquet(out_path)
    )


def start(spark: SparkSession, source_path: str, run_dir: str, schema=None, max_files_per_trigger: int | None = None):
    """Start the streaming query; returns it with the output table path."""
    stream = read_stream(spark, source_path, schema, max_files_per_trigger)
    seen_path = os.path.join(run_dir, "seen")
    out_path = os.path.join(run_dir, "hourly_input_stats")
    query = (
        stream.writeStream.foreachBatch(lambda df, _: process_batch(df, seen_path, out_path))
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return query, out_path


def read_result(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("window_start", "n_rows", "missing_cell_rate", "mean_amount")


def stream_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monitor over the prediction log until it has
    consumed what is available, and return the monitoring table. The folder of
    a source is always the same, so a later run goes on where this one ended."""
    source = table_path(data_dir, "prediction_log")
    run_dir = resumable_folder(spark, "stream-monitoring", source)
    query, out_path = start(spark, source, run_dir)
    query.awaitTermination()
    return read_result(spark, out_path)
