"""Retraining decisions made while alert deliveries arrive.

A decision depends on the retrainings before it, and deliveries come out of order. A batch
therefore decides anew from its earliest delivery on, starting from the retrainings before
that, and leaves older decisions alone. The retrainings so far are the state, at most one in
a cooldown. State, deliveries and decisions are kept with the number of their batch. A batch
that is repeated after a stop starts from the state before it and gives the same rows again,
which count once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import policy as pol
from cardwatch.plans.alerting import actionable_alerts, policy_events, with_decisions
from cardwatch.runtime import ship_package, stored
from cardwatch.sources.tables import table_path
from cardwatch.streaming.files import read_stream, resumable_folder

STATE = "batch long, firings array<struct<us:long,event_id:long,days:long,clock:long>>"


def _before(spark: SparkSession, path: str, batch: int, schema) -> DataFrame:
    """Rows that earlier batches kept at ``path``."""
    try:
        return spark.read.parquet(path).where(F.col("batch") < batch)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def decide_batch(deliveries: DataFrame, batch: int, run_dir: str) -> None:
    """Add the deliveries that ``run_dir`` lacks, and decide on them and on all later ones."""
    spark = deliveries.sparkSession
    acts = stored(actionable_alerts(deliveries.dropDuplicates(["payload_id"])).withColumn("batch", F.lit(batch).cast("long")), "actionable-alerts")
    known = _before(spark, f"{run_dir}/deliveries", batch, acts.schema).dropDuplicates(["payload_id"])
    new = stored(acts.join(known.select("payload_id"), "payload_id", "left_anti").select(acts.columns), "new-alerts")
    first = new.agg(F.min(F.struct(F.unix_micros("received_at").alias("us"), "payload_id"))).first()[0]
    if first is None:
        return
    new.write.mode("append").parquet(f"{run_dir}/deliveries")

    us, every = F.unix_micros("received_at"), known.unionByName(new)
    later = (us > first["us"]) | ((us == first["us"]) & (F.col("payload_id") >= first["payload_id"]))
    acts = stored(every.where(later).drop("batch"), "open-alerts")
    state = _before(spark, f"{run_dir}/state", batch, STATE).orderBy(F.desc("batch")).first()
    firings = [pol.Firing(*f) for f in state["firings"]] if state else []
    firings = [f for f in firings if (f.us, f.event_id) < (first["us"], first["payload_id"])]
    start = every.agg(F.min(F.unix_micros("received_at"))).first()[0]
    events, last = pol.sequence_events(policy_events(acts)), firings[-1] if firings else None
    firings += pol.find_firings(events, last.clock if last else start, last)
    decided = with_decisions(acts, pol.label_sequence(events, firings))
    decided.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{run_dir}/decisions")
    spark.createDataFrame([(batch, [tuple(f) for f in firings])], STATE).write.mode("append").parquet(f"{run_dir}/state")


def start(spark: SparkSession, source_path: str, run_dir: str, schema=None, max_files_per_trigger: int | None = None):
    """Decide on what is available of ``source_path`` and stop; returns the query. The next
    run goes on from ``run_dir``."""
    ship_package(spark)
    deliveries = read_stream(spark, source_path, schema, max_files_per_trigger)
    writer = deliveries.writeStream.foreachBatch(lambda batch, number: decide_batch(batch, number, run_dir))
    return writer.option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start()


def read_decisions(spark: SparkSession, run_dir: str) -> DataFrame:
    """The decision on every delivery so far, as the last batch that it concerned left it."""
    rows = spark.read.parquet(f"{run_dir}/decisions")
    columns = [c for c in rows.columns if c not in ("payload_id", "batch")]
    last = rows.groupBy("payload_id").agg(F.max_by(F.struct(columns), "batch").alias("last"))
    return last.select("payload_id", "last.*")


def stream_retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retraining decisions on all actionable alert deliveries, read as a stream."""
    source = table_path(data_dir, "alert_payloads")
    run_dir = resumable_folder(spark, "stream-retrain-decisions", source)
    start(spark, source, run_dir).awaitTermination()
    return read_decisions(spark, run_dir)
