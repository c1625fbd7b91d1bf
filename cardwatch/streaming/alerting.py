"""Threshold alert rules evaluated while samples arrive.

Samples come out of order, and one that arrives late can split an episode, join two or
change its start. Each series therefore keeps its newest samples in state, for as long as
others may still arrive before them. Older samples are folded into the run that is open at
that time. Episodes that ended among them are final and emitted once. Those among the newer
samples may still change, so that each batch emits them anew, and the last version counts.

State, offsets and output lie in one folder. A batch that is repeated after a stop gives the
same rows again, which count once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardwatch.operators.alerts import THRESHOLD_RULES, ThresholdRule
from cardwatch.operators.metrics import MICROS, series_key
from cardwatch.runtime import ship_package
from cardwatch.sources.tables import table_path
from cardwatch.streaming.files import read_stream, resumable_folder

# Samples may be this late and still count in order of time.
LATENESS_SECONDS = 24 * 3600
# Silence after which the state of a series goes. A run that is open then stays
# without an end, and one that goes on later counts as new.
EXPIRY_SECONDS = 7 * 24 * 3600

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE = "times array<long>, values array<double>, runs string"
EPISODES = "series_key string, rule string, severity string, started long, firing long, ended long, value_at_firing double, final boolean"
COLUMNS = EPISODES.replace(" string", "").replace(" long", "").replace(" double", "").replace(" boolean", "").split(", ")


def met(rule: ThresholdRule, value: float | None) -> bool:
    """Whether a value meets the condition; a missing one never does."""
    if value is None or value != value:
        return False
    return {"<": value < rule.threshold, ">": value > rule.threshold, "==": value == rule.threshold}[rule.op]


def fold(rule: ThresholdRule, run: list | None, samples: list[tuple[int, float | None]]) -> tuple[list[list], list | None]:
    """Apply samples in order of time to the open run. Returns the runs that ended and the
    one that is open; each is ``[started, firing, ended, value_at_firing]``."""
    ended = []
    for time, value in samples:
        if met(rule, value):
            run = run or [time, None, None, None]
            if run[1] is None and time - run[0] >= rule.hold_seconds * MICROS:
                run = [run[0], time, None, value]
        elif run:
            ended.append([run[0], run[1], time, run[3]])
            run = None
    return ended, run


def update_series(series: str, rules: list[ThresholdRule], state: tuple, samples: list[tuple[int, float | None]], lateness: int) -> tuple[tuple, list[tuple]]:
    """New state of a series and the episodes to emit: final ones, and all that may still
    change. A row without a rule stands for the latter, should there be none."""
    times, values, runs = state
    waiting = sorted([*zip(times, values, strict=True), *samples], key=lambda s: (s[0], s[1] is None, s[1]))
    settled = waiting[-1][0] - lateness * MICROS if waiting else 0
    old, new = [s for s in waiting if s[0] <= settled], [s for s in waiting if s[0] > settled]
    rows, runs = [(series, None, None, None, None, None, None, False)], json.loads(runs)
    for rule in rules:
        ended, runs[rule.name] = fold(rule, runs.get(rule.name), old)
        rows += [(series, rule.name, rule.severity, *run[:3], run[3], True) for run in ended]
        ended, open_run = fold(rule, runs[rule.name], new)
        rows += [(series, rule.name, rule.severity, *run[:3], run[3], False) for run in [*ended, *([open_run] if open_run else [])]]
    return ([s[0] for s in new], [s[1] for s in new], json.dumps(runs)), rows


def episodes_of(samples: DataFrame, rules=THRESHOLD_RULES, lateness: int = LATENESS_SECONDS, expiry: int = EXPIRY_SECONDS) -> DataFrame:
    """Stream of the episodes of a stream of samples, with the state of each series."""
    by_metric: dict[str, list[ThresholdRule]] = {}
    for rule in rules:
        by_metric.setdefault(rule.metric, []).append(rule)

    def update(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        series, metric = key
        if state.hasTimedOut:
            state.remove()
            return
        arrived = [(int(t), None if v != v else float(v)) for f in frames for t, v in zip(f["time"], f["value"], strict=True)]
        new, rows = update_series(series, by_metric[metric], state.get if state.exists else ([], [], "{}"), arrived, lateness)
        state.update(new)
        state.setTimeoutDuration(expiry * 1000)
        frame = pd.DataFrame(rows, columns=COLUMNS)
        yield frame.astype({c: "Int64" for c in ("started", "firing", "ended")} | {"value_at_firing": "float64"})

    watched = samples.where(F.col("metric").isin(list(by_metric))).select(series_key().alias("series_key"), "metric", F.unix_micros("ts").alias("time"), F.col("value").cast("double").alias("value"))
    return watched.groupBy("series_key", "metric").applyInPandasWithState(update, EPISODES, STATE, "update", GroupStateTimeout.ProcessingTimeTimeout)


def start(spark: SparkSession, source_path: str, run_dir: str, schema=None, max_files_per_trigger: int | None = None, **options):
    """Evaluate what is available of ``source_path`` and stop; returns the query. It keeps
    state and episodes in ``run_dir`` and goes on from there."""
    ship_package(spark)
    episodes = episodes_of(read_stream(spark, source_path, schema, max_files_per_trigger), **options)

    def keep(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("append").parquet(f"{run_dir}/episodes")

    writer = episodes.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True)
    # Timers would keep the query going with empty batches. It takes this setting from
    # the session when it starts; other queries keep theirs.
    before = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(EMPTY_BATCHES, before)


def read_episodes(spark: SparkSession, run_dir: str) -> DataFrame:
    """All episodes so far, each once in its last form."""
    rows = spark.read.parquet(f"{run_dir}/episodes").distinct()
    # Only the last batch of a series knows which of its episodes may still change.
    last = rows.groupBy("series_key").agg(F.max("batch").alias("last"))
    counted = rows.join(last, "series_key").where("rule is not null and (final or batch = last)")
    times = [F.timestamp_micros(c).alias(f"{c}_at") for c in ("started", "firing", "ended")]
    return counted.select("rule", "series_key", "severity", *times, "value_at_firing")


def stream_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of the threshold rules over the metric samples, read as a stream."""
    source = table_path(data_dir, "metric_samples")
    run_dir = resumable_folder(spark, "stream-alert-states", source)
    start(spark, source, run_dir).awaitTermination()
    return read_episodes(spark, run_dir)
