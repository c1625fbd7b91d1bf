"""Decisions on streamed alert deliveries equal those on the whole table, with late and
repeated deliveries, restarts and a repeated batch."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from conftest import assert_frames_match, data_dir

from cardwatch.plans.alerting import retrain_decisions
from cardwatch.sources.tables import alert_payloads
from cardwatch.streaming import retraining as rt


def test_stream_equals_batch_after_restarts(spark, tmp_path):
    d = data_dir("sf0.001")
    table, pick = pq.read_table(f"{d}/alert_payloads.parquet"), random.Random(5)
    times = table.column("received_at").to_pylist()
    # Rows come up to a day out of order, in five files; the last repeats some of them.
    order = sorted(range(len(times)), key=lambda i: times[i].timestamp() + pick.uniform(0, 86400))
    size = len(order) // 4 + 1
    parts = [order[i * size : (i + 1) * size] for i in range(4)] + [order[::7]]
    schema = spark.read.parquet(f"{d}/alert_payloads.parquet").schema
    source, run_dir = tmp_path / "source", str(tmp_path / "run")
    source.mkdir()
    for i, part in enumerate(parts):
        pq.write_table(table.take(part), source / f"part-{i}.parquet")
        if i in (1, 4):  # two runs, the second from where the first stopped
            rt.start(spark, str(source), run_dir, schema, 1).awaitTermination()
    expected = retrain_decisions(alert_payloads(spark, d)).toPandas()
    assert 0 < expected["retrain"].sum() < len(expected)
    assert_frames_match(rt.read_decisions(spark, run_dir).toPandas(), expected, ["payload_id"])

    # A batch that had written everything but wasn't marked as done comes again.
    rt.decide_batch(spark.read.parquet(str(source / "part-3.parquet")), 3, run_dir)
    assert_frames_match(rt.read_decisions(spark, run_dir).toPandas(), expected, ["payload_id"])
