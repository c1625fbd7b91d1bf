"""Alert episodes of streamed samples equal those of the whole table, with late samples,
small batches and restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from conftest import assert_frames_match, data_dir

from cardwatch.operators import alerts as al
from cardwatch.operators.alerts import ThresholdRule
from cardwatch.sources.tables import metric_samples
from cardwatch.streaming import alerting as sa

KEY = ["rule", "series_key", "started_at"]


def test_stream_equals_batch_after_restarts(spark, tmp_path):
    d = data_dir("sf0.001")
    samples = pq.read_table(f"{d}/metric_samples.parquet")
    # Rows come up to two hours out of order, in seven files.
    times, pick = samples.column("ts").to_pylist(), random.Random(3)
    order = sorted(range(len(times)), key=lambda i: times[i].timestamp() + pick.uniform(0, 7200))
    schema = spark.read.parquet(f"{d}/metric_samples.parquet").schema
    size = len(order) // 7 + 1
    (tmp_path / "source").mkdir()
    for i in range(7):
        pq.write_table(samples.take(order[i * size : (i + 1) * size]), tmp_path / "source" / f"part-{i}.parquet")
        if i in (1, 2, 6):  # three runs, each from where the last one stopped
            sa.start(spark, str(tmp_path / "source"), str(tmp_path / "run"), schema, 1, lateness=3 * 3600).awaitTermination()
    got = sa.read_episodes(spark, str(tmp_path / "run")).toPandas()
    expected = al.alert_states(metric_samples(spark, d), al.rules_frame(spark)).toPandas()
    assert len(expected) > 0 and not got.duplicated(KEY).any()
    assert_frames_match(got, expected, KEY)


def test_state_keeps_only_recent_samples():
    rule = ThresholdRule("high", "m", ">", 1.0, 2, "warning")
    second, state, final = 1_000_000, ([], [], "{}"), []
    values = [0, 2, 2, 2, None, 2, 0, 0, 0, 2, 2, 2, 2, 2]
    for i in [1, 0, 3, 2, 5, 4, 7, 6, 9, 8, 11, 10, 13, 12]:
        state, rows = sa.update_series("s", [rule], state, [(i * second, values[i])], lateness=3)
        assert len(state[0]) <= 4
        final += [r[3:6] for r in rows if r[-1]]
    assert final == [(1 * second, 3 * second, 4 * second), (5 * second, None, 6 * second)]
    assert [r[3:7] for r in rows if r[1] and not r[-1]] == [(9 * second, 11 * second, None, 2)]


def test_registered_job_resumes(spark):
    d = data_dir("sf0.001")
    expected = al.alert_states(metric_samples(spark, d), al.rules_frame(spark)).toPandas()
    for _ in range(2):
        assert_frames_match(sa.stream_alert_states(spark, d).toPandas(), expected, KEY)
