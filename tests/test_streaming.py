"""The streaming monitor equals the batch job across micro-batches, late and
repeated rows, and a restart from its checkpoint."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from conftest import assert_frames_match, data_dir

from cardwatch.operators.monitoring import rolling_input_stats
from cardwatch.sources.tables import predictions
from cardwatch.streaming import monitoring as sm


def test_stream_equals_batch_after_restart(spark):
    d = data_dir("sf0.01")
    log = pq.read_table(os.path.join(d, "prediction_log.parquet"))
    # Shuffle so rows arrive out of time order, and repeat some rows.
    order = np.random.default_rng(7).permutation(log.num_rows)
    shuffled = log.take(order)
    parts = [shuffled.slice(0, 1000), shuffled.slice(1000, 1000), pa.concat_tables([shuffled.slice(2000), shuffled.slice(0, 50)])]
    src = tempfile.mkdtemp(prefix="stream-src-")
    run_dir = tempfile.mkdtemp(prefix="stream-run-")
    schema = spark.read.parquet(os.path.join(d, "prediction_log.parquet")).schema
    for i, p in enumerate(parts[:2]):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    q, out = sm.start(spark, src, run_dir, schema=schema, max_files_per_trigger=1)
    q.awaitTermination()
    pq.write_table(parts[2], os.path.join(src, "part-2.parquet"))
    q, out = sm.start(spark, src, run_dir, schema=schema, max_files_per_trigger=1)
    q.awaitTermination()
    got = sm.read_result(spark, out).toPandas()
    expected = rolling_input_stats(predictions(spark, d)).toPandas()
    assert_frames_match(got, expected, ["window_start"], rel=1e-9, abs_=1e-12)


def test_registered_job_reads_the_given_file_and_resumes(spark):
    d = data_dir("sf0.01")
    expected = rolling_input_stats(predictions(spark, d)).toPandas()
    for _ in range(2):
        assert_frames_match(sm.stream_monitoring(spark, d).toPandas(), expected, ["window_start"], rel=1e-9, abs_=1e-12)
