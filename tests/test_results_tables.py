"""Jobs with a results table write every row there once, however often they run."""

from __future__ import annotations

import pytest
from conftest import data_dir

from cardwatch.plans import alerting, evaluation, requests
from cardwatch.runtime import results_table

JOBS = [
    (requests.request_validation, "quarantine", "NOT valid"),
    (evaluation.release_gate, "releases", None),
    (alerting.alert_retrain_decision, "retrain-decisions", None),
]


@pytest.mark.parametrize(("job", "name", "kept"), JOBS, ids=[name for _, name, _ in JOBS])
def test_results_are_recorded_once(spark, job, name, kept):
    folder = data_dir("sf0.001")
    rows = [job(spark, folder) for _ in range(2)][-1]
    table = spark.read.parquet(results_table(spark, name, folder))
    want = rows.where(kept) if kept else rows
    shared = [c for c in want.columns if c in table.columns]
    assert table.count() == want.count() > 0
    assert want.select(shared).exceptAll(table.select(shared)).isEmpty()
    assert table.where("recorded_at IS NULL").isEmpty()


def test_backtest_writes_the_retraining_log(spark):
    folder = data_dir("sf0.001")
    for _ in range(2):
        retrains = sum(r["retrain_count"] for r in alerting.policy_backtest(spark, folder).collect())
    assert spark.read.parquet(results_table(spark, "retrain-log", folder)).count() == retrains > 0
