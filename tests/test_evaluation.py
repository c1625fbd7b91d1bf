"""Evaluation and prediction-log monitoring jobs against DuckDB statements,
plus hand-worked cases."""

from __future__ import annotations

import pytest
from conftest import check_against_sql, data_dir

from cardwatch.operators import evaluation as ev
from cardwatch.plans import evaluation as pe
from cardwatch.plans import monitoring as pm

CASES = [
    (pe.classification_metrics, pe.CLASSIFICATION_METRICS_SQL, ["model_version"]),
    (pe.roc_auc, pe.ROC_AUC_SQL, ["model_version"]),
    (pe.average_precision, pe.AVERAGE_PRECISION_SQL, ["model_version"]),
    (pe.roc_curve, pe.ROC_CURVE_SQL, ["model_version", "threshold"]),
    (pe.pr_curve, pe.PR_CURVE_SQL, ["model_version", "threshold"]),
    (pe.best_threshold, pe.BEST_THRESHOLD_SQL, ["model_version"]),
    (pe.score_distribution, pe.SCORE_DISTRIBUTION_SQL, ["model_version", "label", "bin"]),
    (pe.business_impact, pe.BUSINESS_IMPACT_SQL, ["model_version"]),
    (pe.confidence_band, pe.CONFIDENCE_BAND_SQL, ["pred_id"]),
    (pm.event_counters, pm.EVENT_COUNTERS_SQL, ["window_start", "model_version", "predicted_class"]),
    (pm.rolling_performance, pm.ROLLING_PERFORMANCE_SQL, ["window_start"]),
    (pm.rolling_input_stats, pm.ROLLING_INPUT_STATS_SQL, ["window_start"]),
    (pm.bucket_histogram, pm.BUCKET_HISTOGRAM_SQL, ["window_start", "measure", "le"]),
    (pm.newest_rows, pm.NEWEST_ROWS_SQL, ["pred_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql, key, rel=1e-9, abs_=1e-12)


def _scores(spark, ys, ps, version="m"):
    return spark.createDataFrame([(version, y, p) for y, p in zip(ys, ps)], "model_version string, y long, p double")


def test_perfect_ranking(spark):
    df = _scores(spark, [1, 0, 1, 0, 1, 1, 0, 0], [0.9, 0.1, 0.8, 0.2, 0.7, 0.6, 0.3, 0.4])
    m = ev.classification_metrics(df).first()
    assert (m["tp"], m["tn"], m["precision"], m["recall"], m["f1"]) == (4, 4, 1.0, 1.0, 1.0)
    assert ev.roc_auc(df).first()["roc_auc"] == 1.0
    assert ev.average_precision(df).first()["average_precision"] == 1.0


def test_ties_count_half(spark):
    df = _scores(spark, [1, 0, 1, 0], [0.5, 0.5, 0.9, 0.1])
    # pairs: (0.5 vs 0.5) tie -> 0.5, (0.5 vs 0.1) 1, (0.9 vs 0.5) 1, (0.9 vs 0.1) 1 -> 3.5 / 4
    assert ev.roc_auc(df).first()["roc_auc"] == pytest.approx(0.875)
    one_class = _scores(spark, [1, 1], [0.2, 0.3])
    assert ev.roc_auc(one_class).first()["roc_auc"] is None


def test_best_threshold_example(spark):
    ys = [1, 0, 1, 0, 1] * 20
    ps = [0.9, 0.1, 0.8, 0.15, 0.75] * 20
    r = ev.best_threshold(_scores(spark, ys, ps)).first()
    assert r["qualified"] and r["threshold"] == ev.THRESHOLD_GRID[6] and r["f1"] == 1.0
    none = ev.best_threshold(_scores(spark, [1, 0], [0.05, 0.01])).first()
    assert not none["qualified"] and none["threshold"] == 0.5


def test_grid_values():
    assert ev.THRESHOLD_GRID[46] == 0.5599999999999997
    assert len(ev.THRESHOLD_GRID) == 80


def test_business_impact_example(spark):
    ys = [1, 0, 1, 0, 1, 1, 0, 0]
    ps = [0.9, 0.1, 0.2, 0.3, 0.7, 0.6, 0.8, 0.4]
    r = ev.business_impact(_scores(spark, ys, ps)).first()
    assert (r["tp"], r["fp"], r["fn"]) == (3, 1, 1)
    assert (r["total_cost"], r["savings"], r["net_value"]) == (510.0, 1500.0, 1490.0)


def test_class_report_and_gate(spark):
    ys = [1, 0, 1, 0, 1, 1, 0, 0]
    ps = [0.9, 0.1, 0.2, 0.3, 0.7, 0.6, 0.8, 0.4]
    rows = {r["label"]: r for r in ev.class_report(_scores(spark, ys, ps)).collect()}
    assert rows["1"]["precision"] == 0.75 and rows["1"]["support"] == 4
    assert rows["accuracy"]["f1"] == 0.75 and rows["accuracy"]["support"] == 8
    assert rows["macro avg"]["recall"] == pytest.approx(0.75)
    gate = ev.release_gate(_scores(spark, ys, ps)).first()
    assert gate["decision"] == "NO_DEPLOY" and gate["version_tag"] == "SKIPPED"
    good = ev.release_gate(_scores(spark, [1, 0, 1, 0], [0.9, 0.1, 0.8, 0.2])).first()
    assert good["decision"] == "DEPLOY" and good["version_tag"] == "auc10000" and good["reasons"] == []


def test_version_tag(spark):
    from pyspark.sql import functions as F

    r = spark.range(1).select(ev.version_tag(F.lit(0.99867)).alias("t")).first()
    assert r["t"] == "auc09987"
