"""Drift jobs against DuckDB statements, and laws of the stress transforms."""

from __future__ import annotations

import math

import pytest
from conftest import check_against_sql, data_dir
from pyspark.sql import functions as F

from cardwatch.operators import drift as dr
from cardwatch.plans import drift as pd_

CASES = [
    (pd_.ks_drift, pd_.KS_DRIFT_SQL, ["feature"]),
    (pd_.psi_drift, pd_.PSI_DRIFT_SQL, ["feature"]),
    (pd_.live_feature_drift, pd_.LIVE_FEATURE_DRIFT_SQL, ["day", "feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql, key, rel=1e-7, abs_=1e-9)


def _psi(spark, base, cur):
    b = spark.createDataFrame([("x", float(v)) for v in base], "feature string, value double")
    c = spark.createDataFrame([("x", float(v)) for v in cur], "feature string, value double")
    g = spark.createDataFrame([("x",)], "feature string")
    return dr.psi_by_group(b, c, g, []).first()["psi"]


def _psi_brute(base, cur):
    lo, hi = min(base + cur), max(base + cur)
    if lo == hi:
        return 0.0
    step = (hi - lo) / 10

    def bins(vals):
        out = [0] * 10
        for v in vals:
            out[sum(1 for i in range(1, 10) if lo + i * step <= v)] += 1
        return out

    e = [x / len(base) + 1e-8 for x in bins(base)]
    a = [x / len(cur) + 1e-8 for x in bins(cur)]
    return sum((ai - ei) * math.log(ai / ei) for ai, ei in zip(a, e))


def test_psi_edge_cases(spark):
    assert _psi(spark, [3, 3, 3], [3, 3]) == 0.0
    base = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    cur = [9, 9.5, 10, 10, 0]
    assert _psi(spark, base, cur) == pytest.approx(_psi_brute(base, cur), rel=1e-12)
    # an empty bin on one side and a value exactly on an edge
    assert _psi(spark, [0, 10], [1, 1, 1]) == pytest.approx(_psi_brute([0, 10], [1, 1, 1]), rel=1e-12)


def test_ks_simple(spark):
    rows = [("x", float(v), "baseline") for v in (1, 2, 3, 4)] + [("x", float(v), "current") for v in (3, 4, 5, 6)]
    df = spark.createDataFrame(rows, "feature string, value double, side string")
    r = dr.ks_statistics(df).first()
    assert r["ks_statistic"] == pytest.approx(0.5)
    one_side = spark.createDataFrame([("x", 1.0, "baseline")], "feature string, value double, side string")
    assert dr.ks_statistics(one_side).first()["ks_statistic"] is None


def test_drift_report(spark, sf001):
    out = pd_.drift_report(spark, sf001).first()
    psi = pd_.psi_drift(spark, sf001).toPandas()
    assert out["max_psi"] == pytest.approx(psi["psi"].max())
    assert out["n_features"] == psi["psi"].notna().sum()
    top = psi.dropna().sort_values(["psi", "feature"], ascending=[False, True])["feature"].head(10).tolist()
    assert list(out["top_features"]) == top


def test_stress_relabel(spark, sf001):
    out = pd_.stress_relabel(spark, sf001).toPandas()
    n = len(out)
    k = math.floor(n * 0.02)
    s = out[out["stressed"]]
    assert len(s) == k and (s["isFraud"] == 1).all()
    assert ((s["TransactionAmt"] >= 800) & (s["TransactionAmt"] < 3000)).sum() == k // 2
    assert ((s["TransactionAmt"] >= 0.01) & (s["TransactionAmt"] < 1)).sum() == k - k // 2
    again = pd_.stress_relabel(spark, sf001).toPandas()
    assert sorted(again[again["stressed"]]["TransactionID"]) == sorted(s["TransactionID"])


def test_stress_perturb_noise(spark):
    rows = [(i, 0 if i % 3 else 1, 10.0, float(i % 17)) for i in range(20000)]
    df = spark.createDataFrame(rows, "TransactionID long, isFraud long, TransactionAmt double, V1 double")
    out = dr.stress_perturb(df, ["V1"], seed=42).join(df.select("TransactionID", F.col("V1").alias("o")), "TransactionID")
    stats = out.select((F.col("V1") - F.col("o")).alias("d")).agg(F.avg("d"), F.stddev("d")).first()
    s = df.agg(F.stddev("V1")).first()[0]
    assert abs(stats[0]) < 0.03 * s and abs(stats[1] - 0.5 * s) < 0.05 * 0.5 * s
    amt = {r["TransactionID"]: r["TransactionAmt"] for r in out.where("TransactionID < 2").select("TransactionID", "TransactionAmt").collect()}
    assert amt[0] == 15.0 and amt[1] == 10.0
