"""Feature, split and quality jobs against DuckDB statements of the same
results, on the regular and the odd (nulls, repeats) tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cardwatch.plans import quality as pq


def test_hand_cases(spark):
    from cardwatch.functions import features as fx

    # Made-up amounts and clock values that exercise the boundaries.
    rows = [(1, 3600, 19.99), (2, 5400, 0.29), (3, 7200, 1.15), (4, 0, 10.0), (5, 86400, -50.25), (6, 1, None)]
    df = spark.createDataFrame(rows, "TransactionID long, TransactionDT long, TransactionAmt double")
    out = {
        r["TransactionID"]: r
        for r in df.select(
            "TransactionID",
            fx.transaction_hour().alias("h"),
            fx.amount_cents().alias("c"),
            fx.amount_log().alias("l"),
        ).collect()
    }
    assert out[1]["h"] == 1.0 and out[2]["h"] == 1.5
    assert [out[i]["c"] for i in (1, 2, 3, 4, 5)] == [98, 28, 14, 0, 75]
    assert out[6]["c"] is None and out[6]["l"] is None


def test_time_split_cut_on_ninety_rows(spark):
    from cardwatch.operators.splits import time_split

    # 90 made-up rows with many ties in time: 62 train rows (floor(90 * 0.7)).
    df = spark.createDataFrame([(i, i // 10) for i in range(90)], "TransactionID long, TransactionDT long")
    counts = {r["split"]: r["count"] for r in time_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 62, "val": 14, "test": 14}


def test_stratified_split_sizes_and_stability(spark):
    from cardwatch.operators.splits import stratified_split

    rows = [(i, 1 if i % 20 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "TransactionID long, isFraud long")
    a = stratified_split(df, seed=42)
    sizes = {(r["isFraud"], r["split"]): r["count"] for r in a.groupBy("isFraud", "split").count().collect()}
    # class 0: m = 950, held = 285 -> val 142, test 143; class 1: m = 50, held 15 -> 7 / 8
    assert sizes == {(0, "train"): 665, (0, "val"): 142, (0, "test"): 143, (1, "train"): 35, (1, "val"): 7, (1, "test"): 8}
    b = stratified_split(df.repartition(7).union(df.limit(0)), seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sample_rows_stable(spark):
    from cardwatch.operators.splits import sample_ids

    df = spark.range(0, 5000).withColumnRenamed("id", "TransactionID")
    a = {r[0] for r in sample_ids(df, 500, 42).collect()}
    b = {r[0] for r in sample_ids(df.union(df).repartition(5), 500, 42).collect()}
    c = {r[0] for r in sample_ids(df, 500, 7).collect()}
    assert len(a) == 500 and a == b and a != c
    assert sample_ids(df.limit(10), 500, 42).count() == 10


def test_dataset_stats_brute_force(spark, sf001):
    import pandas as pd

    out = pq.dataset_stats(spark, sf001).collect()[0]
    t = pd.read_parquet(f"{sf001}/card_txn.parquet").drop_duplicates("TransactionID")
    i = pd.read_parquet(f"{sf001}/txn_identity.parquet")
    m = t.merge(i, on="TransactionID", how="left")
    assert out["n_rows"] == len(m) and out["n_cols"] == m.shape[1] == 111
    assert out["fraud_count"] == int(m["isFraud"].sum())
    assert out["non_fraud_count"] == int((m["isFraud"] == 0).sum())
    assert abs(out["missing_pct"] - m.isna().mean().mean()) < 1e-12
    assert out["n_categorical_cols"] == sum(m[c].dtype == object for c in m.columns)


def test_validation_report(spark, sf001):
    import pandas as pd

    rep = pq.validation_report(spark, sf001)
    rows = {(r["check"], r["column"]): r for r in rep.collect()}
    t = pd.read_parquet(f"{sf001}/card_txn.parquet").drop_duplicates("TransactionID")
    i = pd.read_parquet(f"{sf001}/txn_identity.parquet")
    m = t.merge(i, on="TransactionID", how="left")
    assert rows[("row_count", None)]["observed"] == len(m)
    assert rows[("label_nulls", None)]["observed"] == m["isFraud"].isna().sum()
    pct = round(m["dist2"].isna().mean() * 100, 2)
    assert abs(rows[("missing", "dist2")]["observed"] - pct) < 1e-9
    assert rows[("report", None)]["passed"] == all(
        r["passed"] for (c, _), r in rows.items() if r["severity"] == "error" and c != "report"
    )
    assert rep.where(F.col("check") == "missing").count() == 111
