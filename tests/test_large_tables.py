"""Jobs over wide transaction tables shuffle keys and counts, not whole rows."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cardwatch.operators import training as tr
from cardwatch.operators.patterns import segment_shift
from cardwatch.operators.training import fitting_tasks, raw_features
from cardwatch.plans import drift
from cardwatch.plans import preprocess as pp
from cardwatch.sources import payloads
from cardwatch.sources.tables import merged_transactions, transactions


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def wide(spark, tmp_path):
    """Ten columns; keys 3 and null come twice, key 5 three times, in two files."""
    rows = [(k, *[float(k or 0) + c for c in range(9)]) for k in (1, 2, 3, 3, 4, 5, 5, 5, None, None)]
    names = ["TransactionID", *[f"V{c}" for c in range(1, 10)]]
    spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'TransactionID' else 'double'}" for n in names)).repartition(2).write.parquet(
        f"{tmp_path}/card_txn.parquet"
    )
    return str(tmp_path)


def test_copies_of_wide_rows_are_left_out_without_a_shuffle(spark, wide):
    got = transactions(spark, wide)
    assert "Aggregate" not in plan_of(got)
    want = spark.read.parquet(f"{wide}/card_txn.parquet").distinct()
    assert got.count() == want.count() == 6
    assert got.exceptAll(want).count() == 0


def test_raw_features_read_each_value_a_few_times(spark):
    # A mean inside a function over the row's values is computed anew for each of them.
    assert "lambda" not in plan_of(raw_features(merged_transactions(spark, data_dir("sf0.001"))))


@pytest.mark.parametrize("job", [drift.psi_drift, drift.ks_drift, drift.drift_report])
def test_eras_are_compared_without_shuffling_transactions(spark, job, monkeypatch):
    plans = []
    split = drift.era_split_op
    monkeypatch.setattr(drift, "era_split_op", lambda df: plans.append(plan_of(df)) or split(df))
    job(spark, data_dir("sf0.001"))
    assert len(plans) == 1
    assert "Aggregate" not in plans[0]


def test_approximate_fills_leave_nothing_cached(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert pp.approx_impute_values(spark, data_dir("sf0.001")).count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_segments_are_summed_from_joint_counts(spark):
    names = list("abcdefg")
    rows = pd.DataFrame([{n: None if (i + j) % 5 == 0 else str((i * (j + 1)) % 3) for j, n in enumerate(names)} for i in range(60)])
    rows["era"] = ["baseline" if i % 3 else "current" for i in range(60)]
    rows["isFraud"] = [i % 4 == 0 for i in range(60)]
    schema = ", ".join(f"{n} string" for n in [*names, "era"]) + ", isFraud boolean"
    df = spark.createDataFrame([tuple(r) for r in rows.itertuples(index=False)], schema).withColumn("isFraud", F.col("isFraud").cast("int"))
    shift = segment_shift(df, names)
    assert "Expand" in plan_of(shift)
    got = {(r["attr_1"], r["value_1"], r["attr_2"], r["value_2"]): (r["n_baseline"], r["fraud_baseline"], r["n_current"], r["fraud_current"]) for r in shift.collect()}
    want = {}
    for r in rows.to_dict("records"):
        for parts in [(n, None) for n in names] + list(combinations(names, 2)):
            key = (parts[0], r[parts[0]], parts[1], r[parts[1]] if parts[1] else None)
            own = want.setdefault(key, [0, 0, 0, 0])
            at = 0 if r["era"] == "baseline" else 2
            own[at] += 1
            own[at + 1] += r["isFraud"]
    assert got == {k: tuple(v) for k, v in want.items()}


def test_deliveries_are_parsed_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(payloads, "PAYLOADS_AT_ONCE", 2)
    texts = ['{"alerts": [{"status": "firing", "labels": {"a": "%d"}}]}' % i for i in range(5)]  # made up for the test
    got = payloads._parse_payloads(pa.array([*texts, None])).to_pylist()
    assert [g["parse_ok"] for g in got] == [True] * 5 + [False]
    assert [g["alerts"][0]["labels"] for g in got[:5]] == [[("a", str(i))] for i in range(5)]


def test_trees_are_fitted_in_no_more_tasks_than_help():
    assert fitting_tasks(5_000, 12) == 1
    assert fitting_tasks(770_000, 12) == 12
    assert fitting_tasks(50_000_000, 12) == 200


def rows_by_task(df) -> list[int]:
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_transactions_of_one_file_are_prepared_by_all_cores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tr, "ROWS_PER_TASK", 100)
    ids = spark.range(400, numPartitions=1).withColumnRenamed("id", "TransactionID")
    ids.select("*", (F.col("TransactionID") * 7 % 90).alias("TransactionDT"), *[F.lit(1.5).alias(f"V{c}") for c in range(9)]).write.parquet(f"{tmp_path}/card_txn.parquet")
    ids.where("TransactionID % 3 = 0").withColumn("DeviceType", F.lit("mobile")).write.parquet(f"{tmp_path}/txn_identity.parquet")
    got, want = pp.split_merged(spark, str(tmp_path), spread=True), pp.split_merged(spark, str(tmp_path))
    assert len(rows_by_task(got)) == 4 and max(rows_by_task(got)) < 200
    assert got.columns == want.columns and got.count() == 400 and got.exceptAll(want).count() == 0
    even = spark.range(400, numPartitions=4)
    assert tr.dealt(even) is even


def test_trees_are_fitted_by_all_cores_on_one_file(spark, monkeypatch):
    monkeypatch.setattr(tr, "ROWS_PER_TASK", 100)
    seen = []

    class Fit:
        def fit(self, rows):
            seen.extend(rows_by_task(rows))

    rows = spark.range(400, numPartitions=1).select(F.col("id").cast("double").alias("a"), (F.col("id") % 2).alias("isFraud"), F.lit(1.0).alias("weight"))
    tr.fit_classifier(rows, ["a"], Fit())
    assert sorted(seen) == [100] * 4


def test_forest_goes_on_from_the_nodes_that_rows_have_reached(spark):
    assert tr.forest_preset().getCacheNodeIds()
