"""Model inputs and saved models: inputs are complete, requests get the inputs
that training would give them, and a reloaded model scores well."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardwatch.operators import training as tr
from cardwatch.plans import training as pt
from cardwatch.sources.tables import transactions


def test_saved_model_and_preprocessing(spark, scratch_dir):
    path = f"{scratch_dir}/classifier"
    table = pt.train_model(spark, data_dir("sf0.001"), tr.gbt_preset(max_iter=10), path)
    inputs = [c for c in table.columns if c not in ("TransactionID", "split", "isFraud")]
    bad = table.select(*[F.count_if(F.col(c).isNull() | F.isnan(c) | (F.abs(c) == math.inf)).alias(c) for c in inputs]).first()
    assert not any(bad)
    fraud = tr.score(PipelineModel.load(f"{path}/model"), table.where("split = 'train'"))
    means = {r["isFraud"]: r["m"] for r in fraud.groupBy("isFraud").agg(F.avg("score").alias("m")).collect()}
    assert means[1] > means[0] + 0.2

    # Known transactions, sent as made-up requests, get the inputs they had in training.
    fitted = tr.FittedFeatures.load(spark, f"{path}/preprocessing")
    known = table.where("split = 'test'").select("TransactionID").distinct().limit(20)
    txn = transactions(spark, data_dir("sf0.001")).join(known, "TransactionID")
    sent = ["TransactionAmt", "ProductCD", "card1", "card4", "P_emaildomain", "TransactionDT"]
    others = [c for c in txn.columns if c not in (*sent, "TransactionID", "isFraud")]
    extras = F.map_from_arrays(F.array(*[F.lit(c) for c in others]), F.array(*[F.get(F.split(F.to_json(F.struct(F.col(c).alias("v"))), ":", 2), F.lit(1)) for c in others]))
    extras = F.transform_values(extras, lambda _, v: F.regexp_replace(v, r"\\}$", ""))
    items = txn.select(F.col("TransactionID").cast("string").alias("request_id"), F.lit(0).alias("item_pos"), *sent, extras.alias("extras"))
    got, _ = tr.transform(tr.raw_features(tr.request_rows(items, fitted)), fitted, keys=("request_id", "item_pos"))
    shared = [c for c in inputs if not c.startswith(("id_", "Device"))]
    want = {str(r["TransactionID"]): [r[c] for c in shared] for r in table.join(known, "TransactionID").collect()}
    rows = got.collect()
    assert len(rows) == len(want) == 20
    for r in rows:
        assert all(math.isclose(r[c], x, rel_tol=1e-9, abs_tol=1e-9) for c, x in zip(shared, want[r["request_id"]], strict=True))


def test_requests_need_the_fit_but_not_the_inputs_of_all_transactions(spark, tmp_path, monkeypatch):
    # A folder of its own, for which nothing has been saved.
    d = str(tmp_path / "data")
    (tmp_path / "data").symlink_to(data_dir("sf0.001"))
    with monkeypatch.context() as m:
        m.setattr(pt, "_write_inputs", lambda *_: pytest.fail("prepared all transactions"))
        served = pt.serving_features(spark, d)
        assert served.count() > 0
    monkeypatch.setattr(tr, "fit", lambda *_: pytest.fail("fitted again"))
    inputs = pt.read_inputs(spark, pt.inputs_folder(spark, d))[1]
    assert inputs == [c for c in served.columns if c not in ("request_id", "item_pos")]
