"""Segments, rings and calibrated scores against plain versions of the same results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from conftest import assert_frames_match, check_against_sql, data_dir
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from cardwatch.operators.evaluation import calibration
from cardwatch.plans import evaluation as pe
from cardwatch.plans import patterns as pp
from cardwatch.plans import training as pt

SEGMENT = ["attr_1", "value_1", "attr_2", "value_2"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_match_sql(spark, folder):
    check_against_sql(pp.fraud_pattern_shift(spark, data_dir(folder)), data_dir(folder), pp.FRAUD_PATTERN_SHIFT_SQL, SEGMENT)


def plain_rings(folder: str) -> pd.DataFrame:
    txn = pd.read_parquet(f"{folder}/card_txn.parquet").drop_duplicates("TransactionID")
    ident = pd.read_parquet(f"{folder}/txn_identity.parquet").dropna(subset=["DeviceInfo", "id_31", "id_33"])
    devices = ident.groupby("TransactionID").apply(lambda g: set(zip(g["DeviceInfo"], g["id_31"], g["id_33"], strict=True)), include_groups=False).to_dict()
    traits = {t: {("card", c)} | devices.get(t, set()) for t, c in zip(txn["TransactionID"], txn["card1"], strict=True)}
    rings: list[tuple[set, set]] = []
    frauds = set(txn[txn["isFraud"] == 1]["TransactionID"])
    for fraud in frauds:
        own, members = set(traits[fraud]), {fraud}
        for ring in [r for r in rings if r[0] & own]:
            rings.remove(ring)
            own, members = own | ring[0], members | ring[1]
        rings.append((own, members))
    rows, by_id = [], txn.set_index("TransactionID")
    for own, members in rings:
        of = by_id.loc[sorted(members)]
        cards, exposed = sum(t[0] == "card" for t in own), sum(bool(traits[t] & own) for t in traits if t not in frauds)
        rows.append((min(members), len(members), cards, len(own) - cards, of["TransactionAmt"].sum(min_count=1), of["TransactionDT"].min(), of["TransactionDT"].max(), exposed))
    return pd.DataFrame(rows, columns=["ring_id", "n_frauds", "n_cards", "n_devices", "fraud_amount", "first_dt", "last_dt", "n_exposed"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rings_match_plain_search(spark, folder):
    got = pp.fraud_rings(spark, data_dir(folder)).toPandas()
    assert_frames_match(got, plain_rings(data_dir(folder)), ["ring_id"])


def test_calibrated_shares_are_the_monotone_fit(spark):
    pick = np.random.default_rng(4)
    p = pick.integers(0, 60, 800) / 60
    rows = pd.DataFrame({"model_version": pick.choice(["a", "b"], 800), "p": p, "y": (pick.random(800) < p**2).astype(int)})
    got = calibration(spark.createDataFrame(rows)).toPandas()
    for name, own in rows.groupby("model_version"):
        levels = own.groupby("p")["y"].agg(["sum", "count"])
        pos, n = levels["sum"].to_numpy(), levels["count"].to_numpy()
        runs = got[got["model_version"] == name].sort_values("score_from")
        assert runs["n"].sum() == len(own) and runs["calibrated"].is_monotonic_increasing and runs["calibrated"].is_unique
        for i, score in enumerate(levels.index):
            # The fit at a score: the largest, over all starts, of the smallest mean from there.
            fit = max(min(pos[a : b + 1].sum() / n[a : b + 1].sum() for b in range(i, len(n))) for a in range(i + 1))
            run = runs[(runs["score_from"] <= score) & (score <= runs["score_to"])]
            assert run["calibrated"].tolist() == [pytest.approx(fit)]


def test_calibration_of_logged_scores(spark):
    example = spark.createDataFrame([("m", 0.1, 0), ("m", 0.2, 1), ("m", 0.3, 0), ("m", 0.4, 1)], "model_version string, p double, y long")
    rows = calibration(example).orderBy("score_from").collect()
    assert [tuple(r[1:]) for r in rows] == [(0.1, 0.1, 1, 0, 0.0, False), (0.2, 0.3, 2, 1, 0.5, True), (0.4, 0.4, 1, 1, 1.0, True)]
    assert calibration(example.where("p > 1")).count() == 0
    assert pe.score_calibration(spark, data_dir("odd")).count() > 0


def test_explanation_report_reads_one_pass(spark):
    d = data_dir("sf0.001")
    trees = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=4, maxDepth=3, seed=1)
    rows = pt.explanation_report(spark, d, trees).toPandas()
    expected = pt.tree_attributions(spark, d, trees).groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean")).toPandas()
    expected = expected.set_index("feature")["mean"]
    importance = rows[rows["section"] == "importance"].sort_values("rank")
    assert len(importance) == 20 and importance["attribution"].iloc[0] == pytest.approx(expected.max())
    assert all(expected[f] == pytest.approx(a) for f, a in zip(importance["feature"], importance["attribution"], strict=True))
    local = rows[rows["section"] == "local"]
    assert 0 < local["TransactionID"].nunique() <= 5 and (local.groupby("TransactionID").size() == 10).all()
    dependence = rows[rows["section"] == "dependence"]
    assert set(dependence["feature"]) == {importance["feature"].iloc[0]} and dependence["TransactionID"].is_unique
    assert (rows[rows["section"] == "summary"].groupby("feature").size() == 7).all()
