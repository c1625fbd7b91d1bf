"""Preprocessing fits against DuckDB statements, and codes and target
encoding against a brute-force pandas fit on the same train rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from conftest import check_against_sql, data_dir

from cardwatch.plans import preprocess as pp

CASES = [
    (pp.sparse_column_plan, pp.SPARSE_COLUMN_PLAN_SQL, ["column"]),
    (pp.impute_values, pp.IMPUTE_VALUES_SQL, ["column"]),
    (pp.category_vocabulary, pp.CATEGORY_VOCABULARY_SQL, ["column", "value"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql, key, rel=1e-9, abs_=1e-12)


def _train_pandas(d):
    t = pd.read_parquet(f"{d}/card_txn.parquet").drop_duplicates("TransactionID")
    t = t.sort_values(["TransactionDT", "TransactionID"]).reset_index(drop=True)
    cut = math.floor(len(t) * 0.70)
    train_ids = set(t.iloc[:cut]["TransactionID"])
    i = pd.read_parquet(f"{d}/txn_identity.parquet")
    m = t.merge(i, on="TransactionID", how="left")
    return m[m["TransactionID"].isin(train_ids)]


def test_approx_medians_within_rank_error(spark):
    d = data_dir("sf0.01")
    approx = {r["column"]: r["fill_number"] for r in pp.approx_impute_values(spark, d).collect() if r["kind"] == "numeric"}
    train = _train_pandas(d)
    for c, v in approx.items():
        vals = sorted(train[c].dropna().astype(float))
        n = len(vals)
        lo = max(1, math.floor((0.5 - 0.001) * n))
        hi = min(n, math.ceil((0.5 + 0.001) * n))
        assert v in vals[lo - 1 : hi], c


def test_category_codes_brute_force(spark):
    d = data_dir("sf0.01")
    out = pp.category_codes(spark, d).toPandas()
    train = _train_pandas(d)

    def part(v, integer=False):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return "nan"
        return str(int(v)) if integer else (repr(float(v)) if isinstance(v, float) else str(v))

    keys = {
        "card1_card2": [part(a, True) + "_" + part(b) for a, b in zip(train.card1, train.card2)],
        "card_type_bank": [part(a) + "_" + part(b) for a, b in zip(train.card4, train.card6)],
    }
    for col, vals in keys.items():
        expected = {v: i for i, v in enumerate(sorted(set(vals)))}
        got = dict(zip(out[out.column == col].value, out[out.column == col].code))
        assert got == expected, col


def test_target_encoding_brute_force(spark):
    d = data_dir("sf0.01")
    out = pp.target_encoding(spark, d).toPandas()
    train = _train_pandas(d)
    lab = train[train.isFraud.notna()]
    prior = lab.isFraud.mean()
    for col in out.column.unique():
        fill = train[col].dropna().value_counts()
        fill = sorted(fill[fill == fill.max()].index)[0] if len(fill) else "MISSING"
        s = lab[col].fillna(fill).groupby(lab[col].fillna(fill)).agg(["count", "mean"]) if True else None
        s = lab.assign(v=lab[col].fillna(fill)).groupby("v").isFraud.agg(["count", "mean"])
        got = out[(out.column == col) & out.value.notna()].set_index("value")
        assert len(got) == len(s)
        for v, row in s.iterrows():
            w = 1 / (1 + math.exp(-(row["count"] - 20) / 10))
            assert got.loc[v, "encoded"] == pytest.approx(w * row["mean"] + (1 - w) * prior, rel=1e-9)
        assert out[(out.column == col) & out.value.isna()].encoded.iloc[0] == pytest.approx(prior)
