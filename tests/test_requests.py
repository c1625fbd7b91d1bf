"""Request parsing and validation on made-up request bodies and on the
request table (checked against a plain-Python parse of the same bodies)."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from conftest import data_dir

from cardwatch.plans import requests as pr


def _req(spark, rows):
    t0 = dt.datetime(2026, 11, 1)
    data = [(f"r{i}", t0, ep, body) for i, (ep, body) in enumerate(rows)]
    return spark.createDataFrame(data, "request_id string, received_at timestamp, endpoint string, body string")


def test_request_table_counts(spark):
    d = data_dir("sf0.01")
    out = pr.request_parse(spark, d).toPandas()
    raw = pd.read_parquet(f"{d}/score_requests.parquet").drop_duplicates("request_id")
    raw = raw[raw.endpoint.isin(["/predict", "/predict/batch"])]
    expected = 0
    for ep, body in zip(raw.endpoint, raw.body):
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if ep == "/predict":
            expected += 1
        elif isinstance(doc, dict) and isinstance(doc.get("transactions"), list) and all(isinstance(x, dict) for x in doc["transactions"]):
            expected += len(doc["transactions"])
        else:
            expected += 1
    assert len(out) == expected
    assert out.groupby(["request_id", "item_pos"], dropna=False).size().max() == 1
