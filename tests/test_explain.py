"""Attribution reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from conftest import check_against_sql, data_dir

from cardwatch.plans import explain as px

CASES = [
    (px.global_importance, px.GLOBAL_IMPORTANCE_SQL, ["feature"]),
    (px.local_explanation, px.LOCAL_EXPLANATION_SQL, ["TransactionID", "rank"]),
    (px.attribution_summary, px.ATTRIBUTION_SUMMARY_SQL, ["feature"]),
    (px.attribution_dependence, px.ATTRIBUTION_DEPENDENCE_SQL, ["TransactionID"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql, key, rel=1e-9, abs_=1e-12)
