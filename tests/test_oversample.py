"""Synthetic rows lie between a positive and one of its nearest positives."""

from __future__ import annotations

import numpy as np
from conftest import data_dir
from cardwatch.operators.splits import time_split
from cardwatch.plans.training import SMOTE_FEATURES, smote_oversample
from cardwatch.sources.tables import transactions

ROW = "TransactionID long, isFraud long, a double, b double"


def _between(new: np.ndarray, ones: np.ndarray, k: int) -> bool:
    """Whether the new row is on a line from a positive to one of its ``k`` nearest."""
    for i, x in enumerate(ones):
        apart = ((ones - x) ** 2).sum(axis=1)
        apart[i] = np.inf
        reach = np.sort(apart)[min(k, len(ones) - 1) - 1]
        for y in ones[(apart <= reach) & (apart < np.inf)]:
            way = y - x
            u = 0.0 if not way.any() else float((new - x) @ way / (way @ way))
            if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * way, new, rtol=1e-9, atol=1e-9):
                return True
    return False


def test_train_split_reaches_a_tenth(spark):
    d = data_dir("sf0.001")
    train = time_split(transactions(spark, d, ["TransactionDT", "isFraud", *SMOTE_FEATURES])).where("split = 'train' and isFraud is not null").toPandas()
    new = smote_oversample(spark, d).toPandas()
    zeros, ones = (train["isFraud"] == 0).sum(), (train["isFraud"] == 1).sum()
    assert len(new) == max(int(0.1 * zeros - ones), 0) > 0
    filled = train[SMOTE_FEATURES].fillna(train[SMOTE_FEATURES].median())[train["isFraud"] == 1].to_numpy(float)
    assert all(_between(p, filled, 5) for p in new[SMOTE_FEATURES].to_numpy())
