"""Train / validation / test splits and drift eras.

Time-ordered cuts are found once as ``(TransactionDT, TransactionID)`` pairs
with the distributed rank; every row is then assigned by comparing its own
pair with the cut pairs, so the wide transaction table is never joined to a
rank table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.ordering import kth_rows, running_totals
from cardwatch.sources.tables import LABEL, TIME, TXN_KEY

TRAIN_FRACTION = 0.70
VAL_END_FRACTION = 0.85
BASELINE_FRACTION = 0.60


def cut_positions(n: int, fractions: Sequence[float]) -> list[int]:
    """``floor(n * f)`` in double precision for each fraction."""
    return [int(math.floor(float(n) * float(f))) for f in fractions]


def time_cuts(df: DataFrame, fractions: Sequence[float], time_col: str = TIME, key_col: str = TXN_KEY):
    """Return the ``(time, key)`` pair at each cut position of the time order.

    ``None`` stands for an empty prefix (cut position 0).
    """
    keys = df.select(time_col, key_col)
    n = keys.count()
    positions = cut_positions(n, fractions)
    found = kth_rows(keys, [time_col, key_col], positions)
    return [found.get(p) if p >= 1 else None for p in positions]


def not_after(cut, time_col: str = TIME, key_col: str = TXN_KEY) -> F.Column:
    """True when the row's ``(time, key)`` pair is at or before ``cut``."""
    if cut is None:
        return F.lit(False)
    t, k = cut
    return (F.col(time_col) < F.lit(t)) | ((F.col(time_col) == F.lit(t)) & (F.col(key_col) <= F.lit(k)))


def assign_time_split(df: DataFrame, cuts, out_col: str = "split") -> DataFrame:
    """Label rows 'train', 'val' or 'test' from two cut pairs."""
    c1, c2 = cuts
    label = F.when(not_after(c1), "train").when(not_after(c2), "val").otherwise("test")
    return df.withColumn(out_col, label)


def time_split(df: DataFrame, out_col: str = "split") -> DataFrame:
    """Cut distinct transactions at 70% and 85% of their time order."""
    return assign_time_split(df, time_cuts(df, [TRAIN_FRACTION, VAL_END_FRACTION]), out_col)


def era_split(df: DataFrame, fraction: float = BASELINE_FRACTION, out_col: str = "era") -> DataFrame:
    """First ``fraction`` of transactions in time order form the baseline era."""
    (cut,) = time_cuts(df, [fraction])
    return df.withColumn(out_col, F.when(not_after(cut), "baseline").otherwise("current"))


def seeded_uniform(seed: int, key_col: str = TXN_KEY, salt: str = "") -> F.Column:
    """A uniform draw in [0, 1) from a hash of ``(seed, salt, key)``.

    Depends only on the seed and the key, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(key_col))
    # Keep 53 bits so the quotient is an exact double in [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def stratified_split(df: DataFrame, seed: int = 42, label_col: str = LABEL, key_col: str = TXN_KEY) -> DataFrame:
    """Seeded 70/15/15 split within each class.

    Per class of m rows, ``ceil(0.3 * m)`` rows leave train; half of them
    (rounded down) go to validation and the rest to test. Rows are ordered
    by a hash of the seed and id, ranked within the class with the
    distributed rank (the majority class is split across ranges), and cut.
    """
    base = df.where(F.col(label_col).isNotNull()).select(key_col, label_col)
    keyed = base.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(key_col)))
    ranked = running_totals(keyed, ["_h", key_col], group_cols=[label_col])
    sizes = base.groupBy(label_col).agg(F.count(F.lit(1)).alias("_m"))
    held = F.ceil(F.col("_m").cast("double") * F.lit(0.3))
    sized = sizes.select(
        label_col,
        (F.col("_m") - held).alias("_n_train"),
        (F.col("_m") - held + F.floor(held / 2)).alias("_n_train_val"),
    )
    out = ranked.join(F.broadcast(sized), label_col)  # one row per class
    split = F.when(F.col("rn") <= F.col("_n_train"), "train").when(F.col("rn") <= F.col("_n_train_val"), "val").otherwise("test")
    return out.select(key_col, label_col, split.alias("split"))


def sample_ids(df: DataFrame, n: int = 2000, seed: int = 42, key_col: str = TXN_KEY) -> DataFrame:
    """Seeded sample of ``min(n, distinct ids)`` ids.

    The ``n`` ids with the smallest ``xxhash64(seed, id)`` win (ties by id),
    so the choice ignores partitioning, order and repeated rows. The top-n
    keeps only ``n`` rows per task.
    """
    ids = df.select(key_col).distinct()
    h = F.xxhash64(F.lit(int(seed)), F.col(key_col))
    return ids.orderBy(h, F.col(key_col)).limit(int(n))
