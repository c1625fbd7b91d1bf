"""Evaluation of ``(group, y, p)`` score tables.

Every operator takes any table of labels and scores, so none needs a model.
Curve metrics are computed on *score levels*: one row per group and distinct
score with its positive and negative counts (a hash aggregate, pre-combined
in every task). Running sums over the levels use the distributed running
total, never a single-task window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.features import confidence_band
from cardwatch.functions.text import fixed_decimals
from cardwatch.operators.ordering import running_totals
from cardwatch.runtime import ship_package

# The threshold grid: 80 values 0.1 + i * ((0.1 + 0.01) - 0.1), i = 0..79,
# in double precision (so t_46 is 0.5599999999999997).
GRID_SIZE = 80
GRID_START = 0.1
GRID_STEP = (0.1 + 0.01) - 0.1
THRESHOLD_GRID = [GRID_START + i * GRID_STEP for i in range(GRID_SIZE)]


def _safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(precision: Column, recall: Column) -> Column:
    return _safe_ratio(F.lit(2.0) * precision * recall, precision + recall)


def confusion(df: DataFrame, threshold: float = 0.5, by: Sequence[str] = ("model_version",), y="y", p="p") -> DataFrame:
    """tp, fp, tn, fn per group at ``p >= threshold``."""
    pred = F.col(p) >= F.lit(float(threshold))
    pos = F.col(y) == 1
    return df.groupBy(*by).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    )


def classification_metrics(df: DataFrame, threshold: float = 0.5, by=("model_version",)) -> DataFrame:
    """Confusion counts with precision, recall, F1 (0 when undefined) and
    ``fpr = fp / (fp + tn + 1e-8)``."""
    c = confusion(df, threshold, by)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    return c.select(
        *by,
        F.lit(float(threshold)).alias("threshold"),
        *[F.col(x).cast("long").alias(x) for x in ("tp", "fp", "tn", "fn")],
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
        (fp.cast("double") / (fp + tn + F.lit(1e-8))).alias("fpr"),
    )


def score_levels(df: DataFrame, by=("model_version",), y="y", p="p") -> DataFrame:
    """One row per group and distinct score, in descending score order, with
    ``pos``, ``neg`` and the inclusive running counts ``tp`` and ``fp`` of
    rows scored at or above the level, plus group totals ``n_pos``/``n_neg``."""
    by = list(by)
    levels = df.groupBy(*by, F.col(p).alias("score")).agg(
        F.count_if(F.col(y) == 1).alias("pos"),
        F.count_if(F.col(y) != 1).alias("neg"),
    )
    ranked = running_totals(levels, ["score"], ["pos", "neg"], group_cols=by, descending=True)
    totals = levels.groupBy(*by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return _finish_levels(ranked, totals, by)


def _finish_levels(ranked: DataFrame, totals: DataFrame, by: list[str]) -> DataFrame:
    joined = ranked.join(totals, by) if by else ranked.join(totals)
    return joined.select(
        *by,
        "score",
        "pos",
        "neg",
        F.col("pos_cum").alias("tp"),
        F.col("neg_cum").alias("fp"),
        "n_pos",
        "n_neg",
    )


def roc_auc(df: DataFrame, by=("model_version",)) -> DataFrame:
    """Exact ROC AUC: positive-negative pairs ranked correctly, ties counting
    one half; NULL without both classes."""
    lv = score_levels(df, by)
    below = F.col("n_neg") - F.col("fp")  # negatives scored strictly lower
    agg = lv.groupBy(*by).agg(
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / 2.0)).alias("_pairs"),
    )
    den = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        *by,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        F.when(den > 0, F.col("_pairs") / den).alias("roc_auc"),
    )


def average_precision(df: DataFrame, by=("model_version",)) -> DataFrame:
    """Step-wise average precision: each score level adds
    ``pos / n_pos * precision at the level``."""
    lv = score_levels(df, by)
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    agg = lv.groupBy(*by).agg(
        F.first("n_pos").alias("n_pos"),
        F.sum(F.col("pos").cast("double") * precision).alias("_s"),
    )
    return agg.select(
        *by,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos").cast("double")).alias("average_precision"),
    )


def roc_curve(df: DataFrame, by=("model_version",)) -> DataFrame:
    """One ``(threshold, fpr, tpr)`` point per distinct score."""
    lv = score_levels(df, by)
    return lv.select(
        *by,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("n_neg").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("n_pos").cast("double")).alias("tpr"),
    )


def pr_curve(df: DataFrame, by=("model_version",)) -> DataFrame:
    """One ``(threshold, precision, recall)`` point per distinct score."""
    lv = score_levels(df, by)
    return lv.select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("n_pos").cast("double")).alias("recall"),
    )


def _grid_cell(p: Column) -> Column:
    """Index of the largest grid value at or below ``p`` (-1 below the grid).

    Compares with the exact grid doubles, so ``p >= t_i`` holds exactly when
    the cell is at least ``i``.
    """
    grid = F.array(*[F.lit(t) for t in THRESHOLD_GRID])
    return F.aggregate(grid, F.lit(0), lambda acc, t: acc + F.when(t <= p, 1).otherwise(0)) - 1


def best_threshold(df: DataFrame, min_recall: float = 0.80, by=("model_version",)) -> DataFrame:
    """Grid threshold with the best F1 among those meeting the recall floor
    (lowest threshold on ties); 0.5 and ``qualified = false`` when none does.

    Rows are counted per grid cell in one pass; the 81 cells per group are
    expanded and summed from the top, so no per-threshold pass is needed.
    """
    by = list(by)
    spark = df.sparkSession
    cells = df.groupBy(*by, _grid_cell(F.col("p")).alias("cell")).agg(
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if(F.col("y") != 1).alias("neg"),
    )
    at_half = confusion(df, 0.5, by)
    groups = at_half.select(*by)
    grid = spark.createDataFrame([(i, t) for i, t in enumerate(THRESHOLD_GRID)], "i int, t double")
    full = groups.select(*by, F.explode(F.sequence(F.lit(-1), F.lit(GRID_SIZE - 1))).alias("cell"))
    filled = full.join(cells, [*by, "cell"], "left").fillna(0, ["pos", "neg"])
    from_top = Window.partitionBy(*by).orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.select(
        *by,
        "cell",
        F.sum("pos").over(from_top).alias("tp"),
        F.sum("neg").over(from_top).alias("fp"),
        F.sum("pos").over(Window.partitionBy(*by)).alias("n_pos"),
    ).where(F.col("cell") >= 0)
    scored = cum.join(F.broadcast(grid), cum["cell"] == grid["i"]).select(
        *by,
        "i",
        "t",
        _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _safe_ratio(F.col("tp"), F.col("n_pos")).alias("recall"),
    )
    scored = scored.withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    pick = Window.partitionBy(*by).orderBy(F.col("f1").desc(), F.col("i").asc())
    best = (
        scored.where(F.col("recall") >= F.lit(float(min_recall)))
        .withColumn("_r", F.row_number().over(pick))
        .where("_r = 1")
        .select(*by, "t", F.col("precision").alias("bp"), F.col("recall").alias("br"), F.col("f1").alias("bf"))
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p05 = _safe_ratio(tp, tp + fp)
    r05 = _safe_ratio(tp, tp + fn)
    fallback = at_half.select(*by, p05.alias("p05"), r05.alias("r05"), _f1(p05, r05).alias("f05"))
    out = fallback.join(best, by, "left")
    qualified = F.col("t").isNotNull()
    return out.select(
        *by,
        F.coalesce(F.col("t"), F.lit(0.5)).alias("threshold"),
        F.when(qualified, F.col("bp")).otherwise(F.col("p05")).alias("precision"),
        F.when(qualified, F.col("br")).otherwise(F.col("r05")).alias("recall"),
        F.when(qualified, F.col("bf")).otherwise(F.col("f05")).alias("f1"),
        qualified.alias("qualified"),
    )


def class_report(df: DataFrame, threshold: float = 0.5, by=("model_version",)) -> DataFrame:
    """Per-class precision / recall / F1 / support with accuracy and macro and
    weighted averages, as rows."""
    c = confusion(df, threshold, by)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = (tp + fn).cast("long"), (tn + fp).cast("long")
    total = s0 + s1
    w0, w1 = s0.cast("double"), s1.cast("double")

    def row(label, prec, rec, f1, support):
        return F.struct(
            F.lit(label).alias("label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def weighted(a, b):
        return _safe_ratio(a * w0 + b * w1, w0 + w1)

    acc = _safe_ratio(tp + tn, total)
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return c.select(*by, F.inline(rows))


def score_distribution(df: DataFrame, bins: int = 50, by=("model_version",)) -> DataFrame:
    """Equal-width score density per group and true class over that class's
    own score range; every bin is reported, empty ones included."""
    by = list(by)
    keys = [*by, "label"]
    base = df.select(*by, F.col("y").cast("long").alias("label"), F.col("p"))
    rng = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("p").alias("lo0"), F.max("p").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    rng = rng.select(
        *keys,
        "n",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("lo0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per (group, class): small, joined back to every score.
    with_rng = base.join(F.broadcast(rng.select(*keys, "lo", "width")), keys)
    edges = F.sequence(F.lit(1), F.lit(bins - 1))
    b = F.aggregate(
        edges,
        F.lit(0),
        lambda acc, i: acc + F.when(F.col("lo") + i.cast("double") * F.col("width") <= F.col("p"), 1).otherwise(0),
    )
    counts = with_rng.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    full = rng.select(*keys, "n", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = full.join(counts, [*keys, "bin"], "left").fillna(0, ["count"])
    return out.select(
        *by,
        "label",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin").cast("double") * F.col("width")).alias("bin_left"),
        (F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("width")).alias("bin_right"),
        F.col("count").cast("long").alias("count"),
        (F.col("count").cast("double") / (F.col("n").cast("double") * F.col("width"))).alias("density"),
    )


def business_impact(
    df: DataFrame, threshold: float = 0.5, avg_fraud_amount: float = 500.0, review_cost: float = 10.0, by=("model_version",)
) -> DataFrame:
    """Money view of decisions: missed-fraud loss, review cost, savings,
    exposure and net value."""
    c = confusion(df, threshold, by)
    tp, fp, fn = (F.col(x).cast("double") for x in ("tp", "fp", "fn"))
    missed = F.lit(float(avg_fraud_amount)) * fn
    alarms = F.lit(float(review_cost)) * fp
    savings = F.lit(float(avg_fraud_amount)) * tp
    return c.select(
        *by,
        *[F.col(x).cast("long").alias(x) for x in ("tp", "fp", "fn")],
        missed.alias("missed_fraud_cost"),
        alarms.alias("false_alarm_cost"),
        (missed + alarms).alias("total_cost"),
        savings.alias("savings"),
        (F.lit(float(avg_fraud_amount)) * (tp + fn)).alias("exposure"),
        (savings - alarms).alias("net_value"),
    )


MIN_AUC = 0.85
MIN_RECALL = 0.75


def version_tag(auc: Column) -> Column:
    """'auc' and the AUC to four decimals without the dot (0.99867 gives
    'auc09987')."""
    return F.concat(F.lit("auc"), F.regexp_replace(fixed_decimals(auc, 4), r"\.", ""))


def release_gate(df: DataFrame, by=("model_version",), min_auc: float = MIN_AUC, min_recall: float = MIN_RECALL) -> DataFrame:
    """DEPLOY when ROC AUC and recall at 0.5 meet the floors, with reasons and
    a version tag ('SKIPPED' when held)."""
    ship_package(df.sparkSession)
    auc = roc_auc(df, by)
    cm = classification_metrics(df, 0.5, by).select(*by, "recall")
    j = auc.join(cm, list(by))
    a, r = F.col("roc_auc"), F.col("recall")
    ok = F.coalesce(a >= min_auc, F.lit(False)) & (r >= min_recall)
    reasons = F.array_compact(
        F.array(
            F.when(a.isNull() | (a < min_auc), F.lit(f"auc below {min_auc}")),
            F.when(r < min_recall, F.lit(f"recall below {min_recall}")),
        )
    )
    return j.select(
        *by,
        a.alias("roc_auc"),
        r.alias("recall"),
        F.when(ok, "DEPLOY").otherwise("NO_DEPLOY").alias("decision"),
        reasons.alias("reasons"),
        F.when(ok, version_tag(a)).otherwise(F.lit("SKIPPED")).alias("version_tag"),
    )


def confidence_bands(df: DataFrame, threshold: float = 0.5, key="pred_id", prob="prob") -> DataFrame:
    """Decision and confidence band from the distance to the threshold."""
    return df.where(F.col(prob).isNotNull()).select(
        key,
        prob,
        (F.col(prob) >= F.lit(float(threshold))).alias("is_fraud"),
        confidence_band(prob, threshold).alias("confidence"),
    )


def _pool(runs: Iterable[tuple], pooled: list | None = None) -> list[list]:
    """Join neighbouring ``(score_from, score_to, n, n_pos)`` runs, in order of score, until
    the share of positives rises from each to the next."""
    pooled = [] if pooled is None else pooled
    for low, high, n, pos in runs:
        n, pos = int(n), int(pos)
        while pooled and pooled[-1][3] * n >= pos * pooled[-1][2]:
            low, _, before, before_pos = pooled.pop()
            n, pos = n + before, pos + before_pos
        pooled.append([low, high, n, pos])
    return pooled


def calibration(df: DataFrame, missed_fraud: int = 500, review: int = 10, by: str = "model_version", y="y", p="p") -> DataFrame:
    """Runs of neighbouring scores with one share of positives, rising from run to run: the
    monotone fit with the least squared error. ``worth_review`` says whether the frauds
    in a run cost more than reviewing all of it.

    Scores are counted per distinct value and first joined within ranges of scores, as what is
    joined there stays joined. A group then has few runs left: ``n`` rows can't have more than
    about ``n ** (2 / 3)`` different shares.
    """
    ship_package(df.sparkSession)
    runs = ["score_from", "score_to", "n", "n_pos"]
    schema = f"{by} {dict(df.dtypes)[by]}, score_from double, score_to double, n long, n_pos long"
    # Adding zero turns a negative zero into a plain one.
    levels = df.groupBy(by, (F.col(p) + F.lit(0.0)).alias("score_from")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(y) == 1).alias("n_pos"))
    levels = levels.select(by, "score_from", F.col("score_from").alias("score_to"), "n", "n_pos")

    def pool_range(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: dict = {}
        for frame in frames:
            for name, own in frame.groupby(by, dropna=False, sort=False):
                groups[name] = _pool(own[runs].itertuples(index=False), groups.get(name))
        for name, own in groups.items():
            yield pd.DataFrame(own, columns=runs).assign(**{by: name})[[by, *runs]]

    def pool_group(frame: pd.DataFrame) -> pd.DataFrame:
        own = _pool(frame.sort_values("score_from")[runs].itertuples(index=False))
        return pd.DataFrame(own, columns=runs).assign(**{by: frame[by].iloc[0]})[[by, *runs]]

    ranges = levels.repartitionByRange(by, "score_from").sortWithinPartitions(by, "score_from").mapInPandas(pool_range, schema)
    pooled = ranges.groupBy(by).applyInPandas(pool_group, schema)
    return pooled.select("*", (F.col("n_pos") / F.col("n")).alias("calibrated"), (missed_fraud * F.col("n_pos") > review * F.col("n")).alias("worth_review"))
