"""Distribution drift between a baseline and current data.

Features are handled in long form ``(feature, value)`` so that any number of
columns costs one shuffle rather than one job per column.

* KS: counts per ``(feature, value)`` for both sides, distributed running
  sums in value order, then the largest gap between the two empirical CDFs.
* PSI: ten equal-width bins over the combined range of both sides. Current
  rows are binned directly. Baseline counts per bin come from running counts
  over the baseline's sorted distinct values evaluated at the bin edges, so a
  large baseline is sorted once however many current groups (days, hours)
  need their own edges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.features import psi_band
from cardwatch.operators.ordering import running_totals
from cardwatch.runtime import join_small, stored

PSI_BINS = 10
PSI_EPS = 1e-8
KS_DRIFT_CUT = 0.1
PSI_DRIFT_CUT = 0.2


def numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns of ``df`` in table order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def long_form(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., feature, value)`` rows for the non-null feature values.

    NaN is read as missing and dropped with NULL.
    """
    cols = [F.col(c).cast("double").alias(c) for c in features]
    wide = df.select(*keep, *cols)
    long = wide.unpivot(list(keep), list(features), "feature", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan(F.col("value")))


def ks_statistics(values: DataFrame, side_col: str = "side", baseline: str = "baseline") -> DataFrame:
    """Two-sample KS statistic per feature from ``(feature, value, side)``.

    Returns ``feature, n_baseline, n_current, ks_statistic`` (NULL when a
    side is empty).
    """
    is_b = F.col(side_col) == baseline
    counts = values.groupBy("feature", "value").agg(
        F.count_if(is_b).alias("nb"),
        F.count_if(~is_b).alias("nc"),
    )
    # Stored, as the ranges, the running sums and the totals all start from them.
    counts = stored(counts, "value-counts")
    cum = running_totals(counts, ["value"], ["nb", "nc"], group_cols=["feature"])
    totals = counts.groupBy("feature").agg(F.sum("nb").alias("n_baseline"), F.sum("nc").alias("n_current"))
    j = cum.join(F.broadcast(totals), "feature")  # one row per feature
    gap = F.abs(
        F.try_divide(F.col("nb_cum").cast("double"), F.col("n_baseline").cast("double"))
        - F.try_divide(F.col("nc_cum").cast("double"), F.col("n_current").cast("double"))
    )
    agg = j.groupBy("feature").agg(
        F.first("n_baseline").alias("n_baseline"),
        F.first("n_current").alias("n_current"),
        F.max(gap).alias("_d"),
    )
    both = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    return agg.select(
        "feature",
        F.col("n_baseline").cast("long").alias("n_baseline"),
        F.col("n_current").cast("long").alias("n_current"),
        F.when(both, F.col("_d")).alias("ks_statistic"),
    )


def kolmogorov_p_value(ks: Column, n_b: Column, n_c: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample p-value: the Kolmogorov survival function at
    ``sqrt(n_b * n_c / (n_b + n_c)) * D`` (an alternating series)."""
    en = F.sqrt(n_b.cast("double") * n_c.cast("double") / (n_b + n_c).cast("double"))
    lam = en * ks
    series = sum(
        (F.lit(2.0 * (-1) ** (k - 1)) * F.exp(F.lit(-2.0 * k * k) * lam * lam) for k in range(1, terms + 1)),
        F.lit(0.0),
    )
    p = F.when(lam < F.lit(1e-3), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), series)))
    return F.when(ks.isNotNull(), p)


def ks_report(values: DataFrame, side_col: str = "side", baseline: str = "baseline", cut: float = KS_DRIFT_CUT) -> DataFrame:
    """KS statistic, p-value, drift flag and rank per feature."""
    ks = ks_statistics(values, side_col, baseline)
    rank = Window.orderBy(F.col("ks_statistic").desc_nulls_last(), F.col("feature"))
    # The per-feature table has one row per feature, so a global rank is cheap.
    return ks.select(
        "feature",
        "n_baseline",
        "n_current",
        "ks_statistic",
        kolmogorov_p_value(F.col("ks_statistic"), F.col("n_baseline"), F.col("n_current")).alias("p_value"),
        (F.col("ks_statistic") > cut).alias("drifted"),
        F.row_number().over(rank).cast("int").alias("rank"),
    )


def _bin_of(value: Column, lo: Column, step: Column, bins: int = PSI_BINS) -> Column:
    """Number of inner edges ``lo + i * step`` (i = 1..bins-1) at or below the value."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(bins - 1)),
        F.lit(0),
        lambda acc, i: acc + F.when(lo + i.cast("double") * step <= value, 1).otherwise(0),
    )


def psi_by_group(
    baseline: DataFrame,
    current: DataFrame,
    groups: DataFrame,
    group_cols: Sequence[str],
    bins: int = PSI_BINS,
) -> DataFrame:
    """PSI of ``current`` against ``baseline`` for every row of ``groups``.

    ``baseline``: ``(feature, value)``; ``current``: ``(group..., feature,
    value)``; ``groups``: ``(group..., feature)`` naming every result row.
    Returns ``group..., feature, n_baseline, n_current, psi``; PSI is 0 when
    the combined range is a single value and NULL when a side is empty.
    """
    g = list(group_cols)
    keys = [*g, "feature"]
    b_stats = baseline.groupBy("feature").agg(
        F.min("value").alias("bmin"), F.max("value").alias("bmax"), F.count(F.lit(1)).alias("n_baseline")
    )
    c_stats = current.groupBy(*keys).agg(
        F.min("value").alias("cmin"), F.max("value").alias("cmax"), F.count(F.lit(1)).alias("n_current")
    )
    edges = (
        groups.join(c_stats, keys, "left")
        .join(b_stats, "feature", "left")
        .select(
            *keys,
            F.coalesce("n_baseline", F.lit(0)).alias("n_baseline"),
            F.coalesce("n_current", F.lit(0)).alias("n_current"),
            F.least("bmin", "cmin").alias("lo"),
            F.greatest("bmax", "cmax").alias("hi"),
        )
        .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    )
    edges_small = edges.where((F.col("n_baseline") > 0) & (F.col("n_current") > 0))

    # Current side: bin every value with its group's edges.
    cur = join_small(current, edges_small.select(*keys, "lo", "step"), keys)
    cur_counts = cur.groupBy(*keys, _bin_of(F.col("value"), F.col("lo"), F.col("step"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("cnt")
    )

    # Baseline side: running counts of the sorted distinct baseline values at
    # each inner edge; the edge rows sort before equal data values, so the
    # running count there is the number of baseline values strictly below.
    gkey = F.to_json(F.struct(*[F.col(c) for c in g])) if g else F.lit("")
    queries = edges_small.select(
        "feature",
        gkey.alias("_g"),
        F.explode(F.sequence(F.lit(1), F.lit(bins - 1))).alias("i"),
        "lo",
        "step",
    ).select(
        "feature",
        (F.col("lo") + F.col("i").cast("double") * F.col("step")).alias("value"),
        F.lit(0).alias("kind"),
        "_g",
        "i",
        F.lit(0).cast("long").alias("w"),
    )
    data = baseline.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("w")).select(
        "feature", "value", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("_g"), F.lit(None).cast("int").alias("i"), "w"
    )
    cum = running_totals(queries.unionByName(data), ["value", "kind", "_g", "i"], ["w"], group_cols=["feature"])
    below = cum.where(F.col("kind") == 0).select("feature", "_g", "i", F.col("w_cum").alias("below"))
    below_map = below.groupBy("feature", "_g").agg(F.map_from_entries(F.collect_list(F.struct("i", "below"))).alias("bm"))

    # All bins of every group, with both sides' counts.
    full = edges_small.select(*keys, "n_baseline", "n_current", gkey.alias("_g"), F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = full.join(below_map, ["feature", "_g"], "left").join(cur_counts, [*keys, "bin"], "left")
    lower = F.when(F.col("bin") == 0, F.lit(0)).otherwise(F.element_at("bm", F.col("bin")))
    upper = F.when(F.col("bin") == bins - 1, F.col("n_baseline")).otherwise(F.element_at("bm", F.col("bin") + 1))
    e = (upper - lower).cast("double") / F.col("n_baseline").cast("double") + F.lit(PSI_EPS)
    a = F.coalesce(F.col("cnt"), F.lit(0)).cast("double") / F.col("n_current").cast("double") + F.lit(PSI_EPS)
    term = (a - e) * F.log(a / e)
    psi = full.groupBy(*keys).agg(F.sum(term).alias("_psi"))
    out = edges.join(psi, keys, "left")
    both = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    value = F.when(~both, F.lit(None).cast("double")).when(F.col("lo") == F.col("hi"), F.lit(0.0)).otherwise(F.col("_psi"))
    return out.select(*keys, F.col("n_baseline").cast("long"), F.col("n_current").cast("long"), value.alias("psi"))


def psi_report(psi: DataFrame, cut: float = PSI_DRIFT_CUT) -> DataFrame:
    """Add the drift flag and stability band to a PSI table."""
    return psi.withColumn("drifted", F.col("psi") > cut).withColumn("band", psi_band("psi"))


def drift_summary(psi: DataFrame, ks: DataFrame, top_n: int = 10, psi_cut: float = PSI_DRIFT_CUT, ks_cut: float = KS_DRIFT_CUT) -> DataFrame:
    """One-row drift check: max PSI, drifted counts, alert flag and the
    ``top_n`` features by PSI (ties by name)."""
    p = psi.agg(
        F.count("psi").cast("int").alias("n_features"),
        F.max("psi").alias("max_psi"),
        F.count_if(F.col("psi") > psi_cut).cast("int").alias("n_psi_drifted"),
        F.slice(
            F.transform(
                F.array_sort(
                    F.collect_list(F.when(F.col("psi").isNotNull(), F.struct((-F.col("psi")).alias("k"), F.col("feature").alias("f"))))
                ),
                lambda s: s["f"],
            ),
            1,
            top_n,
        ).alias("top_features"),
    )
    k = ks.agg(F.count_if(F.col("ks_statistic") > ks_cut).cast("int").alias("n_ks_drifted"))
    return p.crossJoin(k).select(
        "n_features",
        "max_psi",
        "n_psi_drifted",
        F.coalesce(F.col("max_psi") > psi_cut, F.lit(False)).alias("alert"),
        "top_features",
        "n_ks_drifted",
    )


def stress_relabel(df: DataFrame, seed: int = 42, fraction: float = 0.02) -> DataFrame:
    """Flip ``floor(n * fraction)`` negatives to positive as new fraud.

    The negatives are ranked by a hash of ``(seed, id)`` with the distributed
    rank; the first half (rounded down) get amounts uniform in [800, 3000),
    the rest uniform in [0.01, 1). Only the seed and ids decide.
    """
    n = df.count()
    neg = df.where(F.col("isFraud") == 0).select("TransactionID")
    n_neg = neg.count()
    k = min(int(math.floor(float(n) * fraction)), n_neg)
    half = k // 2
    keyed = neg.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.lit("relabel"), F.col("TransactionID")))
    ranked = running_totals(keyed, ["_h", "TransactionID"]).where(F.col("rn") <= k).select("TransactionID", "rn")
    u = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit("amount"), F.col("TransactionID")), 11).cast("double") / F.lit(
        float(2**53)
    )
    new_amt = F.when(F.col("rn") <= half, F.lit(800.0) + u * F.lit(2200.0)).otherwise(F.lit(0.01) + u * F.lit(0.99))
    j = df.join(ranked, "TransactionID", "left")
    hit = F.col("rn").isNotNull()
    return j.select(
        "TransactionID",
        *[c for c in df.columns if c not in ("TransactionID", "isFraud", "TransactionAmt")],
        F.when(hit, F.lit(1)).otherwise(F.col("isFraud")).cast("long").alias("isFraud"),
        F.when(hit, new_amt).otherwise(F.col("TransactionAmt")).alias("TransactionAmt"),
        hit.alias("stressed"),
    )


def gaussian(seed: int, salt: str, key: str = "TransactionID") -> Column:
    """Standard normal draw from two hash-derived uniforms (Box-Muller)."""

    def uniform(tag: str) -> Column:
        h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.lit(tag), F.col(key))
        return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))

    return F.sqrt(F.lit(-2.0) * F.log(uniform("u1"))) * F.cos(F.lit(2.0 * math.pi) * uniform("u2"))


def stress_perturb(df: DataFrame, columns: Sequence[str], seed: int = 42, scale: float = 0.5, fraud_factor: float = 1.5) -> DataFrame:
    """Add N(0, scale * std) noise to ``columns`` and multiply fraud amounts.

    The deviations are one aggregate over the input; the noise for each cell
    is a hash-seeded normal draw, so it depends only on seed and id.
    """
    stds = df.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    cols = []
    for c in columns:
        s = stds[c]
        noise = gaussian(seed, c) * F.lit(float(scale) * float(s)) if s is not None else F.lit(0.0)
        cols.append(F.when(F.col(c).isNotNull(), F.col(c) + noise).alias(c))
    amt = F.when(F.col("isFraud") == 1, F.col("TransactionAmt") * F.lit(float(fraud_factor))).otherwise(F.col("TransactionAmt"))
    return df.select("TransactionID", amt.alias("TransactionAmt"), *cols)


def psi_shared_range(df: DataFrame, features: Sequence[str], side_col: str, baseline: str = "baseline", bins: int = PSI_BINS) -> DataFrame:
    """PSI per feature when both sides come from one table (for example two
    eras), so each feature has a single combined range.

    One aggregate finds every feature's range and side counts; the bin edges
    then become literals, every value is binned inside the scan and only
    ``features x bins`` counts are shuffled.
    """
    spark = df.sparkSession
    is_b = F.col(side_col) == baseline
    vals = {f: F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in features}
    aggs = []
    for i, f in enumerate(features):
        v = vals[f]
        aggs += [
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.count(F.when(is_b, v)).alias(f"nb{i}"),
            F.count(F.when(~is_b, v)).alias(f"nc{i}"),
        ]
    r = df.agg(*aggs).first()  # one row: four numbers per feature
    binned = []
    stats = []
    for i, f in enumerate(features):
        lo, hi, nb, nc = r[f"lo{i}"], r[f"hi{i}"], r[f"nb{i}"], r[f"nc{i}"]
        stats.append((f, int(nb), int(nc), lo, hi))
        v = vals[f]
        if lo is None or lo == hi:
            b = F.lit(0)
        else:
            step = (hi - lo) / float(bins)
            b = sum((F.when(F.lit(lo + k * step) <= v, 1).otherwise(0) for k in range(1, bins)), F.lit(0))
        binned.append(F.when(v.isNotNull(), b).alias(f))
    long = df.select(side_col, *binned).unpivot([side_col], list(features), "feature", "bin").where(F.col("bin").isNotNull())
    counts = long.groupBy("feature", "bin").agg(F.count_if(is_b).alias("cb"), F.count_if(~is_b).alias("cc"))
    meta = spark.createDataFrame(stats, "feature string, n_baseline bigint, n_current bigint, lo double, hi double")
    full = meta.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = full.join(counts, ["feature", "bin"], "left")
    e = F.coalesce(F.col("cb"), F.lit(0)).cast("double") / F.col("n_baseline").cast("double") + F.lit(PSI_EPS)
    a = F.coalesce(F.col("cc"), F.lit(0)).cast("double") / F.col("n_current").cast("double") + F.lit(PSI_EPS)
    both = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    terms = full.where(both).select("feature", ((a - e) * F.log(a / e)).alias("t"))
    psi = terms.groupBy("feature").agg(F.sum("t").alias("_psi"))
    out = meta.join(psi, "feature", "left")
    value = F.when(~both, F.lit(None).cast("double")).when(F.col("lo") == F.col("hi"), F.lit(0.0)).otherwise(F.col("_psi"))
    return out.select("feature", "n_baseline", "n_current", value.alias("psi"))
