"""Drift jobs: era-to-era KS and PSI, live traffic against training data,
and stress transforms that check the monitors react."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.features import family, psi_band
from cardwatch.operators import drift as dr
from cardwatch.operators.ordering import running_totals
from cardwatch.operators.splits import era_split as era_split_op
from cardwatch.runtime import join_small
from cardwatch.sources.tables import predictions, transactions

ERA_EXCLUDE = ("TransactionID", "isFraud", "TransactionDT")
# Features sent with every live scoring request and compared with training.
LIVE_FEATURES = ["TransactionAmt", "card1", "card2", "addr1", "C1", "D1", "V13", "V38"]
RECENT_ROWS = 2000
MIN_RECENT_ROWS = 100


def _eras(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Transactions with their era, and the features to compare."""
    txn = transactions(spark, data_dir)
    return era_split_op(txn), dr.numeric_features(txn, ERA_EXCLUDE)


def _features_frame(spark: SparkSession, features) -> DataFrame:
    return spark.createDataFrame([(f,) for f in features], "feature string")


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS statistic, p-value, flag and rank per feature, baseline era
    against current era."""
    rows, features = _eras(spark, data_dir)
    return dr.ks_report(dr.long_form(rows, features, keep=["era"]), side_col="era", baseline="baseline")


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per feature between the baseline and current eras, with bands."""
    rows, features = _eras(spark, data_dir)
    return dr.psi_report(dr.psi_shared_range(rows, features, "era", "baseline")).select("feature", "psi", "drifted", "band")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row drift check over all features: max PSI, drifted counts,
    alert flag and the ten most drifted features."""
    rows, features = _eras(spark, data_dir)
    psi = dr.psi_shared_range(rows, features, "era", "baseline")
    ks = dr.ks_statistics(dr.long_form(rows, features, keep=["era"]), side_col="era", baseline="baseline")
    return dr.drift_summary(psi, ks)


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PSI of live scored traffic against the training transactions."""
    preds = predictions(spark, data_dir).withColumn("day", F.to_date("ts"))
    cur = dr.long_form(preds, LIVE_FEATURES, keep=["day"])
    base = dr.long_form(transactions(spark, data_dir, LIVE_FEATURES), LIVE_FEATURES)
    groups = preds.select("day").distinct().select(
        "day", F.explode(F.array(*[F.lit(f) for f in LIVE_FEATURES])).alias("feature")
    )
    psi = dr.psi_by_group(base, cur, groups, ["day"])
    return psi.select("day", "feature", "n_current", "psi", psi_band("psi").alias("band"))


def rolling_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly drift of the newest 2,000 predictions before each whole hour
    against the training transactions.

    Predictions are ranked once in time order; the rows before hour ``h``
    are ranks ``1..c_h``, so the recent window of ``h`` is ranks
    ``c_h - 1999 .. c_h``. Only those (hours x 2,000) rows are expanded,
    whatever the size of the log.
    """
    preds = predictions(spark, data_dir).select("pred_id", "ts", *LIVE_FEATURES)
    ranked = running_totals(preds, ["ts", "pred_id"])
    hourly = preds.groupBy(F.date_trunc("hour", "ts").alias("hs")).agg(F.count(F.lit(1)).alias("n"))
    span = preds.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    hours = span.select(
        F.explode(
            F.sequence(
                F.date_trunc("hour", "lo") + F.expr("INTERVAL 1 HOUR"),
                F.date_trunc("hour", "hi") + F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("eval_time")
    )
    # One row per hour of the span: small, independent of the row count.
    cum_hourly = running_totals(hourly, ["hs"], ["n"]).select("hs", "n_cum")
    marks = hours.select("eval_time", (F.col("eval_time") - F.expr("INTERVAL 1 HOUR")).alias("hs"))
    c = marks.join(cum_hourly, "hs", "left")
    # Hours with no predictions carry the running count of the last hour.
    fill = Window.orderBy("eval_time").rowsBetween(Window.unboundedPreceding, 0)
    c = c.select("eval_time", F.coalesce(F.last("n_cum", ignorenulls=True).over(fill), F.lit(0)).alias("c_h"))
    evals = c.where(F.col("c_h") >= MIN_RECENT_ROWS)
    slots = evals.select(
        "eval_time",
        "c_h",
        F.explode(F.sequence(F.greatest(F.col("c_h") - F.lit(RECENT_ROWS - 1), F.lit(1)), F.col("c_h"))).alias("rn"),
    )
    window_rows = join_small(ranked, slots.select("eval_time", "rn"), "rn")
    cur = dr.long_form(window_rows, LIVE_FEATURES, keep=["eval_time"])
    base = dr.long_form(transactions(spark, data_dir, LIVE_FEATURES), LIVE_FEATURES)
    groups = evals.select("eval_time", F.explode(F.array(*[F.lit(f) for f in LIVE_FEATURES])).alias("feature"))
    psi = dr.psi_by_group(base, cur, groups, ["eval_time"])
    summary = psi.groupBy("eval_time").agg(
        F.max("psi").alias("max_psi"),
        F.count_if(F.col("psi") > dr.PSI_DRIFT_CUT).cast("int").alias("n_drifted"),
        F.avg(F.when(F.col("feature").isin("card1", "card2"), F.col("psi"))).alias("card_psi_mean"),
        F.max(F.when(F.col("feature") == "TransactionAmt", F.col("psi"))).alias("amount_psi"),
    )
    return summary.join(evals, "eval_time").select(
        "eval_time",
        F.least(F.col("c_h"), F.lit(RECENT_ROWS)).cast("int").alias("n_rows"),
        "max_psi",
        "n_drifted",
        "card_psi_mean",
        "amount_psi",
    )


def stress_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel 2% of transactions as new fraud with extreme amounts."""
    txn = transactions(spark, data_dir, ["isFraud", "TransactionAmt"])
    return dr.stress_relabel(txn, seed=42).select("TransactionID", "isFraud", "TransactionAmt", "stressed")


def stress_perturb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise on V1..V20 and inflated fraud amounts for the current era of
    the relabelled transactions."""
    txn = transactions(spark, data_dir)
    v20 = family(txn.columns, "V")[:20]
    relabelled = dr.stress_relabel(txn.select("TransactionID", "TransactionDT", "isFraud", "TransactionAmt", *v20), seed=42)
    current = era_split_op(relabelled).where(F.col("era") == "current")
    return dr.stress_perturb(current, v20, seed=42)


# Numeric card_txn columns compared between eras (every numeric column but
# the key, the label and the clock), used by the statements below.
ERA_FEATURES = (
    ["TransactionAmt", "card1", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2"]
    + [f"C{i}" for i in range(1, 15)]
    + [f"D{i}" for i in range(1, 16)]
    + [f"V{i}" for i in range(1, 41)]
)


def _unpivot(source: str, keep: str, features) -> str:
    cols = ", ".join(f'CASE WHEN isnan("{c}"::DOUBLE) THEN NULL ELSE "{c}"::DOUBLE END AS "{c}"' for c in features)
    names = ", ".join(f'"{c}"' for c in features)
    return (
        f"(SELECT {keep}, feature, value FROM (UNPIVOT (SELECT {keep}, {cols} FROM {source}) "
        f"ON {names} INTO NAME feature VALUE value) WHERE value IS NOT NULL)"
    )


def _feature_values(features) -> str:
    return "(VALUES " + ", ".join(f"('{f}')" for f in features) + ") fl(feature)"


_ERA_VALUES = f"""
WITH t AS (SELECT DISTINCT * FROM card_txn),
r AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS rn, count(*) OVER () AS n FROM t),
e AS (SELECT *, CASE WHEN rn <= floor(n * 0.60::DOUBLE) THEN 'baseline' ELSE 'current' END AS era FROM r),
v AS {_unpivot("e", "era", ERA_FEATURES)}
"""

KS_DRIFT_SQL = (
    _ERA_VALUES
    + f""",
c AS (
  SELECT feature, value, count(*) FILTER (WHERE era = 'baseline') AS nb, count(*) FILTER (WHERE era = 'current') AS nc
  FROM v GROUP BY feature, value
),
cum AS (
  SELECT feature, sum(nb) OVER w AS cb, sum(nc) OVER w AS cc,
         sum(nb) OVER (PARTITION BY feature) AS tb, sum(nc) OVER (PARTITION BY feature) AS tc
  FROM c WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
k AS (
  SELECT fl.feature, coalesce(max(tb), 0) AS n_b, coalesce(max(tc), 0) AS n_c,
         CASE WHEN max(tb) > 0 AND max(tc) > 0 THEN max(abs(cb::DOUBLE / tb - cc::DOUBLE / tc)) END AS d
  FROM {_feature_values(ERA_FEATURES)} LEFT JOIN cum ON fl.feature = cum.feature GROUP BY fl.feature
),
lam AS (SELECT *, sqrt(n_b::DOUBLE * n_c::DOUBLE / (n_b + n_c)::DOUBLE) * d AS l FROM k),
p AS (
  SELECT feature,
         CASE WHEN d IS NULL THEN NULL WHEN l < 1e-3 THEN 1.0
              ELSE least(1.0, greatest(0.0, (SELECT sum(2.0 * (CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END) * exp(-2.0 * j * j * l * l))
                                             FROM range(1, 101) q(j)))) END AS p_value
  FROM lam
)
SELECT k.feature, k.n_b::BIGINT AS n_baseline, k.n_c::BIGINT AS n_current, k.d AS ks_statistic, p.p_value,
       k.d > 0.1 AS drifted,
       row_number() OVER (ORDER BY k.d DESC NULLS LAST, k.feature)::INTEGER AS rank
FROM k JOIN p ON k.feature = p.feature
"""
)

PSI_DRIFT_SQL = (
    _ERA_VALUES
    + f""",
s AS (
  SELECT fl.feature, min(value) AS lo, max(value) AS hi,
         count(value) FILTER (WHERE era = 'baseline') AS nb, count(value) FILTER (WHERE era = 'current') AS nc
  FROM {_feature_values(ERA_FEATURES)} LEFT JOIN v ON fl.feature = v.feature GROUP BY fl.feature
),
sw AS (SELECT *, (hi - lo) / 10.0 AS step FROM s),
b AS (
  SELECT v.feature, v.era,
         (SELECT count(*) FROM range(1, 10) q(i) WHERE sw.lo + i::DOUBLE * sw.step <= v.value) AS bin
  FROM v JOIN sw ON v.feature = sw.feature
),
cnt AS (
  SELECT feature, bin, count(*) FILTER (WHERE era = 'baseline') AS cb, count(*) FILTER (WHERE era = 'current') AS cc
  FROM b GROUP BY feature, bin
),
bins AS (SELECT sw.*, q.i AS bin FROM sw, range(0, 10) q(i)),
terms AS (
  SELECT bins.feature, bins.nb, bins.nc, bins.lo, bins.hi,
         coalesce(cnt.cc, 0)::DOUBLE / bins.nc + 1e-8 AS a, coalesce(cnt.cb, 0)::DOUBLE / bins.nb + 1e-8 AS e
  FROM bins LEFT JOIN cnt ON bins.feature = cnt.feature AND bins.bin = cnt.bin
),
psi AS (
  SELECT feature,
         CASE WHEN max(nb) = 0 OR max(nc) = 0 THEN NULL WHEN max(lo) = max(hi) THEN 0.0
              ELSE sum((a - e) * ln(a / e)) END AS psi
  FROM terms GROUP BY feature
)
SELECT feature, psi, psi > 0.2 AS drifted,
       CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.10 THEN 'stable' WHEN psi <= 0.20 THEN 'monitor'
            WHEN psi <= 0.50 THEN 'drifted' ELSE 'severe' END AS band
FROM psi
"""
)

_LIVE = ", ".join(f"'{f}'" for f in LIVE_FEATURES)

LIVE_FEATURE_DRIFT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM prediction_log),
cur AS {_unpivot("(SELECT CAST(ts AS DATE) AS day, * FROM p)", "day", LIVE_FEATURES)},
base AS {_unpivot("(SELECT DISTINCT * FROM card_txn)", "1 AS one", LIVE_FEATURES)},
g AS (SELECT DISTINCT CAST(ts AS DATE) AS day, unnest([{_LIVE}]) AS feature FROM p),
bs AS (SELECT feature, min(value) AS bmin, max(value) AS bmax, count(*) AS nb FROM base GROUP BY feature),
cs AS (SELECT day, feature, min(value) AS cmin, max(value) AS cmax, count(*) AS nc FROM cur GROUP BY day, feature),
ed AS (
  SELECT g.day, g.feature, coalesce(bs.nb, 0) AS nb, coalesce(cs.nc, 0) AS nc,
         least(bmin, cmin) AS lo, greatest(bmax, cmax) AS hi, (greatest(bmax, cmax) - least(bmin, cmin)) / 10.0 AS step
  FROM g LEFT JOIN bs ON g.feature = bs.feature LEFT JOIN cs ON g.day = cs.day AND g.feature = cs.feature
),
bb AS (
  SELECT ed.day, ed.feature,
         (SELECT count(*) FROM range(1, 10) q(i) WHERE ed.lo + i::DOUBLE * ed.step <= base.value) AS bin, count(*) AS c
  FROM ed JOIN base ON ed.feature = base.feature WHERE ed.nb > 0 AND ed.nc > 0 GROUP BY ALL
),
cb AS (
  SELECT ed.day, ed.feature,
         (SELECT count(*) FROM range(1, 10) q(i) WHERE ed.lo + i::DOUBLE * ed.step <= cur.value) AS bin, count(*) AS c
  FROM ed JOIN cur ON ed.feature = cur.feature AND ed.day = cur.day WHERE ed.nb > 0 AND ed.nc > 0 GROUP BY ALL
),
terms AS (
  SELECT ed.day, ed.feature, coalesce(cb.c, 0)::DOUBLE / ed.nc + 1e-8 AS a, coalesce(bb.c, 0)::DOUBLE / ed.nb + 1e-8 AS e
  FROM ed CROSS JOIN range(0, 10) q(bin)
  LEFT JOIN bb ON bb.day = ed.day AND bb.feature = ed.feature AND bb.bin = q.bin
  LEFT JOIN cb ON cb.day = ed.day AND cb.feature = ed.feature AND cb.bin = q.bin
  WHERE ed.nb > 0 AND ed.nc > 0
),
psi AS (SELECT day, feature, sum((a - e) * ln(a / e)) AS s FROM terms GROUP BY day, feature)
SELECT ed.day, ed.feature, ed.nc::BIGINT AS n_current,
       CASE WHEN ed.nb = 0 OR ed.nc = 0 THEN NULL WHEN ed.lo = ed.hi THEN 0.0 ELSE psi.s END AS psi,
       CASE WHEN ed.nb = 0 OR ed.nc = 0 THEN NULL
            WHEN (CASE WHEN ed.lo = ed.hi THEN 0.0 ELSE psi.s END) < 0.10 THEN 'stable'
            WHEN (CASE WHEN ed.lo = ed.hi THEN 0.0 ELSE psi.s END) <= 0.20 THEN 'monitor'
            WHEN (CASE WHEN ed.lo = ed.hi THEN 0.0 ELSE psi.s END) <= 0.50 THEN 'drifted' ELSE 'severe' END AS band
FROM ed LEFT JOIN psi ON ed.day = psi.day AND ed.feature = psi.feature
"""
