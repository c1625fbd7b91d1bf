"""Time-windowed monitoring of the prediction log.

All windows are UTC event-time windows on ``ts``, so late rows count in the
window of their own timestamp. Sliding windows are built from per-minute
partial aggregates (each row is counted once, then each minute is fanned
out to the windows that contain it) instead of copying every row into
every window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.sources.tables import is_float_type

# Live feature cells whose missing share is monitored.
INPUT_CELLS = ["TransactionAmt", "ProductCD", "card1", "card2", "addr1", "P_emaildomain", "C1", "D1", "V13", "V38"]
# Cumulative histogram bounds (without +Inf) for transaction amounts.
AMOUNT_BUCKETS = [1.0, 5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 2500.0, 5000.0, 10000.0]
# Cumulative histogram bounds (without +Inf) for fraud probabilities: i / 10.
PROBABILITY_BUCKETS = [i / 10 for i in range(11)]
# Prediction latency bounds in seconds.
LATENCY_BUCKETS = [0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0]


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def event_counters(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Hourly prediction counts by model version and predicted class."""
    rows = df.where(F.col("prob").isNotNull())
    cls = F.when(F.col("prob") >= F.lit(float(threshold)), "1").otherwise("0")
    return rows.groupBy(
        hour_start(F.col("ts")).alias("window_start"), "model_version", cls.alias("predicted_class")
    ).agg(F.count(F.lit(1)).alias("n_predictions"))


def rolling_performance(
    df: DataFrame, threshold: float = 0.5, window_minutes: int = 60, min_labelled: int = 50, min_positive: int = 1
) -> DataFrame:
    """Recall and FPR over one-hour windows sliding by one minute.

    Labelled rows are first reduced to one row per minute; each minute then
    feeds the ``window_minutes`` windows that start at or before it. Windows
    with fewer than ``min_labelled`` rows or no positive are not reported.
    """
    lab = df.where(F.col("ground_truth").isNotNull() & F.col("prob").isNotNull())
    pred = F.col("prob") >= F.lit(float(threshold))
    pos = F.col("ground_truth") == 1
    minute = F.floor(F.unix_micros(F.col("ts")) / F.lit(60_000_000)).cast("long")
    per_min = lab.groupBy(minute.alias("m")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("npos"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    )
    offsets = F.sequence(F.col("m") - F.lit(window_minutes - 1), F.col("m"))
    fanned = per_min.select("*", F.explode(offsets).alias("s"))
    w = fanned.groupBy("s").agg(*[F.sum(c).alias(c) for c in ("n", "npos", "tp", "fp", "tn", "fn")])
    w = w.where((F.col("n") >= min_labelled) & (F.col("npos") >= min_positive))
    start = F.timestamp_micros(F.col("s") * F.lit(60_000_000))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return w.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {int(window_minutes)} MINUTES")).alias("window_end"),
        F.col("n").cast("long").alias("n_labelled"),
        F.col("npos").cast("long").alias("n_pos"),
        (tp / (tp + fn + F.lit(1e-8))).alias("recall"),
        (fp / (fp + tn + F.lit(1e-8))).alias("fpr"),
    )


def missing_share(df: DataFrame, cells=INPUT_CELLS) -> Column:
    """Share of missing cells in a row (NaN counts as missing)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    flags = []
    for c in cells:
        col = F.col(c)
        miss = col.isNull() | F.isnan(col) if is_float_type(types[c]) else col.isNull()
        flags.append(miss.cast("int"))
    return sum(flags[1:], flags[0]).cast("double") / F.lit(float(len(cells)))


def rolling_input_stats(df: DataFrame, cells=INPUT_CELLS) -> DataFrame:
    """Hourly row count, missing-cell share and true mean amount."""
    amt = F.col("TransactionAmt")
    amt = F.when(~F.isnan(amt), amt)
    return df.groupBy(hour_start(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(missing_share(df, cells)).alias("missing_cell_rate"),
        F.avg(amt).alias("mean_amount"),
    )


def bucket_histograms(df: DataFrame, measures: dict[str, tuple[str, list[float]]]) -> DataFrame:
    """Hourly cumulative histograms: for each measure and bound, how many
    values are ``<= le`` (with a +Infinity bound), plus sum and count.

    One aggregate computes every bound of every measure in a single pass.
    """
    aggs = []
    for name, (col, bounds) in measures.items():
        v = F.col(col)
        for j, le in enumerate(bounds):
            aggs.append(F.count_if(v <= F.lit(float(le))).alias(f"_{name}_{j}"))
        aggs += [F.sum(v).alias(f"_{name}_sum"), F.count(v).alias(f"_{name}_n")]
    hourly = df.groupBy(hour_start(F.col("ts")).alias("window_start")).agg(*aggs)
    entries = []
    for name, (_, bounds) in measures.items():
        for j, le in enumerate([*bounds, float("inf")]):
            cum = F.col(f"_{name}_{j}") if j < len(bounds) else F.col(f"_{name}_n")
            entries.append(
                F.struct(
                    F.lit(name).alias("measure"),
                    F.lit(float(le)).alias("le"),
                    cum.cast("long").alias("cum_count"),
                    F.col(f"_{name}_sum").cast("double").alias("sum"),
                    F.col(f"_{name}_n").cast("long").alias("count"),
                )
            )
    return hourly.select("window_start", F.inline(F.array(*entries)))


def newest(df: DataFrame, n: int = 10_000, ts="ts", key="pred_id") -> DataFrame:
    """The ``n`` newest rows by event time (ties by key, descending), with
    ``recency`` 1 for the newest. The top-n keeps ``n`` rows per task; only
    the ``n`` survivors are numbered."""
    top = df.orderBy(F.col(ts).desc(), F.col(key).desc()).limit(int(n))
    return top.withColumn("recency", F.row_number().over(Window.orderBy(F.col(ts).desc(), F.col(key).desc())))
