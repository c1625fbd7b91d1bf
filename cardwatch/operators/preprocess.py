"""Preprocessing fitted on the train split and frozen for every split.

Each fit is a small table (one row per column, or per column and value)
computed with grouped aggregates over the long form of the train rows:

* the sparse-column plan (drop / flag / keep by null rate),
* fill values (exact median via the distributed rank, or
  ``percentile_approx``; the most frequent string with the smallest value
  on ties),
* the category vocabulary (exact distinct counts route a column to label
  codes or target encoding),
* smoothed target encoding and dense codes of derived text keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.ordering import running_totals, value_ranks

DROP_RATE = 0.90
FLAG_RATE = 0.05
LABEL_MAX_VALUES = 50
SMOOTHING = 10.0
MIN_SAMPLES = 20.0
MISSING_TEXT = "MISSING"


def sparse_column_plan(train: DataFrame, exclude: Sequence[str] = ("TransactionID", "isFraud")) -> DataFrame:
    """Null rate of every column on the train rows and its action:
    'drop' above 0.90, 'flag' above 0.05, otherwise 'keep'."""
    cols = [c for c in train.columns if c not in set(exclude)]
    row = train.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    n = F.col("_n").cast("double")
    entries = [F.struct(F.lit(c).alias("column"), F.try_divide(F.col(f"_m{i}").cast("double"), n).alias("null_rate")) for i, c in enumerate(cols)]
    plan = row.select(F.inline(F.array(*entries)))
    rate = F.col("null_rate")
    action = F.when(rate > DROP_RATE, "drop").when(rate > FLAG_RATE, "flag").otherwise("keep")
    return plan.withColumn("action", action)


def kept_columns(train: DataFrame, plan_rows, exclude=("TransactionID", "isFraud")) -> list[str]:
    dropped = {r["column"] for r in plan_rows if r["action"] == "drop"}
    return [c for c in train.columns if c not in dropped and c not in set(exclude)]


def _split_types(df: DataFrame, cols: Sequence[str]):
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in cols if isinstance(types[c], T.NumericType)]
    strings = [c for c in cols if isinstance(types[c], T.StringType)]
    return numeric, strings


def _long(df: DataFrame, cols: Sequence[str], cast: str) -> DataFrame:
    if not cols:
        return None
    wide = df.select(*[F.col(c).cast(cast).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column", "value")


def columns_with_nulls(train: DataFrame, cols: Sequence[str]) -> list[str]:
    if not cols:
        return []
    row = train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] > 0]


def string_modes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per string column, smallest on ties.

    Two grouped aggregates (counts per value, then the best count per
    column), so a high-cardinality column never sorts in one task.
    """
    long = _long(train, cols, "string")
    if long is None:
        return train.sparkSession.createDataFrame([], "column string, fill_text string")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("column").agg(F.max("c").alias("c"))
    return counts.join(best, ["column", "c"]).groupBy("column").agg(F.min("value").alias("fill_text"))


def exact_medians(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact interpolated median per numeric column, from the distributed
    rank of the non-null values."""
    long = _long(train, cols, "double")
    if long is None:
        return train.sparkSession.createDataFrame([], "column string, fill_number double")
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    ranks = value_ranks(vals, "column", "value")
    n = ranks.groupBy("column").agg(F.max("up_to").alias("n"))
    middle = n.select("column", F.explode(F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)).alias("rank"))
    # Two ranks per column.
    picked = ranks.join(F.broadcast(middle), "column").where("rank > below AND rank <= up_to")
    return picked.groupBy("column").agg(F.avg("value").alias("fill_number"))


def approx_medians(train: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median per numeric column (``percentile_approx``; rank
    error about ``1 / accuracy``), always a value present in the column."""
    if not cols:
        return train.sparkSession.createDataFrame([], "column string, fill_number double")
    row = train.agg(
        *[F.percentile_approx(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), 0.5, accuracy).alias(c) for c in cols]
    )
    return row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("fill_number")) for c in cols])))


def fill_values(train: DataFrame, plan_rows, exact: bool = True, exclude=("TransactionID", "isFraud")) -> DataFrame:
    """Fill value for every kept column with a null on the train rows."""
    cols = kept_columns(train, plan_rows, exclude)
    rates = {r["column"]: r["null_rate"] for r in plan_rows}
    with_nulls = [c for c in cols if rates[c]]
    numeric, strings = _split_types(train, with_nulls)
    med = (exact_medians if exact else approx_medians)(train, numeric)
    modes = string_modes(train, strings)
    num_rows = med.select("column", F.lit("numeric").alias("kind"), "fill_number", F.lit(None).cast("string").alias("fill_text"))
    str_rows = modes.select("column", F.lit("string").alias("kind"), F.lit(None).cast("double").alias("fill_number"), "fill_text")
    return num_rows.unionByName(str_rows)


def category_vocabulary(train: DataFrame, string_cols: Sequence[str], max_label_values: int = LABEL_MAX_VALUES) -> DataFrame:
    """Distinct train values per string column, the column's exact distinct
    count, its route and zero-based codes for label-routed columns."""
    long = _long(train, string_cols, "string")
    if long is None:
        return train.sparkSession.createDataFrame([], "column string, value string, n_values bigint, route string, code int")
    values = long.where(F.col("value").isNotNull()).distinct()
    counts = values.groupBy("column").agg(F.count(F.lit(1)).alias("n_values"))
    v = values.join(counts, "column").withColumn(
        "route", F.when(F.col("n_values") <= max_label_values, "label").otherwise("target")
    )
    # Label columns hold at most ``max_label_values`` values, so ranking
    # them per column is small.
    w = Window.partitionBy("column").orderBy("value")
    code = F.when(F.col("route") == "label", (F.row_number().over(w) - 1).cast("int"))
    labelled = v.where(F.col("route") == "label").withColumn("code", code)
    targeted = v.where(F.col("route") == "target").withColumn("code", F.lit(None).cast("int"))
    return labelled.unionByName(targeted).select("column", "value", F.col("n_values").cast("long"), "route", "code")


def target_encoding(
    train: DataFrame,
    cols: Sequence[str],
    fills: dict[str, str],
    label: str = "isFraud",
    smoothing: float = SMOOTHING,
    min_samples: float = MIN_SAMPLES,
) -> DataFrame:
    """Sigmoid-smoothed fraud rate per value of each column, with the prior
    for unseen values (an extra NULL-value row per column)."""
    spark = train.sparkSession
    if not cols:
        return spark.createDataFrame([], "column string, value string, n bigint, encoded double")
    lab = train.where(F.col(label).isNotNull())
    filled = lab.select(
        F.col(label).cast("double").alias("_y"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(fills.get(c, MISSING_TEXT))).alias(c) for c in cols],
    )
    prior = lab.agg(F.avg(F.col(label).cast("double"))).first()[0]
    long = filled.unpivot(["_y"], list(cols), "column", "value")
    stats = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean"))
    w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("n").cast("double") - F.lit(min_samples)) / F.lit(smoothing)))
    enc = stats.select("column", "value", F.col("n").cast("long"), (w * F.col("mean") + (F.lit(1.0) - w) * F.lit(prior)).alias("encoded"))
    unseen = spark.createDataFrame([(c, None, 0, float(prior)) for c in cols], "column string, value string, n bigint, encoded double")
    return enc.unionByName(unseen)


def dense_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zero-based code of every distinct value per column in code-point
    order, ranked with the distributed rank."""
    long = _long(df, cols, "string")
    values = long.where(F.col("value").isNotNull()).distinct()
    ranked = running_totals(values, ["value"], group_cols=["column"])
    return ranked.select("column", "value", (F.col("rn") - 1).cast("int").alias("code"))
