"""Profiling and validation of transaction tables.

Every check here is one aggregate expression; a report is built by running a
single ``agg`` over all of them (one scan, however many columns) and
reshaping the one-row result into one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.sources.tables import AMOUNT, LABEL, TIME, TXN_KEY

REQUIRED_COLUMNS = [TXN_KEY, LABEL, TIME, AMOUNT]
MIN_ROWS = 10_000
FRAUD_RATE_RANGE = (0.001, 0.5)
SPARSE_PCT = 90.0
HIGH_MISSING = 0.5


@dataclass(frozen=True)
class DataContract:
    """Declared expectations for raw transactions."""

    required_columns: list = field(default_factory=lambda: list(REQUIRED_COLUMNS))
    numeric_columns: list = field(default_factory=lambda: [TXN_KEY, LABEL, TIME, AMOUNT, "card1"])
    value_ranges: dict = field(default_factory=lambda: {LABEL: (0.0, 1.0), AMOUNT: (0.01, 50000.0)})
    max_null_fraction: dict = field(default_factory=lambda: {TXN_KEY: 0.0, LABEL: 0.0, TIME: 0.0, AMOUNT: 0.01})
    fraud_rate_range: tuple = FRAUD_RATE_RANGE
    min_rows: int = MIN_ROWS


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


REPORT_SCHEMA = "check string, column string, observed double, limit double, severity string, passed boolean"
CONTRACT_SCHEMA = "rule string, column string, observed double, limit double, passed boolean"


def _null_count_exprs(df: DataFrame):
    return [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)]


def dataset_stats(df: DataFrame) -> DataFrame:
    """Rows, columns, class counts, fraud rate, mean column null rate and
    numeric / string column counts, from one aggregate."""
    cols = df.columns
    n_numeric = sum(1 for f in df.schema.fields if is_numeric(f.dataType))
    n_string = sum(1 for f in df.schema.fields if isinstance(f.dataType, T.StringType))
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(LABEL).alias("fraud_count"),
        F.count_if(F.col(LABEL) == 0).alias("non_fraud_count"),
        F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"),
        *_null_count_exprs(df),
    )
    null_share = [F.try_divide(F.col(f"_null_{i}").cast("double"), F.col("n").cast("double")) for i in range(len(cols))]
    mean_missing = sum(null_share[1:], null_share[0]) / F.lit(float(len(cols))) if cols else F.lit(None)
    return row.select(
        F.col("n").cast("long").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_cols"),
        F.coalesce(F.col("fraud_count"), F.lit(0)).cast("long").alias("fraud_count"),
        F.col("non_fraud_count").cast("long").alias("non_fraud_count"),
        F.col("fraud_rate").cast("double").alias("fraud_rate"),
        mean_missing.cast("double").alias("missing_pct"),
        F.lit(n_numeric).cast("int").alias("n_numeric_cols"),
        F.lit(n_string).cast("int").alias("n_categorical_cols"),
    )


def _entry(check, column, observed, limit, severity, passed) -> F.Column:
    return F.struct(
        F.lit(check).cast("string").alias("check"),
        F.lit(column).cast("string").alias("column"),
        observed.cast("double").alias("observed"),
        (limit if isinstance(limit, F.Column) else F.lit(limit)).cast("double").alias("limit"),
        F.lit(severity).cast("string").alias("severity"),
        passed.cast("boolean").alias("passed"),
    )


def validation_report(df: DataFrame, min_rows: int = MIN_ROWS, fraud_rate_range=FRAUD_RATE_RANGE) -> DataFrame:
    """Pre-training validation report, one row per check.

    Errors: required columns, label nulls and values, fraud rate and row
    count. Warnings: per-column missing percentage above 90 (sparse columns
    never fail the report). The final 'report' row passes when every error
    check passes.
    """
    cols = df.columns
    has_label = LABEL in cols
    aggs = [F.count(F.lit(1)).alias("n"), *_null_count_exprs(df)]
    if has_label:
        lab = F.col(LABEL)
        aggs += [
            F.count_if(lab.isNull()).alias("label_nulls"),
            F.count_if(lab.isNotNull() & ~lab.isin(0, 1)).alias("label_values"),
            F.avg(lab.cast("double")).alias("fraud_rate"),
        ]
    row = df.agg(*aggs)
    lo, hi = fraud_rate_range
    errors = []
    for c in REQUIRED_COLUMNS:
        present = F.lit(1.0 if c in cols else 0.0)
        errors.append(_entry("required", c, present, 1.0, "error", present >= 1))
    if has_label:
        ln, lv, fr = F.col("label_nulls"), F.col("label_values"), F.col("fraud_rate")
        errors += [
            _entry("label_nulls", None, ln, 0.0, "error", ln <= 0),
            _entry("label_values", None, lv, 0.0, "error", lv <= 0),
            _entry("fraud_rate", None, fr, None, "error", F.coalesce((fr >= lo) & (fr <= hi), F.lit(False))),
        ]
    n = F.col("n")
    errors.append(_entry("row_count", None, n, float(min_rows), "error", n >= min_rows))
    warnings = []
    for i, c in enumerate(cols):
        pct = F.bround(F.try_divide(F.col(f"_null_{i}").cast("double") * 100.0, n.cast("double")), 2)
        warnings.append(_entry("missing", c, pct, SPARSE_PCT, "warning", F.coalesce(pct <= SPARSE_PCT, F.lit(True))))
    all_ok = F.lit(True)
    for e in errors:
        all_ok = all_ok & e.getField("passed")
    report = _entry("report", None, all_ok.cast("double"), None, "error", all_ok)
    # One row per check: ``inline`` explodes the array of check structs.
    return row.select(F.inline(F.array(*errors, *warnings, report)))


class ValidationFailed(RuntimeError):
    """Raised when a validation report's final row fails."""


def enforce_report(report: DataFrame) -> None:
    """Stop the run when the report row of a validation report fails."""
    rows = report.where(F.col("check") == "report").select("passed").collect()
    if not rows or not rows[0]["passed"]:
        failed = report.where((F.col("severity") == "error") & ~F.col("passed")).select("check", "column").collect()
        raise ValidationFailed(f"validation failed: {[tuple(r) for r in failed]}")


def contract_validation(df: DataFrame, contract: DataContract = DataContract()) -> DataFrame:
    """Check a table against a data contract, one row per rule."""
    cols = set(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (c, (lo, hi)) in enumerate(contract.value_ranges.items()):
        if c in cols:
            v = F.col(c)
            aggs.append(F.count_if(v.isNotNull() & ((v < lo) | (v > hi))).alias(f"_range_{i}"))
    for i, c in enumerate(contract.max_null_fraction):
        if c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}"))
    if LABEL in cols:
        aggs.append(F.avg(F.col(LABEL).cast("double")).alias("_fraud_rate"))
    row = df.agg(*aggs)

    def entry(rule, column, observed, limit, passed):
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).cast("string").alias("column"),
            observed.cast("double").alias("observed"),
            F.lit(limit).cast("double").alias("limit"),
            passed.cast("boolean").alias("passed"),
        )

    n = F.col("n")
    entries = []
    for c in contract.required_columns:
        present = F.lit(1.0 if c in cols else 0.0)
        entries.append(entry("required", c, present, None, present >= 1))
    for c in contract.numeric_columns:
        if c in cols:
            ok = F.lit(1.0 if is_numeric(types[c]) else 0.0)
            entries.append(entry("numeric_type", c, ok, None, ok >= 1))
    for i, (c, (lo, hi)) in enumerate(contract.value_ranges.items()):
        if c in cols:
            bad = F.col(f"_range_{i}")
            entries.append(entry("range", c, bad, hi, bad == 0))
    for i, (c, lim) in enumerate(contract.max_null_fraction.items()):
        if c in cols:
            share = F.try_divide(F.col(f"_nulls_{i}").cast("double"), n.cast("double"))
            entries.append(entry("null_fraction", c, share, lim, F.coalesce(share <= lim, F.lit(True))))
    if LABEL in cols:
        lo, hi = contract.fraud_rate_range
        fr = F.col("_fraud_rate")
        entries.append(entry("fraud_rate", None, fr, hi, F.coalesce((fr >= lo) & (fr <= hi), F.lit(False))))
    entries.append(entry("min_rows", None, n, float(contract.min_rows), n >= contract.min_rows))
    return row.select(F.inline(F.array(*entries)))


def quality_checks(df: DataFrame, fraud_rate_range=FRAUD_RATE_RANGE, high_missing: float = HIGH_MISSING) -> DataFrame:
    """Quality gate: fraud rate range and non-positive amounts are errors,
    a high overall missing rate is a warning."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"),
        F.count_if(F.col(AMOUNT) <= 0).alias("n_nonpositive_amount"),
        *_null_count_exprs(df),
    )
    n = F.col("n").cast("double")
    shares = [F.try_divide(F.col(f"_null_{i}").cast("double"), n) for i in range(len(cols))]
    overall = sum(shares[1:], shares[0]) / F.lit(float(len(cols)))
    lo, hi = fraud_rate_range
    fr = F.col("fraud_rate")
    errors = F.array_compact(
        F.array(
            F.when(~F.coalesce((fr >= lo) & (fr <= hi), F.lit(False)), F.lit("fraud_rate_out_of_range")),
            F.when(F.col("n_nonpositive_amount") > 0, F.lit("non_positive_amount")),
        )
    )
    warnings = F.array_compact(F.array(F.when(F.col("overall_missing") > high_missing, F.lit("high_missing_rate"))))
    return (
        row.select(
            fr.alias("fraud_rate"),
            F.col("n_nonpositive_amount").cast("long").alias("n_nonpositive_amount"),
            overall.alias("overall_missing"),
        )
        .withColumn("errors", errors)
        .withColumn("warnings", warnings)
        .withColumn("passed", F.size("errors") == 0)
    )


def key_uniqueness(df: DataFrame, key: str = TXN_KEY) -> DataFrame:
    """Whether ids are unique; how many repeat and how many repeat with
    differing rows.

    Only the key column is shuffled for the counts; full rows are compared
    only for the repeated ids (a semi-join), so the expensive distinct runs
    on the small repeated fraction.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    summary = per_key.agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_ids"),
        F.count_if(F.col("_c") > 1).alias("n_repeated_ids"),
    )
    repeated = per_key.where(F.col("_c") > 1).select(key)
    conflicting = (
        df.join(repeated, key, "left_semi")
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_v"))
        .agg(F.count_if(F.col("_v") > 1).alias("n_conflicting_ids"))
    )
    return summary.crossJoin(conflicting).select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_distinct_ids").cast("long").alias("n_distinct_ids"),
        F.col("n_repeated_ids").cast("long").alias("n_repeated_ids"),
        F.col("n_conflicting_ids").cast("long").alias("n_conflicting_ids"),
        (F.col("n_distinct_ids") == F.coalesce(F.col("n_rows"), F.lit(0))).alias("passed"),
    )


def class_weights(df: DataFrame, label: str = LABEL, cost_multiplier: float = 3.0) -> DataFrame:
    """Positive-class weight ``n_neg / n_pos`` and its cost-sensitive form.

    Raises when the input has no positive rows.
    """
    row = df.where(F.col(label).isNotNull()).agg(
        F.count_if(F.col(label) == 0).alias("n_neg"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
    ).first()
    n_neg, n_pos = int(row["n_neg"]), int(row["n_pos"])
    if n_pos == 0:
        raise ValueError("no positive rows: the positive-class weight is undefined")
    w = n_neg / n_pos
    spark = df.sparkSession
    return spark.createDataFrame(
        [(n_neg, n_pos, float(w), float(cost_multiplier * w))],
        "n_neg bigint, n_pos bigint, pos_weight double, cost_sensitive_weight double",
    )
