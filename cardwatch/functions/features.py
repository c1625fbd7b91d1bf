"""Column expressions for transaction features.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and run unchanged on streams.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Purchaser / recipient e-mail providers treated as risky.
RISKY_EMAIL_DOMAINS = ["anonymous.com", "protonmail.com", "guerrillamail.com", "mailnull.com"]

SECONDS_PER_HOUR = 3600.0
SECONDS_PER_DAY = 86400.0
SECONDS_PER_WEEK = 604800


def family(columns: Iterable[str], letter: str) -> list[str]:
    """Columns named ``letter`` followed only by digits, in table order.

    Matching is case-sensitive and exact, so derived names such as
    ``V3_is_missing`` or ``v_mean`` are not members.
    """
    pat = re.compile(rf"^{re.escape(letter)}\d+$")
    return [c for c in columns if pat.match(c)]


def _num(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transaction_hour(dt="TransactionDT") -> Column:
    """Fractional hour of the relative clock: ``(dt / 3600) mod 24``."""
    return F.pmod(_num(dt).cast("double") / F.lit(SECONDS_PER_HOUR), F.lit(24.0))


def transaction_day(dt="TransactionDT") -> Column:
    """Fractional day of week of the relative clock: ``(dt / 86400) mod 7``."""
    return F.pmod(_num(dt).cast("double") / F.lit(SECONDS_PER_DAY), F.lit(7.0))


def transaction_week(dt="TransactionDT") -> Column:
    """Whole weeks of the relative clock."""
    return F.floor(_num(dt).cast("double") / F.lit(float(SECONDS_PER_WEEK))).cast("long")


def amount_log(amt="TransactionAmt") -> Column:
    """``ln(1 + amount)``; NULL for a NULL amount or one at or below -1."""
    a = _num(amt)
    return F.when(a > F.lit(-1.0), F.log1p(a))


def amount_cents(amt="TransactionAmt") -> Column:
    """Cents part with floating-point truncation: ``trunc((a * 100) mod 100)``.

    The modulo is floored (result in [0, 100)), so 19.99 gives 98 and
    -50.25 gives 75.
    """
    a = _num(amt)
    return F.pmod(a * F.lit(100.0), F.lit(100.0)).cast("int")


def _numbers(columns: list[str]) -> list[Column]:
    return [F.col(c).cast("double") for c in columns]


def _total(terms: Iterable[Column], start: Column) -> Column:
    """Sum of the terms that are not null, from left to right."""
    return reduce(lambda total, x: total + F.coalesce(x, start), terms, start)


def _known(values: list[Column]) -> Column:
    return _total((x.isNotNull().cast("int") for x in values), F.lit(0))


def _mean(values: list[Column]) -> Column:
    """Mean of the non-null values; NULL when there are none."""
    return F.try_divide(_total(values, F.lit(0.0)), _known(values).cast("double"))


def _extreme(pick, values: list[Column]) -> Column:
    # ``greatest`` and ``least`` skip nulls and need two values at least.
    none = F.lit(None).cast("double")
    return pick(*values, none, none)


def with_row_stats(df: DataFrame, columns: list[str], prefix: str = "v") -> DataFrame:
    """Add per-row mean, sample deviation, max, min, missing and non-zero counts.

    Nulls are skipped by the statistics; ``_nonzero`` counts a null as
    non-zero. The deviation is two-pass over the non-null values and NULL
    below two values, so the mean is a column before anything refers to it.
    """
    values = _numbers(columns)
    mean, n = F.col(f"{prefix}_mean"), _known(values)
    squares = _total(((x - mean) * (x - mean) for x in values), F.lit(0.0))
    return df.select("*", _mean(values).alias(f"{prefix}_mean")).select(
        "*",
        F.when(n > 1, F.sqrt(squares / (n - 1))).alias(f"{prefix}_std"),
        _extreme(F.greatest, values).alias(f"{prefix}_max"),
        _extreme(F.least, values).alias(f"{prefix}_min"),
        (F.lit(len(values)) - n).alias(f"{prefix}_missing"),
        _total((F.coalesce(x != 0, F.lit(True)).cast("int") for x in values), F.lit(0)).alias(f"{prefix}_nonzero"),
    )


def row_range(columns: list[str], prefix: str = "D") -> dict[str, Column]:
    """Spread (max - min) and mean of the non-null values of a family."""
    values = _numbers(columns)
    return {
        f"{prefix}_range": _extreme(F.greatest, values) - _extreme(F.least, values),
        f"{prefix}_mean": _mean(values),
    }


def key_part(df: DataFrame, c: str) -> Column:
    """Text form of one composite-key part; NULL (and NaN) print as 'nan'.

    Integers print as integers, doubles with one decimal when integral, and
    strings as they are.
    """
    dt = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        col = F.when(~F.isnan(col), col)
    return F.coalesce(col.cast("string"), F.lit("nan"))


def composite_key(df: DataFrame, left: str, right: str) -> Column:
    return F.concat_ws("_", key_part(df, left), key_part(df, right))


# Composite keys of card and address attributes: name -> (left, right).
COMPOSITE_KEYS = {
    "card1_card2": ("card1", "card2"),
    "card1_addr1": ("card1", "addr1"),
    "card_type_bank": ("card4", "card6"),
}

EMAIL_COLUMNS = ["P_emaildomain", "R_emaildomain"]


def composite_keys(df: DataFrame) -> dict[str, Column]:
    return {name: composite_key(df, a, b) for name, (a, b) in COMPOSITE_KEYS.items()}


def email_domain(c: str) -> Column:
    """Lower-cased text after the last '.', or 'nan' for NULL."""
    return F.coalesce(F.lower(F.substring_index(F.col(c), ".", -1)), F.lit("nan"))


def email_is_risky(c: str) -> Column:
    """1 when the domain is exactly one of the risky providers."""
    return F.coalesce(F.col(c).isin(RISKY_EMAIL_DOMAINS), F.lit(False)).cast("int")


def email_features(columns=EMAIL_COLUMNS) -> dict[str, Column]:
    out = {}
    for c in columns:
        out[f"{c}_domain"] = email_domain(c)
        out[f"{c}_is_risky"] = email_is_risky(c)
    return out


def zero_fill(c) -> Column:
    """Replace NULL, NaN and infinities with 0."""
    col = _num(c).cast("double")
    bad = col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(col)


def confidence_band(prob, threshold) -> Column:
    """HIGH when ``|p - t| > 0.3``, MEDIUM when above 0.1, otherwise LOW."""
    d = F.abs(_num(prob) - (threshold if isinstance(threshold, Column) else F.lit(float(threshold))))
    return F.when(d > F.lit(0.3), "HIGH").when(d > F.lit(0.1), "MEDIUM").otherwise("LOW")


def psi_band(psi) -> Column:
    """Stability band of a PSI value."""
    p = _num(psi)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < 0.10, "stable")
        .when(p <= 0.20, "monitor")
        .when(p <= 0.50, "drifted")
        .otherwise("severe")
    )
