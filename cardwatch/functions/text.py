"""Text formatting helpers shared by report columns."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _fixed(digits: int):
    def fmt(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or pd.isna(v) else f"{v:.{digits}f}")

    return F.pandas_udf(fmt, "string")


_FORMATTERS = {}


def fixed_decimals(col: Column, digits: int = 4) -> Column:
    """Format a double with ``digits`` decimals, correctly rounded from its
    exact binary value (``format_string`` rounds the shortest decimal form
    half-up, which differs when that form ends in 5).

    Arrow-batched, for report columns only.
    """
    if digits not in _FORMATTERS:
        _FORMATTERS[digits] = _fixed(digits)
    return _FORMATTERS[digits](col)


FLOAT_PATTERN = r"(?i)^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)$"


def parse_float(text: Column) -> Column:
    """Double of a text that is a floating-point number, spaces around it
    allowed; else NULL. A plain cast would also take type suffixes (``0.5d``)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(FLOAT_PATTERN), trimmed.try_cast("double"))
