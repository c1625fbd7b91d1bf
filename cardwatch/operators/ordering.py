"""Distributed ranks and running sums.

``Window.orderBy`` without ``partitionBy`` moves a whole table into one task.
These helpers instead range-partition the rows on the full ordering key
(Spark samples composite boundaries, so a value shared by a third of the rows
is still split across ranges by the tie-break columns), total each range,
turn the small table of range totals into offsets and add them to a window
that only spans one range. The answer is exact wherever the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.runtime import join_small, reliable_checkpoint, shuffle_partitions

PART = "_range_id"


def _order_exprs(order_cols: Sequence[str], descending: bool):
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order_cols]


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    descending: bool = False,
    num_ranges: int | None = None,
    rank_col: str = "rn",
    suffix: str = "_cum",
) -> DataFrame:
    """Add a 1-based row number and inclusive running sums.

    Within each group (``group_cols``, which must be non-null), rows are
    ordered by ``order_cols`` (ascending, or descending when asked); the
    ordering should be unique within a group. The result carries every input
    column plus ``rank_col`` and ``<c><suffix>`` for each ``c`` in
    ``sum_cols``.
    """
    group_cols = list(group_cols)
    order = _order_exprs(order_cols, descending)
    n_ranges = num_ranges or shuffle_partitions(df.sparkSession)
    group_order = [F.col(g).asc() for g in group_cols]

    ranged = df.repartitionByRange(n_ranges, *group_order, *order).withColumn(PART, F.spark_partition_id())
    # Both the range totals and the final rows must see identical ranges.
    ranged = reliable_checkpoint(ranged)

    totals = ranged.groupBy(*group_cols, PART).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_sum_{c}") for c in sum_cols],
    )
    before = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        PART,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sum_cols],
    )
    joined = join_small(ranged, offsets, [*group_cols, PART])
    local = Window.partitionBy(*group_cols, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_rows_before") + F.row_number().over(Window.partitionBy(*group_cols, PART).orderBy(*order))).alias(rank_col),
        *[(F.col(f"_before_{c}") + F.sum(c).over(local)).alias(f"{c}{suffix}") for c in sum_cols],
    )
    return out


def value_ranks(values: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct values of each group with the ranks they hold in its order: those
    above ``below`` up to ``up_to``. Equal values are counted before anything is
    sorted."""
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = reliable_checkpoint(running_totals(counts, [value], ["n"], [group]))
    return ranked.select(group, value, (F.col("n_cum") - F.col("n")).alias("below"), F.col("n_cum").alias("up_to"))


def kth_rows(df: DataFrame, order_cols: Sequence[str], ranks: Sequence[int]) -> dict[int, tuple]:
    """Values of ``order_cols`` at the given 1-based positions of the global
    order. Only the requested rows reach the driver."""
    wanted = sorted({int(r) for r in ranks if r >= 1})
    if not wanted:
        return {}
    ranked = running_totals(df.select(*order_cols), order_cols)
    rows = ranked.where(F.col("rn").isin(wanted)).collect()
    return {int(r["rn"]): tuple(r[c] for c in order_cols) for r in rows}
