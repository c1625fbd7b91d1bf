"""Per-entity amount statistics joined back to each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.runtime import join_small


def entity_stats(df: DataFrame, key: str = "card1", amount: str = "TransactionAmt") -> DataFrame:
    """Mean, sample deviation and count of non-null amounts per key.

    A hash aggregate with map-side partial aggregation: a hot card is
    pre-aggregated in every task before the shuffle, so its size never
    lands in one task.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.avg(amount).alias(f"{key}_amt_mean"),
        F.stddev_samp(amount).alias(f"{key}_amt_std"),
        F.count(amount).alias(f"{key}_tx_count"),
    )


def apply_entity_stats(
    df: DataFrame,
    stats: DataFrame,
    key: str = "card1",
    amount: str = "TransactionAmt",
    ratio_col: str = "amt_vs_card_mean",
) -> DataFrame:
    """Attach fitted statistics and ``amt_vs_card_mean`` to each row.

    The statistics table has one row per entity; it is broadcast when its
    row count is within the broadcast limit, so the hot card never forms a
    skewed join partition. Above the limit the join shuffles and AQE splits
    skewed partitions of the transaction side.
    """
    joined = join_small(df, stats, key, "left")
    ratio = F.col(amount) / (F.col(f"{key}_amt_mean") + F.lit(1e-8))
    return joined.withColumn(ratio_col, ratio)


def entity_velocity(
    df: DataFrame, key: str = "card1", amount: str = "TransactionAmt", ratio_col: str = "amt_vs_card_mean"
) -> DataFrame:
    """Statistics over the whole frame (the row itself and later rows
    included, not rolling), joined back to every row."""
    return apply_entity_stats(df, entity_stats(df, key, amount), key, amount, ratio_col)


def preceding_activity(df: DataFrame, windows: dict[str, int], key: str = "card1", time: str = "TransactionDT", amount: str = "TransactionAmt") -> DataFrame:
    """Count and mean of the non-null amounts of the same key in the seconds
    before each row: ``tx_count_<name>`` and ``amt_mean_<name>`` for every
    window ``name: seconds``. Rows of the same second never count.

    Amounts are summed per key and second, and a key's seconds are dealt into
    blocks as long as the longest window. A block also receives the block before
    it, so a busy key spreads over many tasks, each with at most two blocks of
    seconds. Differences of running sums, held as decimals, give exact windows
    in one pass.
    """
    block = max(windows.values())
    seconds = df.groupBy(key, time).agg(F.count(amount).alias("n"), F.sum(F.col(amount).cast("decimal(28,8)")).alias("total"))
    own = F.floor(F.col(time) / F.lit(block)).cast("long")
    dealt = seconds.select("*", F.explode(F.array(own, own + F.lit(1))).alias("block"))
    order = Window.partitionBy(key, "block").orderBy(time)

    def running(column: str, before: int):
        return F.coalesce(F.sum(column).over(order.rangeBetween(Window.unboundedPreceding, -before)), F.lit(0))

    sums = {name: (running("n", 1) - running("n", w + 1), running("total", 1) - running("total", w + 1)) for name, w in windows.items()}
    history = dealt.select(
        key,
        time,
        (F.col("block") == own).alias("own"),
        *[n.alias(f"tx_count_{name}") for name, (n, _) in sums.items()],
        *[total.alias(f"_total_{name}") for name, (_, total) in sums.items()],
    ).where("own")
    means = {f"amt_mean_{name}": F.try_divide(F.col(f"_total_{name}").cast("double"), F.col(f"tx_count_{name}").cast("double")) for name in windows}
    return df.join(history.withColumns(means).drop("own", *[f"_total_{name}" for name in windows]), [key, time])
