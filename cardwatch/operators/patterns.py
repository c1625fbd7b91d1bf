"""Where fraud moved: fraud rates of transaction segments before and after a date, and rings
of frauds that share cards or devices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.graph import connected_components
from cardwatch.runtime import join_small, stored

AMOUNT_BOUNDS = [1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000]

# Attributes that are counted together in twos of such blocks.
BLOCK = 3


def amount_band(amount: str = "TransactionAmt") -> Column:
    """The smallest bound that is not below the amount, as text."""
    band = F.when(F.col(amount).isNull() | F.isnan(amount), F.lit(None).cast("string"))
    for bound in AMOUNT_BOUNDS:
        band = band.when(F.col(amount) <= bound, str(bound))
    return band.otherwise("+Inf")


def segment_shift(rows: DataFrame, attributes: Sequence[str], label: str = "isFraud", era: str = "era") -> DataFrame:
    """Rows and frauds of every value of an attribute, and of every two together, in the
    baseline and the current era, with the change of the fraud rate and its z-score. A
    missing value is a value of its own.

    A row takes part in as many segments as there are attributes and pairs. To touch it less
    often, rows are first counted by all values of a few attributes at once, such that every
    pair is among some of them, and these counts are then added up.
    """
    names = sorted(attributes)
    blocks = [names[i : i + BLOCK] for i in range(0, len(names), BLOCK)]
    together = [[*a, *b] for a, b in combinations(blocks, 2)] or blocks

    def segment(*parts: str) -> Column:
        cells = []
        for i in (0, 1):
            name = parts[i] if i < len(parts) else None
            cells += [F.lit(name).cast("string").alias(f"attr_{i + 1}"), (F.col(name) if name else F.lit(None)).cast("string").alias(f"value_{i + 1}")]
        return F.struct(*cells)

    known = rows.where(F.col(label).isNotNull()).select(
        (F.col(era) == "baseline").alias("_old"), (F.col(label) == 1).alias("_fraud"), *[F.col(a).cast("string").alias(a) for a in names]
    )
    columns = ["_old", "_fraud", *names]
    joint = known.groupingSets([["_old", "_fraud", *own] for own in together], *columns).agg(
        F.grouping_id().alias("_absent"), F.count(F.lit(1)).alias("_n")
    )
    segments, missing = F.lit(None), [*((a,) for a in names), *combinations(names, 2)]
    for own in reversed(together):
        # Every segment is read from the last counts that have its attributes.
        here = [parts for parts in missing if set(parts) <= set(own)]
        missing = [parts for parts in missing if parts not in here]
        absent = sum(1 << i for i, c in enumerate(reversed(names)) if c not in own)
        segments = F.when(F.col("_absent") == absent, F.array(*[segment(*parts) for parts in here])).otherwise(segments)
    long = joint.select("_old", "_fraud", "_n", F.inline(segments))

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    old, fraud = F.col("_old"), F.col("_fraud")
    counts = long.groupBy("attr_1", "value_1", "attr_2", "value_2").agg(
        count(old).alias("n_baseline"),
        count(old & fraud).alias("fraud_baseline"),
        count(~old).alias("n_current"),
        count(~old & fraud).alias("fraud_current"),
    )
    before, after = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    change = F.try_divide("fraud_current", after) - F.try_divide("fraud_baseline", before)
    p = (F.col("fraud_baseline") + F.col("fraud_current")) / (before + after)
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), before) + F.try_divide(F.lit(1.0), after)))
    return counts.withColumns({"rate_change": change, "z": F.try_divide(change, spread)})


def fraud_rings(transactions: DataFrame, identities: DataFrame) -> DataFrame:
    """Frauds that share a card or a device, directly or through others, as one row per ring,
    with the number of other transactions that have a card or device of the ring.

    Frauds with a common card or device are linked to the first of them only, so that a card
    with many frauds adds as many links, not all pairs.
    """
    key = "TransactionID"
    device = F.array("DeviceInfo", "id_31", "id_33")
    devices = identities.where(~F.exists(device, F.isnull)).select(key, F.concat(F.lit("device "), F.to_json(device)).alias("trait")).distinct()
    rows = transactions.withColumn("fraud", F.coalesce(F.col("isFraud") == 1, F.lit(False)))
    cards = rows.where("card1 is not null").select(key, "fraud", F.concat(F.lit("card "), F.col("card1").cast("string")).alias("trait"))
    traits = stored(cards.unionByName(devices.join(rows.select(key, "fraud"), key)), "traits")

    own = traits.where("fraud").select(key, "trait")
    first = stored(own.groupBy("trait").agg(F.min(key).alias("first")), "first-frauds")
    found = connected_components(join_small(own, first, "trait").select(key, "first"), key, "first")
    frauds = rows.where("fraud").join(found.withColumnRenamed("node", key), key, "left")
    frauds = frauds.select(key, F.coalesce("component", key).alias("ring_id"), "TransactionAmt", "TransactionDT")
    totals = frauds.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("n_frauds"),
        F.sum(F.nanvl(F.col("TransactionAmt"), F.lit(None).cast("double"))).alias("fraud_amount"),
        F.min("TransactionDT").alias("first_dt"),
        F.max("TransactionDT").alias("last_dt"),
    )
    # Each card or device belongs to the ring of its first fraud.
    ring_traits = first.join(found.withColumnRenamed("node", "first"), "first", "left").select("trait", F.coalesce("component", "first").alias("ring_id"))
    ring_traits = stored(ring_traits, "ring-traits")
    shared = ring_traits.groupBy("ring_id").agg(
        F.count_if(F.col("trait").startswith("card ")).alias("n_cards"), F.count_if(F.col("trait").startswith("device ")).alias("n_devices")
    )
    exposed = join_small(traits.where("not fraud"), ring_traits, "trait").select("ring_id", key).distinct()
    exposed = exposed.groupBy("ring_id").agg(F.count(F.lit(1)).alias("n_exposed"))
    rings = totals.join(shared, "ring_id", "left").join(exposed, "ring_id", "left").fillna(0, ["n_cards", "n_devices", "n_exposed"])
    return rings.select("ring_id", "n_frauds", "n_cards", "n_devices", "fraud_amount", "first_dt", "last_dt", "n_exposed")
