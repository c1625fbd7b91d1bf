"""Retraining policies replayed over a history of model checks.

The threshold rule looks at one check at a time and is a plain column
expression. The periodic and hybrid rules are recurrences (each firing
resets a clock that the next check reads). They look for the firings only, one
after the other, and label all other checks by comparison: per model with
``applyInPandas``, as a model's history is bounded by its check period, and
over stored events where one sequence holds them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.text import fixed_decimals
from cardwatch.runtime import join_small, ship_package, stored

MIN_RECALL = 0.75
MIN_AUC = 0.82
MAX_PSI = 0.2
COOLDOWN_HOURS = 12.0
HYBRID_PERIOD_DAYS = 14
MISS_RECALL = 0.70
RETRAIN_MINUTES = 45

# Policies compared by the backtest: name -> (kind, periodic interval days).
POLICIES = {
    "threshold_based": ("threshold", None),
    "periodic_weekly": ("periodic", 7),
    "periodic_biweekly": ("periodic", 14),
    "hybrid": ("hybrid", HYBRID_PERIOD_DAYS),
}


def threshold_reasons(recall="recall", auc="auc", psi="max_psi", min_recall=MIN_RECALL, min_auc=MIN_AUC, max_psi=MAX_PSI) -> Column:
    """Breached limits as text joined by '; ', or NULL when none applies.

    NULL metrics are ignored; NaN never breaches.
    """

    def num(c):
        return F.col(c) if isinstance(c, str) else c

    r, a, p = num(recall), num(auc), num(psi)
    # Spark orders NaN above every number, so NaN is excluded explicitly.
    parts = F.array(
        F.when(~F.isnan(r) & (r < F.lit(min_recall)), F.concat(F.lit("recall="), fixed_decimals(r), F.lit(f" < {min_recall}"))),
        F.when(~F.isnan(a) & (a < F.lit(min_auc)), F.concat(F.lit("auc="), fixed_decimals(a), F.lit(f" < {min_auc}"))),
        F.when(~F.isnan(p) & (p > F.lit(max_psi)), F.concat(F.lit("PSI="), fixed_decimals(p), F.lit(f" > {max_psi}"))),
    )
    joined = F.array_join(F.array_compact(parts), "; ")
    return F.when(joined != "", joined)


def threshold_decisions(history: DataFrame) -> DataFrame:
    """Threshold rule per check: fired and reason (or 'no trigger')."""
    ship_package(history.sparkSession)
    reasons = threshold_reasons()
    return history.select(
        "model_id",
        "ts",
        reasons.isNotNull().alias("fired"),
        F.coalesce(reasons, F.lit("no trigger")).alias("reason"),
    )


DECISION_SCHEMA = (
    "model_id string, policy string, ts timestamp, days_elapsed int, recall double, auc double, "
    "max_psi double, days_since int, fired boolean, reason string"
)


DAY_US, HOUR_US = 86_400_000_000, 3_600_000_000


def _firings(times: np.ndarray, breached: np.ndarray, period: int, cooldown: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the checks that fire, and the start of the schedule after each.

    The next to fire is the first one after the cooldown that breaches a limit or
    finds the period over, so the search jumps from firing to firing.
    """
    hits, n = np.flatnonzero(breached), len(times)
    fired, clocks, clock, free = [], [], times[0], 0
    while True:
        hit = np.searchsorted(hits, free)
        due = max(free, np.searchsorted(times, clock + period))
        at = min(due, hits[hit] if hit < len(hits) else n)
        if at >= n:
            return np.array(fired, dtype=int), np.array(clocks, dtype="int64")
        if times[at] - clock >= period:
            clock = times[at]
        fired.append(at)
        clocks.append(clock)
        free = max(at + 1, np.searchsorted(times, times[at] + cooldown))


def replay_policies(pdf: pd.DataFrame, policies: dict = POLICIES, cooldown_hours: float = COOLDOWN_HOURS) -> pd.DataFrame:
    """Decisions of every policy at every check of one model.

    Expects columns ``model_id, ts, days_elapsed, recall, auc, max_psi`` and
    the precomputed ``thr_reason`` (NULL when the threshold rule is quiet).
    """
    pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
    times = pdf["ts"].to_numpy("datetime64[us]").astype("int64")
    thr, breached = pdf["thr_reason"], pdf["thr_reason"].notna().to_numpy()
    parts = []
    for name, (kind, days) in policies.items():
        out = pdf.drop(columns="thr_reason").assign(policy=name, days_since=pd.NA, fired=breached, reason=thr.fillna("no trigger"))
        if kind != "threshold":
            hybrid = kind == "hybrid"
            fired, clocks = _firings(times, breached & hybrid, days * DAY_US, int(cooldown_hours * HOUR_US) if hybrid else 0)
            before = np.searchsorted(fired, np.arange(len(times)))  # firings before each check
            since = (times - np.append(times[0], clocks)[before]) // DAY_US
            out["days_since"], out["fired"] = since, np.isin(np.arange(len(times)), fired)
            periodic = [f"Periodic: {d} days since last retrain" for d in since]
            if hybrid:
                last = np.append(-np.inf, times[fired])[before]
                hours = (times - last) / 1e6 / 3600
                out["reason"] = [
                    f"Cooldown: {h:.1f}h < {cooldown_hours:g}h" if h < cooldown_hours
                    else f"Threshold trigger: {t}" if b
                    else f"Periodic trigger: {p}" if f
                    else "No trigger"
                    for h, t, b, p, f in zip(hours, thr, breached, periodic, out["fired"], strict=True)
                ]
            else:
                out["reason"] = [p if f else f"Next retrain in {days - d} days" for p, f, d in zip(periodic, out["fired"], since, strict=True)]
        parts.append(out.astype({"days_since": "Int32", "days_elapsed": "Int32"}))
    return pd.concat(parts)[[c.split()[0] for c in DECISION_SCHEMA.split(", ")]]


def policy_decisions(history: DataFrame, policies: dict = POLICIES) -> DataFrame:
    """Decisions of every policy at every check, one row per
    ``(model_id, policy, ts)``."""
    ship_package(history.sparkSession)
    prepared = history.select(
        "model_id",
        "ts",
        F.col("days_elapsed").cast("int").alias("days_elapsed"),
        "recall",
        "auc",
        "max_psi",
        threshold_reasons().alias("thr_reason"),
    )
    return prepared.groupBy("model_id").applyInPandas(lambda pdf: replay_policies(pdf, policies), DECISION_SCHEMA)


def backtest(decisions: DataFrame, miss_recall: float = MISS_RECALL, minutes_per_retrain: int = RETRAIN_MINUTES) -> DataFrame:
    """Retrains, missed critical drops and compute cost per model and policy."""
    missed = ~F.col("fired") & F.col("recall").isNotNull() & (F.col("recall") < F.lit(miss_recall))
    agg = decisions.groupBy("model_id", "policy").agg(
        F.count_if("fired").cast("int").alias("retrain_count"),
        F.count_if(missed).cast("int").alias("missed_alerts"),
    )
    return agg.select(
        "model_id",
        "policy",
        "retrain_count",
        "missed_alerts",
        (F.col("retrain_count") * F.lit(minutes_per_retrain)).cast("int").alias("compute_cost_min"),
        F.when(F.col("missed_alerts") == 0, "HIGH").otherwise("LOW").alias("responsiveness"),
    )


def efficiency(backtest_rows: DataFrame) -> DataFrame:
    """Retrains per missed drop per compute hour."""
    hours = F.col("compute_cost_min").cast("double") / F.lit(60.0)
    eff = F.when(hours != 0, F.col("retrain_count").cast("double") / (F.col("missed_alerts") + 1).cast("double") / hours)
    return backtest_rows.select("model_id", "policy", hours.alias("compute_hours"), eff.alias("efficiency"))


def retrain_log(decisions: DataFrame) -> DataFrame:
    """Audit rows of every firing."""
    return decisions.where("fired").select(
        "model_id", "policy", "ts", "days_elapsed", "reason", "recall", "auc", "max_psi"
    )


class Firing(NamedTuple):
    """A retraining in a sequence: its event, the whole days since the start of the
    schedule, and the start of the schedule from then on."""

    us: int
    event_id: int
    days: int
    clock: int


def sequence_events(events: DataFrame) -> DataFrame:
    """``event_id, us, breach`` of ``event_id, ts, recall, auc, max_psi``, stored."""
    ship_package(events.sparkSession)
    return stored(events.select("event_id", F.unix_micros("ts").alias("us"), threshold_reasons().alias("breach")), "events")


def find_firings(events: DataFrame, clock: int | None, last: Firing | None = None, period_days: int = HYBRID_PERIOD_DAYS, cooldown_hours: float = COOLDOWN_HOURS) -> list[Firing]:
    """Firings among the stored ``events``, in order, after the firing ``last``. The
    schedule starts at ``clock``. Each firing is looked up in the events; there is at most
    one in a cooldown."""
    cooldown, found = int(cooldown_hours * HOUR_US), []
    free = clock if last is None else last.us + cooldown
    while clock is not None:
        may_fire = (F.col("us") >= free) & (F.col("breach").isNotNull() | (F.col("us") >= clock + period_days * DAY_US))
        at = events.where(may_fire).agg(F.min(F.struct("us", "event_id"))).first()[0]
        if at is None:
            break
        days = (at["us"] - clock) // DAY_US
        if days >= period_days:
            clock = at["us"]
        free = at["us"] + cooldown
        found.append(Firing(at["us"], at["event_id"], days, clock))
    return found


def label_sequence(events: DataFrame, firings: Sequence[Firing], cooldown_hours: float = COOLDOWN_HOURS) -> DataFrame:
    """``event_id, fired, reason`` of the stored ``events``, each compared with the firing
    before it. No task needs the sequence as a whole."""
    cooldown = int(cooldown_hours * HOUR_US)
    # A firing can only cool down events of its own stretch of time and the next,
    # and a stretch as long as the cooldown holds one firing at most.
    stretches: dict[int, dict] = {}
    for firing in firings:
        stretches.setdefault(firing.us // cooldown, {})["own"] = firing[:3]
        stretches.setdefault(firing.us // cooldown + 1, {})["previous"] = firing[:3]

    firing_type = "struct<us:long,event_id:long,days:long>"
    near = events.sparkSession.createDataFrame(
        [(k, v.get("own"), v.get("previous")) for k, v in stretches.items()], f"stretch long, own {firing_type}, previous {firing_type}"
    )
    rows = join_small(events.withColumn("stretch", F.floor(F.col("us") / cooldown)), near, "stretch", "left")
    place = F.struct("us", "event_id")

    def passed(name: str) -> Column:
        return F.when(place > F.struct(f"{name}.us", f"{name}.event_id"), F.col(f"{name}.us"))

    since = F.col("us") - F.coalesce(passed("own"), passed("previous"))
    fired = F.coalesce(F.col("own.event_id") == F.col("event_id"), F.lit(False))
    hours = fixed_decimals(since / 1e6 / 3600, 1)
    reason = (
        F.when(since < cooldown, F.concat(F.lit("Cooldown: "), hours, F.lit(f"h < {cooldown_hours:g}h")))
        .when(F.col("breach").isNotNull(), F.concat(F.lit("Threshold trigger: "), "breach"))
        .when(fired, F.concat(F.lit("Periodic trigger: Periodic: "), F.col("own.days").cast("string"), F.lit(" days since last retrain")))
        .otherwise("No trigger")
    )
    return rows.select("event_id", fired.alias("fired"), reason.alias("reason"))


def hybrid_sequence(events: DataFrame) -> DataFrame:
    """Hybrid decisions over all ``events`` (``event_id, ts, recall, auc,
    max_psi``) as one sequence in ``(ts, event_id)`` order: ``event_id, fired,
    reason``."""
    events = sequence_events(events)
    return label_sequence(events, find_firings(events, events.agg(F.min("us")).first()[0]))
