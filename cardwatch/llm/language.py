"""Language identification for documents that may mix languages.

A character trigram model per language gives each word its likelihood in each
language. Expectation-maximisation over a document's words estimates the share
of every language in it, and languages are dropped one by one for as long as
the penalised likelihood of the rest does not fall.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import bounded_slices, prepare_workers, release_memory, segment_sums

UNKNOWN = "und"
# Letters fall into 97 classes (one letter each within one alphabet); class 0
# is everything between words.
CLASSES = 98
SLICE_CHARS = 1_000_000

PREDICTION = "lang_pred string, score double, languages array<string>, proportions array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of a letter class after the two before it: one row per
    language, flattened over (second last, last, next)."""

    languages: tuple[str, ...]
    table: np.ndarray


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    points = np.arange(0x110000)
    letters = np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, points % (CLASSES - 1) + 1, 0).astype(np.int32)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram index per character, the start of each word and the number of
    words before each text (one more entry than texts)."""
    lowered = [t.lower() for t in texts]
    joined = " " + " ".join(lowered) + " "
    classes = _letter_classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    last = np.concatenate(([0], classes[:-1]))
    second_last = np.where(last > 0, np.concatenate(([0, 0], classes[:-2])), 0)
    index = (second_last * CLASSES + last) * CLASSES + classes
    starts = np.flatnonzero((classes > 0) & (last == 0))
    ends_of_texts = np.cumsum([0] + [len(t) + 1 for t in lowered])
    return index, starts, np.searchsorted(starts, ends_of_texts)


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn the trigram model from the rows with a text and a language.

    About ``max_rows`` labelled rows are used, picked by a hash of the text, so
    that fitting costs the same on any corpus. Without labelled rows the model
    knows no language and every prediction is ``und``. The model has one table
    of 98^3 numbers (4 MB) per language.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    total = labelled.select("lang").count()
    share = min(1.0, max_rows / max(total, 1))
    sample = labelled.where((F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)) | F.lit(share >= 1.0))

    def count(frames):
        for frame in frames:
            for language, rows in frame.groupby("lang")["text"]:
                values = rows.tolist()
                counts = np.zeros(CLASSES**3, np.int64)
                for lo, hi in bounded_slices([len(t) for t in values], SLICE_CHARS):
                    counts += np.bincount(_trigrams(values[lo:hi])[0], minlength=CLASSES**3)
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": language, "trigram": used, "n": counts[used]})

    counts = sample.mapInPandas(count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((len(languages), CLASSES**3), np.float32)
    for i, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        seen = np.full(CLASSES**3, smoothing)
        seen[own["trigram"].to_numpy()] += own["n"].to_numpy()
        by_context = seen.reshape(-1, CLASSES)
        table[i] = np.log(by_context / by_context.sum(axis=1, keepdims=True)).ravel()
    table[:, 0] = 0.0  # between words there is nothing to tell
    # One context after a space says nothing either: (letter, space, space).
    return LanguageModel(languages, table)


def _mixture(likelihood: np.ndarray, top: np.ndarray, offsets: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """EM on the shares of the allowed languages; returns shares and log
    likelihood of every text. ``likelihood`` is scaled by exp(-top)."""
    words = np.diff(offsets)
    owner = np.repeat(np.arange(len(words)), words)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(steps):
        joint = likelihood * shares[owner]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = segment_sums(joint, offsets) / words[:, None]
    log_likelihood = segment_sums(np.log((likelihood * shares[owner]).sum(axis=1)) + top, offsets)
    return shares, log_likelihood


def identify(texts: list[str], model: LanguageModel, penalty: float = 3.0, steps: int = 6) -> list[tuple[str, float, list[str], list[float]]]:
    """Language, score, language set and shares of each text.

    ``penalty`` times the logarithm of the word count is what a further
    language must add to the log likelihood. The score is the share that the
    predicted language has before any language is dropped.
    """
    none = (UNKNOWN, 0.0, [], [])
    if not model.languages:
        return [none] * len(texts)
    index, starts, offsets = _trigrams(texts)
    result = [none] * len(texts)
    words = np.diff(offsets)
    known = np.flatnonzero(words)
    if not len(known):
        return result
    by_word = np.stack([np.add.reduceat(row[index], starts) for row in model.table], axis=1).astype(np.float64)
    top = by_word.max(axis=1)
    # No single word may rule a language out for good.
    likelihood = np.maximum(np.exp(by_word - top[:, None]), 1e-9)
    offsets = np.concatenate(([0], np.cumsum(words[known])))
    price = penalty * np.log(words[known] + 1.0)
    allowed = np.ones((len(known), len(model.languages)))
    shares, fit = _mixture(likelihood, top, offsets, allowed, steps)
    first = shares.copy()
    active = np.arange(len(known)) if len(model.languages) > 1 else np.arange(0)
    while len(active):
        fewer = (shares[active] > 0).astype(float)
        fewer[np.arange(len(active)), np.where(fewer > 0, shares[active], np.inf).argmin(axis=1)] = 0
        rows = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in active])
        own = np.concatenate(([0], np.cumsum(words[known][active])))
        new_shares, new_fit = _mixture(likelihood[rows], top[rows], own, fewer, steps)
        better = new_fit + price[active] >= fit[active]
        active = active[better]
        shares[active], fit[active] = new_shares[better], new_fit[better]
        active = active[(shares[active] > 0).sum(axis=1) > 1]
    for row, i in enumerate(known):
        chosen = [j for j in np.argsort(-shares[row], kind="stable") if shares[row, j] > 0]
        names = [model.languages[j] for j in chosen]
        result[i] = (names[0], float(min(1.0, first[row, chosen[0]])), names, [float(shares[row, j]) for j in chosen])
    return result


def language_of(docs: DataFrame, text: Column | str, model: LanguageModel, penalty: float = 3.0) -> Column:
    """Column with the struct ``lang_pred, score, languages, proportions`` of a
    text. Null texts and texts without letters give ``und``, score 0 and empty
    lists."""
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        values = ["" if t is None else t for t in texts.tolist()]
        rows = []
        for lo, hi in bounded_slices([len(t) for t in values], SLICE_CHARS):
            rows += identify(values[lo:hi], shared.value, penalty)
        release_memory()
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "proportions"])

    return predict(text)
