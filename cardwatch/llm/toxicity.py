"""Toxicity scores from a factorization machine over hashed terms.

Each text becomes the set of its hashed lower-case terms. Besides a weight per
term the model learns a short vector per term; the product of two vectors is
the weight of the pair, so that two terms that are harmless alone can count
together.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import prepare_workers, segment_sums

TERM = re.compile(r"[^\W_]+")
BUCKETS = 1 << 20


@dataclass(frozen=True)
class FactorizationMachine:
    """``position`` maps a bucket to its row in ``weights`` and ``factors``, or
    to the last row, which is zero."""

    bias: float
    position: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def term_buckets(text: str | None) -> list[int]:
    """Sorted distinct buckets of the terms of a text."""
    return sorted({zlib.crc32(term.encode("utf-8", "surrogatepass")) % BUCKETS for term in set(TERM.findall((text or "").lower()))})


def _logits(bias: float, weights: np.ndarray, factors: np.ndarray, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vectors = factors[rows]
    sums = segment_sums(vectors, offsets)
    pairs = 0.5 * (sums**2 - segment_sums(vectors**2, offsets)).sum(axis=1)
    return bias + segment_sums(weights[rows], offsets) + pairs, sums


def paired_terms(flat: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, common: np.ndarray, least_z: float) -> np.ndarray:
    """Which of the ``common`` buckets go together with another one differently in the
    two classes: where their covariances lie ``least_z`` standard errors apart."""
    column = np.full(BUCKETS, -1)
    column[common] = np.arange(len(common))
    at, offsets, classes = column[flat], np.concatenate(([0], np.cumsum(sizes))), []
    for own in (toxic, ~toxic):
        together, rows = np.zeros((len(common), len(common)), np.float32), np.flatnonzero(own)
        for part in np.array_split(rows, len(rows) // 1000 + 1):
            present = np.zeros((len(part), len(common)), np.float32)
            for i, r in enumerate(part):
                terms = at[offsets[r] : offsets[r + 1]]
                present[i, terms[terms >= 0]] = 1
            together += present.T @ present
        together /= len(rows)
        share = together.diagonal().copy()
        classes.append((together - np.outer(share, share), np.outer(share * (1 - share), share * (1 - share)) / len(rows)))
    (one, one_error), (zero, zero_error) = classes
    apart = np.abs(one - zero) >= least_z * np.sqrt(one_error + zero_error + 1e-9)
    np.fill_diagonal(apart, False)
    return apart.any(axis=1)


def fit_factorization_machine(
    terms: list[np.ndarray], labels: np.ndarray, rank: int = 4, epochs: int = 60, rate: float = 0.02, decay: float = 2e-3, min_z: float = 3.5, min_share: float = 0.02, pair_z: float = 20, seed: int = 7
) -> FactorizationMachine:
    """Fit on the bucket sets of labelled texts.

    Buckets get parameters if their frequency differs between the classes by ``min_z``
    standard errors, or if they are in ``min_share`` of the rows and come together with
    another such bucket more in one class than in the other, by ``pair_z`` standard
    errors, even if each alone tells nothing. With no rows or one class, the score is the
    smoothed share of that class.
    """
    labels = np.asarray(labels, np.float64)
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))) if len(labels) else -5.0
    position = np.zeros(BUCKETS, np.int32)
    if not len(labels) or labels.min() == labels.max():
        return FactorizationMachine(bias, position, np.zeros(1), np.zeros((1, rank)))
    flat = np.concatenate(terms).astype(np.int64)
    sizes = np.array([len(t) for t in terms])
    ones = labels.sum()
    in_one = np.bincount(flat, np.repeat(labels, sizes), BUCKETS)
    in_zero = np.bincount(flat, minlength=BUCKETS) - in_one
    p, q, both = in_one / ones, in_zero / (len(labels) - ones), (in_one + in_zero + 1) / (len(labels) + 2)
    z = (p - q) / np.sqrt(both * (1 - both) * (1 / ones + 1 / (len(labels) - ones)))
    telling = (np.abs(z) >= min_z) & (in_one + in_zero >= 3)
    common = np.flatnonzero(in_one + in_zero >= max(3, min_share * len(labels)))
    telling[common[paired_terms(flat, sizes, labels > 0, common, pair_z)]] = True
    chosen = np.flatnonzero(telling)
    position[:] = len(chosen)
    position[chosen] = np.arange(len(chosen))

    rows = position[flat]
    kept = rows < len(chosen)
    offsets = np.concatenate(([0], np.cumsum(np.bincount(np.repeat(np.arange(len(terms)), sizes)[kept], minlength=len(terms)))))
    rows = rows[kept]
    random = np.random.default_rng(seed)
    params = [np.array([bias]), np.zeros(len(chosen) + 1), random.normal(0, 0.05, (len(chosen) + 1, rank))]
    params[2][-1] = 0
    first, second = [np.zeros_like(x) for x in params], [np.zeros_like(x) for x in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            n = np.diff(offsets)[batch]
            own = np.concatenate(([0], np.cumsum(n)))
            at = np.repeat(offsets[batch] - own[:-1], n) + np.arange(own[-1])
            terms_at = rows[at]
            logits, sums = _logits(params[0][0], params[1], params[2], terms_at, own)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[batch]) / len(batch)
            spread = np.repeat(error, n)
            grads = [np.array([error.sum()]), decay * params[1] / len(labels) * len(batch), decay * params[2]]
            np.add.at(grads[1], terms_at, spread)
            np.add.at(grads[2], terms_at, spread[:, None] * (np.repeat(sums, n, axis=0) - params[2][terms_at]))
            step += 1
            for x, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            params[1][-1], params[2][-1] = 0, 0
    return FactorizationMachine(float(params[0][0]), position, params[1], params[2])


def score_terms(model: FactorizationMachine, terms: list[list[int]]) -> np.ndarray:
    """Probability of the toxic class for each bucket set."""
    offsets = np.cumsum([0] + [len(t) for t in terms])
    rows = model.position[np.fromiter((b for t in terms for b in t), np.int64, offsets[-1])]
    logits, _ = _logits(model.bias, model.weights, model.factors, rows, offsets)
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = 20_000) -> FactorizationMachine:
    """Fit on about ``max_rows`` rows with a label, picked by a hash of the
    text. Only their hashed terms come to the driver. Null texts count as
    empty; rows without a label are left out."""
    prepare_workers(labelled.sparkSession)
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).where("label is not null")
    share = min(1.0, max_rows / max(rows.select("label").count(), 1))
    sample = rows.where((F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)) | F.lit(share >= 1.0))

    def hashed(frames):
        for frame in frames:
            yield pd.DataFrame({"terms": [np.array(term_buckets(t), np.int32).tobytes() for t in frame["text"]], "label": frame["label"].to_numpy()})

    found = sample.mapInPandas(hashed, "terms binary, label int").toPandas().sort_values(["terms", "label"])
    return fit_factorization_machine([np.frombuffer(t, np.int32) for t in found["terms"]], found["label"].to_numpy())


def toxicity_of(docs: DataFrame, text: Column | str, model: FactorizationMachine) -> Column:
    """Column with the probability that a text is toxic; null and empty texts
    get the score of a text without terms."""
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values, out = texts.tolist(), []
        for lo in range(0, len(values), 500):
            out.append(score_terms(shared.value, [term_buckets(t) for t in values[lo : lo + 500]]))
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return score(text)
