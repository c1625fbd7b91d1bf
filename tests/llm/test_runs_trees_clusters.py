"""Periodic runs, largest inner products and clusters against brute force, on small
made-up rows with nulls, ties, repeated rows and clashing column names."""

from __future__ import annotations

import random

import numpy as np
import pytest
from cardwatch.llm import bounded_kmeans, metric_tree, periodic_runs
from cardwatch.llm.queries import run_digests

DOCS = "doc_id long, text string, runs string"
VECTORS = "vec_id long, embedding array<double>, tree string, query string"


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by comparing all words."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _loops(seed: int) -> list[int]:
    pick, words = random.Random(seed), []
    for _ in range(pick.randint(0, 5)):
        some = [pick.randint(1, pick.choice([1, 2, 3, 30])) for _ in range(pick.randint(1, pick.choice([3, 20])))]
        words += (some * pick.randint(1, 9))[: pick.randint(1, 120)]
    return words


def test_cover_reaches_all_residues():
    assert {(a - b) % periodic_runs.COVER_PERIOD for a in periodic_runs.COVER for b in periodic_runs.COVER} == set(range(periodic_runs.COVER_PERIOD))


@pytest.mark.parametrize("seed", range(0, 600, 100))
def test_runs_match_brute_force(seed):
    documents = [_loops(seed + i) for i in range(100)]
    offsets = np.cumsum([0] + [len(d) for d in documents])
    got = list(zip(*(x.tolist() for x in periodic_runs.find_runs(np.array(sum(documents, []), np.int64), offsets)), strict=True))
    assert got == [(i, *run) for i, d in enumerate(documents) for run in _runs(d)]


def test_words_shared_by_neighbouring_documents_are_no_runs():
    for before in range(140):
        documents = [range(1000, 1000 + before), [7, 8, 9], range(20, 60), [7, 8, 9], range(300, 500)]
        offsets = np.cumsum([0] + [len(d) for d in documents])
        assert not len(periodic_runs.find_runs(np.concatenate([np.array(d, np.int64) for d in documents]), offsets)[0])


def test_common_extensions():
    words = np.array([*_loops(4), *_loops(5), *_loops(4), 99])
    a, b = np.triu_indices(len(words), 1)
    direct = [next(k for k in range(len(words)) if words[i + k] != words[j + k]) for i, j in zip(a, b, strict=True)]
    assert periodic_runs.CommonExtensions(words)(a, b).tolist() == direct


def test_collapsed_texts(spark):
    long = " ".join(map(str, range(200_000)))
    texts = ["\n a b  a b a b a b c ", "x " * 6, "x " * 5, None, "", " \t", "no\xa0break no\xa0break", long + " z" * 9, "x " * 6]
    rows = [(i % 8, t, "other") for i, t in enumerate(texts)]
    got = sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS)).collect())
    expected = [(0, 9, [(0, 8, 2)], "a b c"), (1, 6, [(0, 6, 1)], "x"), (2, 5, [], "x x x x x"), (3, 0, [], ""), (4, 0, [], ""), (5, 0, [], ""), (6, 2, [], "no\xa0break no\xa0break"), (7, 200_009, [(200_000, 9, 1)], long + " z")]
    assert got == sorted([*expected, (0, 6, [(0, 6, 1)], "x")])


def test_run_digests(spark):
    # Two runs of equal length: the first counts as the longest.
    rows = [(1, "a " * 8 + "- " + "b c " * 4, ""), (2, None, "")]
    got = [tuple(r)[:6] for r in run_digests(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()]
    assert got == [(1, 2, 0, 8, 1, 8000), (2, 0, None, None, None, None)]


def _products(vectors: dict, asked: list, k: int) -> list[tuple]:
    out = []
    for i in sorted(asked):
        best = sorted((-int(sum(a * b for a, b in zip(vectors[i], v, strict=False))), j) for j, v in vectors.items() if j != i)[:k]
        out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    return out


@pytest.mark.parametrize("tree_rows", [40, 5000])
def test_products_match_brute_force(spark, tree_rows):
    pick = np.random.default_rng(2)
    x = np.floor(40 * (pick.normal(size=(700, 8)) + 2 * pick.normal(size=(5, 8))[pick.integers(0, 5, 700)]) * pick.uniform(0.2, 2, (700, 1)))
    x[300:500] = x[7]  # a hot vector, with ties
    own = {i: v.tolist() for i, v in enumerate(x)} | {800: [0.0] * 8, 820: [3.0, 4.0], 840: []}
    odd = [(860, None), (861, [1.0, None]), (862, [float("nan")] * 8), (863, [float("inf")] * 8), (None, [1.0] * 8), (7, own[7])]
    vectors = spark.createDataFrame([(i, v, "a", "b") for i, v in [*own.items(), *odd]], VECTORS)
    got = metric_tree.largest_products(vectors, vectors.where("vec_id % 20 = 0"), k=5, tree_rows=tree_rows)
    assert sorted(map(tuple, got.collect())) == _products(own, [i for i in own if i % 20 == 0], 5)


def test_products_of_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0], "", ""), (1, [2.0], "", "")], VECTORS)
    assert sorted(map(tuple, metric_tree.largest_products(two, two).collect())) == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert metric_tree.largest_products(two.limit(0), two).count() == metric_tree.largest_products(two.limit(0), two.limit(0)).count() == 0


def test_search_skips_pages_by_stored_distances():
    pick = np.random.default_rng(6)
    x = np.floor(100 * (pick.normal(size=(2000, 4)) + 20 * pick.normal(size=(20, 4))[pick.integers(0, 20, 2000)]))
    length, pages = metric_tree.build_tree(np.arange(2000), x, page_size=32)
    opened = []

    class Watched(list):
        def __getitem__(self, i):
            opened.append(i)
            return super().__getitem__(i)

    ids, products = metric_tree.search_tree(length, Watched(pages), 0, x[0], 5)
    exact = x @ x[0]
    exact[0] = -np.inf
    assert products.tolist() == sorted(exact, reverse=True)[:5] and exact[ids].tolist() == products.tolist()
    assert len(opened) < len(pages) / 3


def _clusters(x: np.ndarray, centroids: np.ndarray, rounds: int):
    for i in range(rounds + 1):
        squares = ((x[:, None] - centroids) ** 2).sum(axis=2)
        own = squares.argmin(axis=1)
        if i < rounds:
            centroids = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    return own, squares.min(axis=1)


def test_clusters_match_brute_force(spark):
    pick = np.random.default_rng(3)
    x = pick.integers(-9, 9, (500, 3)) + 12 * pick.integers(0, 3, (500, 1))
    x[100:260] = x[5]
    start = np.concatenate([x[:6], x[5:6], [[900, 900, 900]]])  # a tie and one without vectors
    rows = [(i, [float(c) for c in v], i) for i, v in enumerate(x)]
    odd = [(600, None, 0), (601, [1.0, None, 2.0], 0), (602, [float("nan")] * 3, 0), (603, [1.0], 0)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<double>, cluster int")
    own, squares = _clusters(x, start, 5)
    got = bounded_kmeans.cluster_vectors(vectors, start, 5).orderBy("vec_id").collect()
    assert [r[:3] for r in map(tuple, got)] == list(zip(range(500), own.tolist(), squares.tolist(), strict=True))
    assert {r["inertia"] for r in got} == {squares.sum()}
    assert all(r["cluster_inertia"] == squares[own == r["cluster"]].sum() for r in got)


def test_clusters_of_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert bounded_kmeans.cluster_vectors(none, np.empty((0, 3)), 3).count() == bounded_kmeans.cluster_vectors(none, np.ones((2, 3)), 3).count() == 0


def test_bounds_skip_vectors_that_cannot_change():
    x = np.array([[0.0], [1.0], [100.0], [101.0]])
    state = [np.zeros(4, np.int32), np.full(4, -1, np.int32), np.zeros(4), np.zeros(4)]
    history = np.array([[[0.0], [100.0]], [[30.0], [100.0]], [[1.0], [100.0]]])
    assert len(bounded_kmeans.reassign(x, *state, history[:1])) == 4
    # The centroid moved away and back: only its total move counts.
    assert len(bounded_kmeans.reassign(x, *state, history)) == 0
    assert state[0].tolist() == [0, 0, 1, 1]
    assert len(bounded_kmeans.reassign(x, *state, np.concatenate([history, [[[150.0], [100.0]]]]))) == 4


def test_largest_digests_have_long_columns(spark):
    kinds = dict(run_digests(spark.createDataFrame([], DOCS)).dtypes)
    assert [kinds[c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == ["bigint"] * 5
