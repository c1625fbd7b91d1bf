"""Largest inner products, found exactly by best-first search of M-trees.

Inner products are turned into distances: with one more component all vectors of a
tree get the same length, and then the nearest ones have the largest products. The
distances obey the triangle inequality, so that stored ones rule out others.

A tree has pages of at most ``PAGE`` entries. Each entry keeps its distance to the
page's centre; in inner pages it stands for another page and keeps the radius that
covers all below it. A search opens the page that can hold the best product first
and ends when no page can better what it has. Entries whose stored distances already
rule them out are skipped without computing a product.

Nearby vectors share a tree of bounded size. Trees lie in a table, one row per page,
and queries stream past the tree that a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.batches import prepare_workers
from cardwatch.runtime import stored

PAGE = 128
TREE_ROWS = 4096
# Vectors that reach the driver: they centre the regions and give each query a
# product to start from.
SAMPLE_ROWS = 2048
# Below this length, products of whole numbers are exact in double precision.
LONGEST = 2.0**26

PAGES = "tree int, page int, length double, leaf boolean, entries array<long>, to_centre array<double>, radii array<double>, vectors array<double>"


@dataclass
class Page:
    """``entries`` are vector ids in a leaf and page numbers elsewhere."""

    leaf: bool
    entries: np.ndarray
    to_centre: np.ndarray
    radii: np.ndarray
    vectors: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE) -> tuple[float, list[Page]]:
    """Common length and pages of a tree. Page 0 is the root; its centre is the
    first vector."""
    squares = (vectors**2).sum(axis=1)
    longest = squares.max(initial=0)
    rest = np.sqrt(longest - squares)
    pages: list[Page | None] = []

    def distances(rows, centre):
        products = vectors[rows] @ vectors[centre].T + np.multiply.outer(rest[rows], rest[centre])
        return np.sqrt(np.maximum(2 * (longest - products), 0))

    def grow(rows: np.ndarray, centre: int) -> tuple[int, float]:
        own, number = distances(rows, centre), len(pages)
        pages.append(None)
        if len(rows) <= page_size:
            pages[number] = Page(True, ids[rows], own, np.zeros(len(rows)), vectors[rows])
            return number, own.max(initial=0)
        ways = min(page_size, -(-2 * len(rows) // page_size))
        centres = rows[np.linspace(0, len(rows) - 1, ways).astype(np.int64)]
        nearest = distances(rows, centres).argmin(axis=1)
        if (nearest == nearest[0]).all():  # all centres are alike
            nearest = np.arange(len(rows)) * ways // len(rows)
        used = np.unique(nearest)
        children = [grow(rows[nearest == i], centres[i]) for i in used]
        pages[number] = Page(False, np.array([c[0] for c in children]), distances(centres[used], centre), np.array([c[1] for c in children]), vectors[centres[used]])
        return number, own.max(initial=0)

    grow(np.arange(len(ids)), 0)
    return float(np.sqrt(longest)), pages


def search_tree(length: float, pages: list[Page], own_id: int, query: np.ndarray, k: int, least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the ``k`` largest products with ``query`` that are at
    least ``least``, largest first, ties by id. ``own_id`` itself is left out."""
    square = query @ query
    total = square + length**2
    # More than rounding can add to a computed distance.
    slack = np.sqrt((len(query) + 8) * total * 2.0**-46)
    ids, products = np.empty(0, np.int64), np.empty(0)

    def reach():
        bound = max(least, products[k - 1]) if len(products) >= k else least
        return np.sqrt(max(total - 2 * bound, 0)) + slack

    root = pages[0]
    # Only the root's distance to its centre isn't known from a page above.
    queue, farthest = [(0.0, 0, None)], reach()
    while queue:
        lowest, number, distance = heappop(queue)
        if lowest > farthest:
            break
        page = root if number == 0 else pages[number]
        open_ = slice(None) if distance is None else np.flatnonzero(np.abs(distance - page.to_centre) - page.radii <= farthest)
        entries, found = page.entries[open_], page.vectors[open_] @ query
        if page.leaf:
            good = (found >= (products[k - 1] if len(products) >= k else least)) & (entries != own_id)
            if good.any():
                ids, products = np.concatenate([ids, entries[good]]), np.concatenate([products, found[good]])
                best = np.lexsort((ids, -products))[:k]
                ids, products = ids[best], products[best]
                farthest = reach()
            continue
        away = np.sqrt(np.maximum(total - 2 * found, 0))
        nearest = np.maximum(away - page.radii[open_], 0)
        for i in np.flatnonzero(nearest <= farthest):
            heappush(queue, (nearest[i], int(entries[i]), away[i]))
    return ids, products


def _usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """One row per id with a finite vector, filled up with zeros to ``size``."""
    finite = "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(finite)
    if size is None:
        return rows
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("embedding")))
    short = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x) < LONGEST**2
    return rows.where(short).groupBy("vec_id").agg(F.min(filled).alias("embedding"))


def _planted(rows: DataFrame, centres: np.ndarray, tree_rows: int) -> tuple[DataFrame, int]:
    """Pages of trees over ``vec_id, embedding``, and the number of trees. Each
    vector goes to its nearest centre; centres with many vectors get several trees."""
    squares = (centres**2).sum(axis=1)

    def to_region(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(region=(squares - 2 * np.stack(frame["embedding"]) @ centres.T).argmin(axis=1))

    placed = stored(rows.mapInPandas(to_region, "vec_id long, embedding array<double>, region int"), "regions")
    # One row per centre, of which there are at most SAMPLE_ROWS.
    sizes = {r["region"]: -(-r["count"] // tree_rows) for r in placed.groupBy("region").count().collect()}
    firsts = np.cumsum([0] + [sizes.get(i, 0) for i in range(len(centres))]).tolist()
    first, trees = F.lit(firsts)[F.col("region")], F.lit(firsts)[F.col("region") + 1] - F.lit(firsts)[F.col("region")]
    numbered = placed.select("vec_id", "embedding", (first + F.pmod(F.xxhash64("vec_id"), trees)).cast("int").alias("tree"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        length, pages = build_tree(frame["vec_id"].to_numpy(), np.stack(frame["embedding"]))
        columns = {name: [getattr(p, name) for p in pages] for name in ("leaf", "entries", "to_centre", "radii")}
        return pd.DataFrame({"tree": frame["tree"].iloc[0], "page": range(len(pages)), "length": length, **columns, "vectors": [p.vectors.ravel() for p in pages]})

    return stored(numbered.groupBy("tree").applyInPandas(build, PAGES), "pages"), firsts[-1]


def _searched(pages: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the best of each tree for the queries sent to
    it. A task holds one tree at a time, while queries pass in batches."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, length, tree = None, 0.0, []
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                if row.tree != current:
                    current, tree = row.tree, []
                if pd.isna(row.query_id):
                    length = row.length
                    tree.append(Page(row.leaf, row.entries, row.to_centre, row.radii, row.vectors.reshape(len(row.entries), -1)))
                else:
                    ids, products = search_tree(length, tree, row.query_id, row.query, k, row.least)
                    found.append((np.full(len(ids), row.query_id, np.int64), ids, products.astype(np.int64)))
            if found:
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    both = pages.unionByName(queries, allowMissingColumns=True)
    streamed = both.repartition("tree").sortWithinPartitions("tree", F.col("query_id").asc_nulls_first(), "page")
    return streamed.mapInPandas(search, "query_id long, vec_id long, score long")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors with the largest inner
    product with each query, without the query's own row; ties go to the smaller
    ``vec_id``.

    Both tables have ``vec_id, embedding`` with whole numbers as components; other
    columns are ignored. Vectors that are null, hold a null or non-finite component or
    are ``LONGEST`` or longer take no part. A shorter vector counts as ending in
    zeros. Of rows with the same ``vec_id`` the one with the smallest vector counts.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    size = _usable(vectors).unionByName(_usable(queries)).agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Of identical vectors only the first k + 1 can be among anyone's best.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = stored(_usable(vectors, size).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known_ids, known = sample["vec_id"].to_numpy(), np.stack(sample["embedding"])
    pages, trees = _planted(rows, known[: -(-rows.count() // tree_rows)], tree_rows)

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                products = np.stack(frame["query"]) @ known.T
                products[frame["query_id"].to_numpy()[:, None] == known_ids] = -np.inf
                least = np.sort(products, axis=1)[:, -k] if len(known) >= k else -np.inf
                yield frame.assign(least=least)

    asked = _usable(queries, size).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    asked = asked.mapInPandas(start, "query_id long, query array<double>, least double")
    sent = asked.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = _searched(pages, sent, k).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
