"""Nearest neighbours by cosine over rotated binary codes.

A rotation learned on a sample turns each vector into a code of up to 64 bits.
Codes are cut into bytes and each byte has an index. Two codes within a radius
must be near in at least one byte, so probing the index of every byte for all
near values finds every code within the radius; these are then ranked by the
cosine of the original vectors.

Rows are held in blocks, each with its own index, and the queries in blocks meet
them all, so that no executor holds all rows or all queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.batches import prepare_workers
from cardwatch.runtime import stored

BLOCK_ROWS = 4096
QUERY_ROWS = 2048
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Codes:
    """``rotation`` has one column per bit; ``radius`` is the distance within
    which nearest neighbours were found in the sample."""

    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes."""
        return np.packbits(vectors @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, turns: int = 30, coverage: float = 0.98, seed: int = 5) -> Codes:
    """Rotate the main directions of the sample so that signs lose as little as
    possible, and take the radius that covers the share ``coverage`` of the true
    neighbours of up to 500 sample vectors."""
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    bits = min(64, units.shape[1])
    _, _, directions = np.linalg.svd(units.T @ units)
    main = directions[:bits].T
    projected = units @ main
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    codes = Codes(main @ turn, bits)
    packed, some = codes.encode(units), np.arange(min(500, len(units)))
    nearness = units[some] @ units.T
    nearness[some, some] = -np.inf
    nearest = np.argsort(-nearness, axis=1)[:, : max(1, min(k, len(units) - 1))]
    distances = np.bitwise_count(packed[some][:, None] ^ packed[nearest]).sum(axis=2)
    return Codes(codes.rotation, int(np.quantile(distances, coverage, method="higher")))


def probe(codes: np.ndarray, queries: np.ndarray, radius: int):
    """For each query code, the positions of all ``codes`` within the radius."""
    parts = codes.shape[1]
    # The reaches of the bytes, each plus one, add up to the radius plus one: if
    # every byte were beyond its reach, the whole code would be too.
    reach = [(radius + 1) // parts - 1 + (i < (radius + 1) % parts) for i in range(parts)]
    index = [(BYTE_DISTANCE <= r)[:, codes[:, i]] if r >= 0 else None for i, r in enumerate(reach)]
    for query in queries:
        met = np.zeros(len(codes), bool)
        for lists, value in zip(index, query, strict=True):
            if lists is not None:
                met |= lists[value]
        at = np.flatnonzero(met)
        yield at[np.bitwise_count(codes[at] ^ query).sum(axis=1) <= radius]


def _usable(vectors: DataFrame, dimensions: int | None) -> DataFrame:
    """Rows with an id and a finite vector that is not zero."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(embedding, x -> x <> 0)"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(f"vec_id is not null and {finite}")
    return rows if dimensions is None else rows.where(F.size("embedding") == dimensions)


def _search(rows: DataFrame, queries: DataFrame, codes: Codes, radius: int, k: int) -> DataFrame:
    """``key, vec_id, score`` of the ``k`` nearest of ``rows`` within the radius of
    each query (``key, embedding``)."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(codes)
    n_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    blocks = queries.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("query_block")).agg(F.collect_list("key").alias("keys"), F.flatten(F.collect_list("embedding")).alias("query_values"))

    def pack(frames):
        for frame in frames:
            for lo in range(0, len(frame), BLOCK_ROWS):
                part = frame.iloc[lo : lo + BLOCK_ROWS]
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "values": [np.stack(part["embedding"]).tobytes()]})

    def search(frames):
        for frame in frames:
            for ids, values, keys, query_values in zip(frame["ids"], frame["values"], frame["keys"], frame["query_values"], strict=True):
                ids = np.frombuffer(ids, np.int64)
                vectors, wanted = np.frombuffer(values).reshape(len(ids), -1), np.asarray(query_values).reshape(len(keys), -1)
                lengths, out = np.sqrt((vectors**2).sum(axis=1)), []
                for key, query, near in zip(keys, wanted, probe(shared.value.encode(vectors), shared.value.encode(wanted), radius), strict=True):
                    scores = (vectors[near] @ query) / (lengths[near] * np.sqrt((query**2).sum()))
                    best = np.lexsort((ids[near], -scores))[:k]
                    out.append(pd.DataFrame({"key": key, "vec_id": ids[near][best], "score": scores[best]}))
                yield pd.concat(out)

    packed = rows.mapInPandas(pack, "ids binary, values binary").select("*", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("query_block"))
    found = packed.join(blocks, "query_block").drop("query_block").mapInPandas(search, "key string, vec_id long, score double")
    return _best(found, "key", k)


def _best(found: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, sample_rows: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors nearest to each query
    by cosine, without the query's own row; ties go to the smaller ``vec_id``.

    Both tables have ``vec_id, embedding``. Vectors that are null, zero or not
    finite take no part, nor do those with another number of dimensions than
    most. Codes are learned on about ``sample_rows`` rows. Queries that find fewer
    than ``k`` rows within the radius search all rows.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    usual = _usable(vectors, None).groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = _usable(vectors, usual["d"]).distinct(), _usable(queries, usual["d"]).distinct()
    # Of identical vectors only the first k + 1 can be among anyone's nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    total = rows.count()
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(min(1.0, sample_rows / total) * 1_000_000))
    sample = chosen.select("embedding").toPandas()["embedding"]
    codes = learn_codes(np.stack(sample if len(sample) else [np.ones(usual["d"])]), k)

    # Identical queries are searched once.
    asked = stored(asked.withColumn("key", F.concat_ws("-", F.xxhash64("embedding"), F.hash("embedding"))), "queries")
    distinct = asked.groupBy("key").agg(F.first("embedding").alias("embedding"))
    found = stored(_search(rows, distinct, codes, codes.radius, k + 1), "near")
    short = stored(distinct.join(found.groupBy("key").count().where(F.col("count") >= min(k + 1, total)), "key", "left_anti"), "short")
    if not short.isEmpty():
        wide = _search(rows, short, codes, 8 * codes.encode(np.ones((1, usual["d"]))).shape[1], k + 1)
        found = found.join(short, "key", "left_anti").unionByName(wide)
    own = asked.select("key", F.col("vec_id").alias("query_id")).join(found.drop("rank"), "key").where("vec_id <> query_id")
    return _best(own, "query_id", k).select("query_id", "rank", "vec_id", "score")
