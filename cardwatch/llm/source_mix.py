"""Mix the sources of a corpus to target weights.

The words of each source, in document order, are packed into blocks of a fixed
length. The mix is a series of output shards with a fixed number of slots, each
slot holding one block. Multinomial draws, without replacement from what each
source still owes, say how many slots of a shard go to which source. A source
fills its slots in passes over its own blocks; each pass has its own
pseudorandom permutation of block numbers. Slots and blocks meet in an equi-join
on source and block number, so no source is ever gathered in one place.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import prepare_workers, release_memory
from cardwatch.operators.ordering import running_totals
from cardwatch.runtime import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
SHARD_SLOTS = 4096


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3) -> dict[str | None, float]:
    """Words that the mix should take from each source.

    Sources, in code-point order with null last, take the weights in turn and
    share the total size. A target stops at ``max_repeats`` times its source's
    size; what is left over is shared again by weight among the rest.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(order):
        rest = [s for s in order if s not in targets]
        left = sum(sizes.values()) - sum(targets.values())
        unit = left / sum(weight[s] for s in rest)
        full = [s for s in rest if weight[s] * unit > max_repeats * sizes[s]]
        targets |= {s: float(max_repeats * sizes[s]) for s in full} if full else {s: weight[s] * unit for s in rest}
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Image of ``index`` under a keyed pseudorandom permutation of
    ``range(size)``: a four-round Feistel network on the next even number of
    bits, applied again while the result is out of range."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(31)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _shard_plan(slots: np.ndarray, seed: int, shard_slots: int) -> list[tuple[int, int, int, int]]:
    """``(shard, source, first slot of the source, count)`` for each draw."""
    random, owed, rows, shard = np.random.default_rng(seed), slots.copy(), [], 0
    while owed.sum():
        n = int(min(shard_slots, owed.sum()))
        drawn = random.multivariate_hypergeometric(owed, n, method="marginals")
        rows += [(shard, int(s), int(slots[s] - owed[s]), int(drawn[s])) for s in np.flatnonzero(drawn)]
        owed, shard = owed - drawn, shard + 1
    return rows


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3, seed: int = 17, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which words of which document go where in the mix.

    One row per document and slot that takes words from it: ``doc_id,
    text_hash, start`` (position in its source), ``size, source_size, target,
    shard, slot, pass, first_word, words``. Documents that the mix does not use
    have one row with zero ``words``. Null texts have size 0 and a null source
    is a source of its own. The driver holds one number per source.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "sizes")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes, weights, max_repeats)
    order = list(targets)
    takes = np.array([min(round(targets[s]), int(max_repeats * sizes[s])) for s in order], np.int64)
    own = np.array([sizes[s] for s in order], np.int64)
    per_pass = -(-own // block_words)
    passes, rest = np.divmod(takes, np.maximum(own, 1))
    slots = passes * per_pass + -(-rest // block_words)

    schema = "number int, source string, source_size long, target double, per_pass long, last_slot long, last_words int"
    last = np.where(rest > 0, rest - (-(-rest // block_words) - 1) * block_words, 0)
    rows = [(i, s, int(own[i]), float(targets[s]), int(per_pass[i]), int(slots[i]) - 1 if rest[i] else -1, int(last[i])) for i, s in enumerate(order)]
    sources = F.broadcast(spark.createDataFrame(rows, schema))  # one row per source, from the driver

    named = sized.join(sources.select("number", F.col("source").alias("s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s"))).drop("s", "source")
    placed = running_totals(named, ["doc_id", "text_hash"], ["size"], ["number"], suffix="_end").withColumn("start", F.col("size_end") - F.col("size"))
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("size_end") - 1) / block_words)))
    pieces = placed.select("*", F.explode_outer(touched).alias("block"))
    offset = F.col("block") * block_words
    pieces = pieces.withColumn("piece_from", F.greatest("start", offset) - offset).withColumn("piece_to", F.least(F.col("size_end") - offset, F.lit(block_words)))

    @F.pandas_udf("long")
    def block_number(number: pd.Series, turn: pd.Series, index: pd.Series, full: pd.Series) -> pd.Series:
        # The last, shorter block of a source closes every pass.
        out, inner = index.to_numpy().copy(), (index < full).to_numpy()
        key = (number.to_numpy().astype(np.int64) * 1_000_003 + turn.to_numpy()) ^ seed
        out[inner] = permuted(out[inner], full.to_numpy()[inner], key[inner])
        return pd.Series(out)

    shard_rows = _shard_plan(slots, seed, SHARD_SLOTS) or [(0, -1, 0, 0)]
    shards = spark.createDataFrame(shard_rows, "shard int, number int, first long, n int").where("n > 0")
    wanted = shards.join(sources, "number").select("*", F.posexplode(F.expr("sequence(first, first + n - 1)")).alias("in_source", "own_slot"))
    wanted = wanted.withColumn("pass", F.expr("own_slot div per_pass")).withColumn("index", F.expr("own_slot % per_pass"))
    wanted = wanted.select(
        "number", "shard", F.concat("number", F.lit("-"), "own_slot").alias("slot"), "pass",
        block_number("number", "pass", "index", F.floor(F.col("source_size") / block_words)).alias("block"),
        F.when(F.col("own_slot") == F.col("last_slot"), F.col("last_words")).otherwise(block_words).alias("block_limit"),
    )
    joined = pieces.join(wanted, ["number", "block"], "left")
    words = F.when(F.col("block_limit").isNotNull(), F.greatest(F.least("piece_to", "block_limit") - F.col("piece_from"), F.lit(0)))
    return joined.select(
        "doc_id", "text_hash", "number", "start", "size", "source_size", "target", "shard", "slot", "pass",
        (F.col("piece_from") + offset - F.col("start")).alias("first_word"), F.coalesce(words, F.lit(0)).cast("long").alias("words"),
    )


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs``:
    its words, those of its source, the source's target and the words of the
    document that the mix takes, repeats counted."""
    by_row = draw_mix(docs, **options).groupBy("number", "start", "doc_id", "text_hash", "size", "source_size", "target")
    taken = by_row.agg(F.sum("words").alias("taken"), F.count(F.when(F.col("size") == 0, 1)).alias("copies"))
    # Empty documents share a position; each keeps its row.
    repeated = taken.select("*", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
    return repeated.select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document appears once for each pass that takes words from it. Its text is
    whole where the pass takes all of it, else the taken stretches, one per
    line; ``n_chars``, if there, is counted anew. Documents that the mix does not
    use are left out.
    """
    prepare_workers(docs.sparkSession)
    takes = draw_mix(docs, **options).where("words > 0")
    takes = takes.groupBy("doc_id", "text_hash", "number", "start", "pass", "size").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("stretches"), F.sum("words").alias("n"))
    takes = takes.groupBy("doc_id", "text_hash").agg(F.collect_list(F.when(F.col("n") < F.col("size"), F.col("stretches")).otherwise(F.array().cast("array<struct<first_word:long,words:long>>"))).alias("mix_takes"))

    @F.pandas_udf("string")
    def stretches_of(texts: pd.Series, stretches: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, stretches, strict=True):
            if len(own):
                words = [m.span() for m in re.finditer(WORD, text)]
                text = "\n".join(text[words[x["first_word"]][0] : words[x["first_word"] + x["words"] - 1][1]] for x in own)
            out.append(text)
        release_memory()
        return pd.Series(out, dtype="object")

    # As one struct, the columns of docs can't clash with those of the mix. Exact
    # copies of a row share one list of takes.
    single = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash")).dropDuplicates(["own_id", "own_hash"])
    joined = single.join(takes, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")))
    mixed = joined.select("row", F.explode("mix_takes").alias("stretches")).select("row", stretches_of("row.text", "stretches").alias("mixed"))
    new = {"text": F.col("mixed")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("mixed").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
