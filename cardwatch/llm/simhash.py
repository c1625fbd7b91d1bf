"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Fingerprints within a few bits of each other agree on most of their segments.
Those that agree on the same segments meet in one bucket. There a table of
distances to reference fingerprints (pivots) discards pairs: two fingerprints
cannot be nearer to each other than their distances to a pivot differ. Only the
rest are compared bit by bit, and only as many links as connect them are kept.
"""

from __future__ import annotations

from itertools import combinations
from math import log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import prepare_workers, release_memory
from cardwatch.operators.graph import connected_components
from cardwatch.runtime import stored

SEED = 42
PIVOTS = np.random.default_rng(11).integers(0, 2**64, 16, dtype=np.uint64)
# Buckets above this size are dealt out anew by longer keys.
BUCKET_ROWS = 20_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the lower-cased word shingles of a text, repeats included. A
    text with fewer words is one shingle; one without words gives zero."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(parts) <= words:
        return digest(b" ".join(parts), SEED)
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = [0, *(ends[:-words] + 1).tolist()]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1 :].tolist(), strict=True)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_of(text: Column | str, words: int = 4) -> Column:
    """Column with the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, words) for t in texts.tolist()], np.uint64).view(np.int64)
        release_memory()
        return pd.Series(prints)

    return compute(text)


def spanning_links(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all fingerprints of a bucket that are
    linked at ``max_bits`` or fewer differing bits.

    Every fingerprint is compared with those not yet reached, so that a dense
    group costs about one comparison per member and gives one link each.
    """
    table = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    links, rest, reached = [], np.arange(len(fingerprints)), []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        at = reached.pop()
        near = np.abs(table[rest] - table[at]).max(axis=1, initial=0) <= max_bits
        near[near] = np.bitwise_count(fingerprints[rest[near]] ^ fingerprints[at]) <= max_bits
        found = rest[near].tolist()
        links += [(at, x) for x in found]
        reached += found
        rest = rest[~near]
    return links


def _keys(nodes: DataFrame, segments: int, max_bits: int) -> DataFrame:
    """A row for each choice of segments on which two fingerprints must agree:
    of ``segments`` segments, at most ``max_bits`` differ."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(c) - (1 << 64 if sum(c) >> 63 else 0) for c in combinations(parts, segments - max_bits)]
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("agreed")) for i, m in enumerate(masks)])
    return nodes.select("node", "fp", F.explode(choices).alias("key")).select("node", "fp", "key.*")


def near_links(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``node, fp``)
    within ``max_bits`` bits of each other."""
    prepare_workers(nodes.sparkSession)

    def search(frames):
        for frame in frames:
            pairs = []
            for ids, fps in zip(frame["nodes"], frame["fps"], strict=True):
                pairs += [(ids[i], ids[j]) for i, j in spanning_links(np.asarray(fps, np.int64).view(np.uint64), max_bits)]
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    # Keys long enough for few chance meetings among this many fingerprints.
    n = max(nodes.count(), 2)
    segments = max_bits + 2
    while 64 * (segments - max_bits) / segments < log2(n) + 2 and segments < 4 * max_bits:
        segments += 1
    links = None
    while True:
        keyed = _keys(nodes, segments, max_bits)
        shared = stored(keyed.groupBy("choice", "agreed").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
        last = segments >= 4 * max(max_bits, 1)  # three quarters of the bits agree: 65,536 members at most
        members = keyed.join(shared if last else shared.where(F.col("n") <= BUCKET_ROWS), ["choice", "agreed"])
        buckets = members.groupBy("choice", "agreed").agg(F.collect_list(F.struct("node", "fp")).alias("m")).select(F.col("m.node").alias("nodes"), F.col("m.fp").alias("fps"))
        found = buckets.mapInPandas(search, "a long, b long")
        links = found if links is None else links.unionByName(found)
        large = shared.where(F.col("n") > BUCKET_ROWS)
        if last or large.isEmpty():
            return links.distinct()
        nodes = stored(keyed.join(large, ["choice", "agreed"], "left_semi").select("node", "fp").distinct(), "large")
        segments = min(segments + 3, 4 * max_bits)


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` or fewer bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null texts and texts without words have fingerprint zero and are linked like
    any other. Rows without a ``doc_id`` keep their fingerprint and take the
    component of their copies, if any.
    """
    prepare_workers(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprint_of("text", words).alias("fp")), "fingerprints")
    nodes = stored(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    components = connected_components(near_links(nodes, max_bits), "a", "b")
    known = nodes.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(known, "fp", "left").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
