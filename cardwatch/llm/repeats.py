"""Remove passages that already occurred earlier in a corpus.

A byte goes if a string of ``length`` bytes around it also starts at an earlier
place. Every such string is named by the smallest hash among its 32-byte parts,
so equal strings have equal names wherever they lie. Strings that lie next to
each other mostly share a name and form a *run* of some 35 strings; only names
that occur more than once can matter.

Where whole runs are equal, all but the first go. Where runs of one name differ,
as at the edges of a copied passage, their texts are gathered in shards. Each
shard builds a suffix array by Larsson-Sadakane refinement and Kasai's common
prefixes, which show the equal strings. A name with too many runs for one shard
is spread over several; their strings are then merged by binary search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import bounded_slices, prepare_workers
from cardwatch.runtime import stored

LENGTH = 100
PART = 32
SLICE_BYTES = 250_000
SHARD_RUNS = 15_000
MERGE_ROWS = 100_000
NO_ID = -(1 << 63)
FILTER_BITS, FILTER_PART = 1 << 28, 1 << 20
ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def part_hashes(data: bytes) -> np.ndarray:
    """Hash of the 32 bytes from each position on."""
    h = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * ODD[0]
    h ^= h >> np.uint64(32)
    for width in (8, 16):
        h = h[:-width] * ODD[1] + h[width:] * ODD[2]
        h ^= h >> np.uint64(29)
    return h * ODD[3]


def string_hashes(parts: np.ndarray, at: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Hash of the ``length`` bytes from each of the positions ``at`` on."""
    out = np.zeros(len(at), np.uint64)
    for offset in [*range(0, length - PART, PART), length - PART]:
        out = (out ^ parts[at + offset]) * ODD[4]
        out ^= out >> np.uint64(31)
    return out


def find_runs(texts: list[bytes], length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one name: text number, ``start`` and
    number ``n`` of strings, ``name``, and ``content``, a hash of all bytes that
    the run covers. Long runs are cut into pieces. ``loops`` marks a run whose
    name occurs in it more than once: only there can equal strings lie in the
    same run."""
    reach = length - PART + 1
    data = b"".join(texts) + bytes(PART + reach)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate(([0], ends[:-1])) if len(texts) else ends
    parts = part_hashes(data)
    # Smallest hash of each stretch of ``reach`` parts, from running minima to
    # the end of one block and from the start of the next.
    n = len(parts) - reach + 1
    blocks = np.concatenate([parts, np.zeros(-len(parts) % reach, np.uint64)]).reshape(-1, reach)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    names = np.minimum(to_end, np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1 : reach - 1 + n])

    edges = np.zeros(n + 1, np.int32)
    full = ends - starts >= length
    np.add.at(edges, starts[full], 1)
    np.add.at(edges, ends[full] - length + 1, -1)
    inside = np.cumsum(edges[:n]) > 0
    opens = np.ones(n, bool)
    opens[1:] = (names[1:] != names[:-1]) | (inside[1:] != inside[:-1])
    opens[starts[starts < n]] = True
    at = np.flatnonzero(opens)
    size = np.diff(np.append(at, n))
    at, size = at[inside[at]], size[inside[at]]
    pieces = -(-size // reach)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = np.repeat(at, pieces) + within * reach
    size = np.minimum(np.repeat(size, pieces) - within * reach, reach)
    span = 2 * reach - 1
    around = np.lib.stride_tricks.sliding_window_view(np.append(parts, np.zeros(span, np.uint64)), span)[at] == names[at, None]
    loops = (around & (np.arange(span) < size[:, None] + reach - 1)).sum(axis=1) > 1
    content = (string_hashes(parts, at, length) * ODD[1] ^ string_hashes(parts, at + size - 1, length)) * ODD[2] + size.astype(np.uint64)
    text = np.searchsorted(ends, at, side="right")
    return {"text": text, "start": at - starts[text], "n": size, "name": names[at], "content": content, "loops": loops}


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes and the rank of each. Groups of suffixes that are equal so
    far are refined by the ranks of what follows, twice as far each time;
    finished ones are left alone."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).tobytes()
    head = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(head, kind="stable")
    slots, depth, ranks = np.arange(n), 8, np.empty(n, np.int64)
    keys = head[order]
    while True:
        # ``slots`` of the order hold the suffixes at work, sorted by ``keys``. A
        # group's rank is its first slot.
        first = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
        ranks[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        alone = first & np.append(first[1:], True)[: len(first)]
        slots = slots[~alone]
        if not len(slots):
            return order, ranks
        members = order[slots]
        beyond = members + depth
        # A suffix that ends here comes before those that go on, the shortest first.
        follow = np.where(beyond < n, ranks[np.minimum(beyond, n - 1)] + depth + 1, n - members)
        keys = (ranks[members].astype(np.uint64) << np.uint64(32)) | follow.astype(np.uint64)
        turn = np.argsort(keys, kind="stable")
        order[slots], keys = members[turn], keys[turn]
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, ranks: np.ndarray, most: int, lanes: int = 4096) -> np.ndarray:
    """Bytes that each suffix of the order shares with the one before it, up to
    ``most``. Kasai's method: going through the text, the shared length falls by
    one at most from one position to the next. Many stretches of the text are
    gone through side by side."""
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    step = -(-n // lanes)
    at = np.arange(0, n, step)
    stop = np.minimum(at + step, n)
    shared, out = np.zeros(len(at), np.int64), np.zeros(n, np.int64)
    padded = np.append(data.astype(np.int16), -1)
    while len(at):
        other = before[at]
        here, there = np.minimum(at + shared, n), np.minimum(other + shared, n)
        more = (other >= 0) & (shared < most) & (padded[here] == padded[there]) & (here < n) & (there < n)
        shared[more] += 1
        done = ~more
        out[at[done]] = np.where(other[done] >= 0, shared[done], 0)
        shared[done] = np.maximum(out[at[done]] - 1, 0)
        at = at + done
        left = at < stop
        if not left.all():
            at, stop, shared = at[left], stop[left], shared[left]
    return out[order]


def repeated_strings(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes also start earlier,
    in the same text or one before it."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not len(data):
        return [np.zeros(0, bool) for _ in texts]
    order, ranks = suffix_array(data)
    equal = common_prefixes(data, order, ranks, length) >= length
    ends = np.cumsum(sizes)
    whole = np.arange(len(data)) + length <= np.repeat(ends, sizes)
    groups = np.flatnonzero(~equal)
    first = np.minimum.reduceat(np.where(whole[order], order, len(data)), groups)
    repeated = np.empty(len(data), bool)
    repeated[order] = order > np.repeat(first, np.diff(np.append(groups, len(data))))
    return [repeated[end - size : max(end - length + 1, end - size)] for end, size in zip(ends, sizes, strict=True)]


def stretches(mask: np.ndarray) -> list[tuple[int, int]]:
    """First and last position + 1 of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _slices(frame: pd.DataFrame):
    texts = [_bytes(t) for t in frame["text"]]
    for lo, hi in bounded_slices([len(t) for t in texts], SLICE_BYTES):
        yield frame["doc_id"].to_numpy()[lo:hi], texts[lo:hi]


def _shared_names(docs: DataFrame, length: int) -> np.ndarray:
    """Bit array with the lowest bits of all names that occur more than once. Its
    size is fixed; the fuller it is, the more single names pass as well, which
    costs time but changes no result."""

    def names(frames):
        for frame in frames:
            for _, texts in _slices(frame):
                runs = find_runs(texts, length)
                found, n = np.unique(np.concatenate([runs["name"], runs["name"][runs["loops"]]]).view(np.int64), return_counts=True)
                yield pd.DataFrame({"name": found, "n": n})

    def bits(frame: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(FILTER_PART, np.uint8)
        found[frame["name"].to_numpy() & (FILTER_PART - 1)] = 1
        return pd.DataFrame({"part": [(int(frame["name"].iloc[0]) & (FILTER_BITS - 1)) // FILTER_PART], "bits": [np.packbits(found).tobytes()]})

    shared = docs.mapInPandas(names, "name long, n int").groupBy("name").agg(F.sum("n").alias("n")).where("n > 1").select("name")
    parts = shared.groupBy(F.col("name").bitwiseAND(F.lit(FILTER_BITS - FILTER_PART))).applyInPandas(bits, "part int, bits binary")
    found = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), np.uint8)
    for row in parts.toLocalIterator():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _contested(firsts: DataFrame, texts: DataFrame, length: int, shard_runs: int) -> DataFrame:
    """Strings of runs that share a name but not their content: ``doc_id, start,
    n`` of those that also start earlier."""
    names = firsts.groupBy("name").agg(F.count(F.lit(1)).alias("runs"), F.max("loops").alias("loops")).where("runs > 1 or loops")
    runs = stored(firsts.join(names.select("name", "runs"), "name"), "contested")
    total, strings = runs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("runs") > shard_runs, F.col("n"))), F.lit(0))).first()
    shards, merges = max(1, -(-total // shard_runs)), max(1, -(-(strings + total) // MERGE_ROWS))
    parts = F.ceil(F.col("runs") / shard_runs)
    runs = runs.withColumn("shard", F.pmod(F.xxhash64("name", F.when(parts > 1, F.pmod(F.xxhash64("doc_id", "start"), parts))), F.lit(shards))).withColumn("split", parts > 1)
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "name", "shard", "split")).alias("runs"))

    def cut(frames):
        for frame in frames:
            rows = [(i, r["start"], r["n"], r["name"], r["shard"], r["split"], data[r["start"] : r["start"] + r["n"] + length - 1]) for i, text, own in zip(frame["doc_id"], frame["text"], frame["runs"], strict=True) for data in [_bytes(text)] for r in own]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n", "name", "shard", "split", "part"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "start"])
        rows = []
        for doc_id, start, name, split, part, repeated in zip(frame["doc_id"], frame["start"], frame["name"], frame["split"], frame["part"], repeated_strings(frame["part"].tolist(), length), strict=True):
            rows += [(doc_id, start + a, b - a, None, None) for a, b in stretches(repeated)]
            if split:  # the first ones here may have earlier ones in other shards
                at = np.flatnonzero(~repeated)
                rows += [(doc_id, start + a, 1, name, h) for a, h in zip(at.tolist(), string_hashes(part_hashes(part + bytes(8)), at, length).view(np.int64).tolist(), strict=True)]
        out = pd.DataFrame(rows, columns=["doc_id", "start", "n", "name", "string"])
        return out.astype({"name": "Int64", "string": "Int64"})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        known, frame = frame[frame["name"].isna()], frame[frame["name"].notna()].sort_values(["string", "name", "doc_id", "start"])
        keys = frame[["string", "name"]].to_numpy(np.int64)
        number = np.cumsum(np.append(0, (keys[1:] != keys[:-1]).any(axis=1)))[: len(keys)]
        later = np.searchsorted(number, number) < np.arange(len(number))
        return pd.concat([known, frame[later]])[["doc_id", "start", "n"]]

    pieces = texts.join(wanted, "doc_id").mapInPandas(cut, "doc_id long, start int, n int, name long, shard long, split boolean, part binary")
    found = pieces.groupBy("shard").applyInPandas(compare, "doc_id long, start int, n int, name long, string long")
    return found.groupBy(F.pmod(F.coalesce("string", F.xxhash64("doc_id")), F.lit(merges))).applyInPandas(merge, "doc_id long, start int, n int")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts by an id that is never null. Joins on it need no filter of their own,
    so that all of them read the same shuffled texts."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def find_repeats(docs: DataFrame, length: int = LENGTH, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """``doc_id, start, n``: the strings of ``length`` bytes starting at ``start`` and
    the ``n - 1`` places after it also start earlier, in the same document or in
    one with a smaller ``doc_id``. ``doc_id`` is unique; rows without it and null
    texts take no part."""
    spark = docs.sparkSession
    prepare_workers(spark)
    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    shared = spark.sparkContext.broadcast(_shared_names(known, length))

    def runs(frames):
        known = shared.value
        for frame in frames:
            for doc_ids, part in _slices(frame):
                found = find_runs(part, length)
                low = (found["name"] & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                keep = known[low >> 3] >> (7 - (low & 7)) & 1 > 0
                found = {k: v[keep] for k, v in found.items()}
                yield pd.DataFrame({"name": found["name"].view(np.int64), "content": found["content"].view(np.int64), "doc_id": doc_ids[found["text"]], "start": found["start"], "n": found["n"], "loops": found["loops"]})

    copies = stored(known.mapInPandas(runs, "name long, content long, doc_id long, start int, n int, loops boolean"), "runs")
    firsts = copies.groupBy("name", "content").agg(F.min(F.struct("doc_id", "start", "n", "loops")).alias("first"))
    firsts = stored(firsts.select("name", "content", "first.*"), "firsts")
    earlier = firsts.select("name", "content", F.col("doc_id").alias("first_doc"), F.col("start").alias("first_start"))
    later = copies.join(earlier, ["name", "content"]).where("doc_id <> first_doc or start <> first_start").select("doc_id", "start", "n")
    return later.unionByName(_contested(firsts.drop("content"), _keyed(docs), length, shard_runs))


def remove_repeats(docs: DataFrame, length: int = LENGTH, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for each row of
    ``docs``: its size in UTF-8, the bytes that repeat an earlier passage and the
    runs they form, and what remains, with its digest. Null texts are empty."""
    found = find_repeats(docs, length, shard_runs).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def keep(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, n in zip(texts, starts, sizes, strict=True):
            data, spans = _bytes(text), []
            if own is not None:
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, own, 1)
                np.add.at(edges, np.asarray(own) + n + length - 1, -1)
                spans = stretches(np.cumsum(edges[:-1]) > 0)
            kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(data)], strict=True))
            rows.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = _keyed(docs).join(found, "doc_id", "left")
    return joined.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), keep("text", "starts", "sizes").alias("r")).select("doc_id", "r.*")
