"""Token ids of a corpus in compressed byte planes.

Documents are encoded in ascending ``doc_id`` order. The ids are cut into blocks
of a fixed size; each block is transposed, so that the lowest bytes of all its
ids lie together, then the next ones, and each of these planes is compressed
with zstandard. The high planes are nearly constant and almost vanish.

Format: a Parquet table with one row per block. ``shard, block, first_id, n_ids``
and ``plane_bytes`` are the chunk index, which can be read without the planes;
``planes`` holds the compressed bytes; ``doc_ids`` and ``doc_tokens`` list the
documents that end in the block. Shards are in document order.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.batches import bounded_slices, prepare_workers, release_memory

BLOCK_IDS = 1 << 16
SLICE_BYTES = 4_000_000
CACHED_WORDS = 400_000
# Lower-case letters that no normalisation changes.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
PLAIN = re.compile(f"[{LETTERS}]+").fullmatch

BLOCKS = "shard int, block int, first_id long, n_ids int, plane_bytes array<int>, planes array<binary>, doc_ids array<long>, doc_tokens array<long>"
BLOCK_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32()), ("plane_bytes", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of 32-bit ids, lowest bytes first."""
    pack = zstandard.ZstdCompressor(level=3)
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [pack.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor()
    return np.ascontiguousarray(np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes]).T).view("<u4").ravel()


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts with ``end_id`` appended to each.

    For tokenizers that drop white space, lower-case, look at one word at a time and
    part letters from punctuation. Each distinct word is then encoded once, which gives
    the same ids as the whole text. The words known so far belong to the encoder, so
    that a worker frees them with its task.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer, self.end = _tokenizer(definition), _packed([end_id])
        # What the model gets to see of each letter.
        self.seen_as = {ord(c): "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in LETTERS}
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        tokenize, others = self.tokenizer.model.tokenize, []
        for word in words:
            if word in self.known:
                continue
            if PLAIN(word):
                self.known[word] = _packed([t.id for t in tokenize(word if word.isascii() else word.translate(self.seen_as))])
            else:
                others.append(word)
        for lo in range(0, len(others), 20_000):
            part = others[lo : lo + 20_000]
            self.known.update(zip(part, (_packed(e.ids) for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the number of ids per text. A null text is
        empty."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case and stay whole
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([!-/:-@\[-`{-~])", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        pieces = pa.array([*map(self.known.__getitem__, distinct), self.end], pa.large_binary())
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        stream = pieces.take(pa.array(np.insert(flat.indices.to_numpy(), ends, len(distinct))))
        bounds = np.frombuffer(stream.buffers()[1], np.int64)[: len(stream) + 1] // 4
        ids = np.frombuffer(stream.buffers()[2] or b"", "<u4")[: bounds[-1]]
        return ids, np.diff(bounds[np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))])


def write_token_planes(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``doc_id, text`` and write the block table to ``path``.

    Rows are dealt out by ranges of ``doc_id``, one shard each. Rows with the
    same id, or none, keep one order (nulls first, then by a hash of the text).
    """
    prepare_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def blocks(batches):
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        encoder = WordEncoder(definition.value, end_id)
        # Ids not yet written, and the documents that end among them: key,
        # number of ids and end position in the shard.
        ids, keys, sizes, ends = np.empty(0, "<u4"), [], [], np.empty(0, np.int64)

        def cut(n):
            nonlocal ids, keys, sizes, ends, block, first
            k = int(np.searchsorted(ends, first + n, side="right"))
            planes = to_planes(ids[:n])
            row = (shard, block, first, n, [len(p) for p in planes], planes, keys[:k], sizes[:k])
            ids, keys, sizes, ends, block, first = ids[n:], keys[k:], sizes[k:], ends[k:], block + 1, first + n
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK_SCHEMA.names, row, strict=True))], schema=BLOCK_SCHEMA)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for lo, hi in bounded_slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), SLICE_BYTES):
                new, n = encoder.encode(texts.slice(lo, hi - lo))
                ends = np.concatenate([ends, first + len(ids) + np.cumsum(n)])
                ids, keys, sizes = np.concatenate([ids, new]), keys + doc_ids[lo:hi], sizes + n.tolist()
                while len(ids) >= block_ids:
                    yield cut(block_ids)
        if len(ids):
            yield cut(len(ids))
        del encoder
        release_memory()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the block table at ``path``: ``doc_id, start`` (ids before
    the document), ``n_tokens`` and ``ids``."""
    prepare_workers(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard, from the chunk index alone. So small a table is sent to
    # the documents; a shuffled join would move all ids.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Ids of the document that goes on in the next block; a shard ends with
        # a document.
        open_ids: list[np.ndarray] = []
        for frame in frames:
            for block in frame.itertuples(index=False):
                start = block.first_id - sum(map(len, open_ids))
                open_ids.append(from_planes(block.planes))
                sizes = np.asarray(block.doc_tokens, np.int64)
                if not len(sizes):
                    continue
                ids, ends = np.concatenate(open_ids), np.cumsum(sizes)
                open_ids = [ids[ends[-1] :]]
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
                yield pd.DataFrame({"shard": block.shard, "doc_id": pd.array(list(block.doc_ids), "Int64"), "shard_offset": start + ends - sizes, "n_tokens": sizes, "ids": texts})
        release_memory()

    in_order = blocks.select("shard", "block", "first_id", "planes", "doc_ids", "doc_tokens").repartition("shard").sortWithinPartitions("shard", "block")
    found = in_order.mapInPandas(documents, "shard int, doc_id long, shard_offset long, n_tokens long, ids binary")
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("shard_start") + F.col("shard_offset")).alias("start"), "n_tokens", "ids")


def document_checksums(documents: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids as
    little-endian unsigned 32-bit integers."""
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
