"""Find benchmark items in training documents, also when they were edited.

Word trigrams of an item that are rare by the word frequencies of the whole
corpus are its seeds. A document that holds a seed is aligned with the item by
the Smith-Waterman method, word by word, around the place where the seed lies.
Items too short for a trigram are looked up as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import bounded_slices, prepare_workers, release_memory
from cardwatch.runtime import stored

WORD = re.compile(r"[^\W_]+")
# Letters of scripts written without spaces, such as Thai, kana and Chinese: each
# counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua9e0-\ua9ff\uaa60-\uaa7f\uf900-\ufaff\uff66-\uff9f\U0001aff0-\U0001b16f\U00020000-\U0003ffff]")
SEED_WORDS = 3
# A trigram whose words would meet by chance less often than this, per word of
# text, is rare.
RARE = 1e-7
# Each item keeps at least this many seeds, its rarest, whatever they are.
LEAST_SEEDS = 8
MATCH, MISMATCH, GAP = 2, -1, -1
# Benchmark text that is searched at a time and sent to every executor.
BLOCK_CHARS = 8_000_000
SLICE_CHARS = 2_000_000
CELLS = 4_000_000


def words_of(text: str) -> list[str]:
    text = text.lower()
    return WORD.findall(text if text.isascii() else UNSPACED.sub(r" \g<0> ", text))


def matches(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all equal pairs of a sorted and another array."""
    low, high = np.searchsorted(ordered, wanted, "left"), np.searchsorted(ordered, wanted, "right")
    n = high - low
    return np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum()), np.repeat(np.arange(len(wanted)), n)


class ItemBlock:
    """Benchmark items as arrays of word numbers, with their seeds."""

    def __init__(self, items: list[tuple[object, str]]):
        words = [(key, words_of(text)) for key, text in items]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, ws in words for w in ws}))}
        long = [(key, ws) for key, ws in words if len(ws) >= SEED_WORDS]
        self.keys = [key for key, _ in long]
        self.items = [np.array([self.vocabulary[w] for w in ws], np.int64) for _, ws in long]
        short = [(self.short_codes(self.word_numbers(" ".join(ws)))[len(ws) - 1][0], key, len(ws)) for key, ws in words if 0 < len(ws) < SEED_WORDS]
        short.sort(key=lambda x: x[0])
        self.short = np.array([code for code, _, _ in short], np.int64)
        self.short_items = [(key, n) for _, key, n in short]

    def word_numbers(self, text: str) -> np.ndarray:
        """Number of each word of a text, -1 for words of no item."""
        get = self.vocabulary.get
        return np.array([get(w, -1) for w in words_of(text)], np.int64)

    def short_codes(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code of each word and of each two neighbours, -1 with words of no item."""
        n = len(self.vocabulary) + 1
        a, b = numbers[:-1], numbers[1:]
        return np.where(numbers >= 0, numbers * n, -1), np.where((a >= 0) & (b >= 0), a * n + b + 1, -1)

    def short_hits(self, numbers: np.ndarray) -> list[tuple[object, int, int]]:
        """Items of one or two words that a text holds, each with its first place
        there, from word to word."""
        if not len(self.short):
            return []
        codes = self.short_codes(numbers)
        found, at = matches(self.short, np.concatenate(codes))
        found, first = np.unique(found, return_index=True)
        places = at[first] % max(len(numbers), 1)
        return [(key, p, p + n) for (key, n), p in zip((self.short_items[i] for i in found), places.tolist(), strict=True)]

    def trigrams(self, numbers: np.ndarray) -> np.ndarray:
        n = len(self.vocabulary)
        a, b, c = numbers[:-2], numbers[1:-1], numbers[2:]
        return np.where((a >= 0) & (b >= 0) & (c >= 0), (a * n + b) * n + c, -1)

    def choose_seeds(self, counts: np.ndarray, total: int) -> None:
        """Keep the rare trigrams of each item, given the count of each word
        among ``total`` words of the corpus."""
        log_share = np.log((counts + 1) / (total + len(counts) + 1))
        grams, owners, places = [], [], []
        for i, numbers in enumerate(self.items):
            chance = log_share[numbers[:-2]] + log_share[numbers[1:-1]] + log_share[numbers[2:]]
            limit = max(np.log(RARE), np.partition(chance, min(LEAST_SEEDS, len(chance)) - 1)[min(LEAST_SEEDS, len(chance)) - 1])
            at = np.flatnonzero(chance <= limit)
            grams.append(self.trigrams(numbers)[at])
            owners.append(np.full(len(at), i))
            places.append(at)
        grams, owners, places = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (grams, owners, places))
        order = np.argsort(grams, kind="stable")
        self.seeds, self.owners, self.places = grams[order], owners[order], places[order]

    def hits(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and first word it would have in the text, for each seed found."""
        grams = self.trigrams(numbers)
        at = np.flatnonzero(grams >= 0)
        postings, found = matches(self.seeds, grams[at])
        return self.owners[postings], at[found] - self.places[postings]


def windows(items: np.ndarray, starts: np.ndarray, lengths: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
    """Stretches ``(item, from, to)`` of a text that hold all hits of an item.
    Hits open a new stretch if so many words lie between them that a copy with
    these words inserted would be less similar than ``least``."""
    order = np.lexsort((starts, items))
    items, starts = items[order], starts[order]
    slack = np.ceil(MATCH * (1 - least) / -GAP * lengths[items]).astype(np.int64)
    opens = np.flatnonzero(np.concatenate(([True], (np.diff(items) != 0) | (np.diff(starts) > slack[1:]))))
    for a, b in zip(opens, [*opens[1:], len(items)], strict=True):
        yield int(items[a]), int(starts[a] - slack[a]), int(starts[b - 1] + lengths[items[a]] + slack[a])


def alignment_scores(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its text, as a share of the score
    of a perfect copy. All pairs are filled row by row at once."""
    length, width = max(map(len, items)), max(map(len, texts))
    rows, columns = np.full((len(items), length), -2), np.full((len(texts), width), -1)
    for i, (item, text) in enumerate(zip(items, texts, strict=True)):
        rows[i, : len(item)], columns[i, : len(text)] = item, text
    steps = -GAP * np.arange(width + 1)
    score, best = np.zeros((len(items), width + 1), np.int64), np.zeros(len(items), np.int64)
    for i in range(length):
        diagonal = score[:, :-1] + np.where(columns == rows[:, i : i + 1], MATCH, MISMATCH)
        score = np.maximum(score + GAP, 0)
        score[:, 1:] = np.maximum(score[:, 1:], diagonal)
        score = np.maximum.accumulate(score + steps, axis=1) - steps  # gaps along the text
        best = np.maximum(best, np.where(i < np.array([len(x) for x in items]), score.max(axis=1), 0))
    return best / (MATCH * np.array([len(x) for x in items]))


def _search(block: ItemBlock, doc_ids: list, texts: list[str], least: float) -> pd.DataFrame:
    lengths, found, pairs = np.array([len(x) for x in block.items]), [], []

    def align():
        if pairs:
            scores = alignment_scores([block.items[p[1]] for p in pairs], [p[2] for p in pairs])
            found.extend((p[0], block.keys[p[1]], float(s), p[3], p[4]) for p, s in zip(pairs, scores, strict=True) if s >= least)
            pairs.clear()

    widest = 0
    for doc_id, text in zip(doc_ids, texts, strict=True):
        numbers = block.word_numbers(text)
        found.extend((doc_id, key, 1.0, a, b) for key, a, b in block.short_hits(numbers))
        items, starts = block.hits(numbers)
        for item, a, b in windows(items, starts, lengths, least) if len(items) else ():
            a, b = max(a, 0), min(b, len(numbers))
            if (len(pairs) + 1) * max(widest, b - a) > CELLS // 8:
                align()
                widest = 0
            widest = max(widest, b - a)
            pairs.append((doc_id, item, numbers[a:b], a, b))
    align()
    return pd.DataFrame(found, columns=["doc_id", "item_id", "similarity", "from_word", "to_word"])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Items in blocks of bounded size; the driver holds one at a time."""
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        if size + len(row["text"]) > BLOCK_CHARS and block:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield block


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, similarity``
    and the stretch of words that was aligned, ``from_word`` to ``to_word``.

    There is one row per document and item, for its best copy. A similarity of
    1 is a copy word for word, without regard to case and punctuation; items of
    one or two words count only so. In scripts without spaces each letter is a
    word. Items without any word and null texts take no part.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("doc_id", "text").where("text is not null")
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, similarity double, from_word int, to_word int"
    found = spark.createDataFrame([], schema)
    for items in _blocks(benchmark):
        block = ItemBlock(items)
        if not block.vocabulary:
            continue
        shared = spark.sparkContext.broadcast(block)

        def count_words(frames, shared=shared):
            counts = np.zeros(len(shared.value.vocabulary) + 1, np.int64)
            for frame in frames:
                for text in frame["text"]:
                    counts += np.bincount(shared.value.word_numbers(text) + 1, minlength=len(counts))
            release_memory()
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"word": used, "n": counts[used]})

        counted = texts.select("text").mapInPandas(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(len(block.vocabulary) + 1)
        counts[counted["word"]] = counted["n"]
        block.choose_seeds(counts[1:], int(counts.sum()))
        ready = spark.sparkContext.broadcast(block)

        def search(frames, ready=ready):
            for frame in frames:
                ids, values = frame["doc_id"].astype(object).where(frame["doc_id"].notna(), None).tolist(), frame["text"].tolist()
                for lo, hi in bounded_slices([len(t) for t in values], SLICE_CHARS):
                    yield _search(ready.value, ids[lo:hi], values[lo:hi], least_similarity)
                release_memory()

        found = found.unionByName(stored(texts.mapInPandas(search, schema), "copies"))
        shared.unpersist()
        ready.unpersist()
    best = F.max_by(F.struct("similarity", "from_word", "to_word"), F.struct("similarity", -F.col("from_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
