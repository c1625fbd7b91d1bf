"""Stretches of text in which the same few words repeat over and over.

A run is a stretch of words that repeats with some period for at least four
periods. Every run of period ``q`` covers a point of a grid whose step is the least
number of words that such a run repeats, so looking at one grid per period finds
all runs; the grids of all periods together have about ``n log n`` points.

From a grid point the run is extended both ways by the longest common extension of
two positions. Only suffixes that start at a difference cover are sorted: any two
positions reach two of them within a few words, and the rest of the extension is a
range minimum over the common prefixes of neighbours in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardwatch.llm.batches import bounded_slices, prepare_workers

# Residues whose differences give every residue of the cover's period.
COVER_PERIOD = 13
COVER = np.array([0, 1, 3, 9])
SLICE_BYTES = 4_000_000
REPEATS = 4
SHORTEST = 6

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _steps_to_cover() -> np.ndarray:
    """For two residues, the words to go until both positions are in the cover."""
    ahead = (np.arange(COVER_PERIOD)[:, None] + np.arange(COVER_PERIOD)) % COVER_PERIOD
    covered = np.isin(ahead, COVER)
    return (covered[:, None] & covered[None]).argmax(axis=2)


STEPS = _steps_to_cover()


class CommonExtensions:
    """Number of equal words from two positions on. ``words`` are positive numbers
    and ends with a number that occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // COVER_PERIOD + 1
        self.words = np.concatenate([words, np.zeros((blocks + 1) * COVER_PERIOD - len(words), words.dtype)])
        self.place = np.searchsorted(COVER, np.arange(COVER_PERIOD))
        at = (np.arange(blocks)[:, None] * COVER_PERIOD + COVER).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(self.words, COVER_PERIOD)[at]
        names = _names(windows.view(f"V{windows.itemsize * COVER_PERIOD}").ravel())
        # Names of 1, 2, 4, ... blocks from each sampled suffix on. The next
        # block of a suffix starts len(COVER) samples later.
        levels, ahead = [names], len(COVER)
        while ahead < len(at) and names.max() < len(at) - 1:
            later = np.concatenate([names[ahead:] + 1, np.zeros(ahead, np.int64)])
            names = _names(names * (len(at) + 1) + later)
            levels.append(names)
            ahead *= 2
        order = np.argsort(names, kind="stable")
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        self.minima = [_common_blocks(levels, order)]
        while (half := 1 << (len(self.minima) - 1)) * 2 <= len(self.minima[0]):
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``most``, by comparing them."""
        equal, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(COVER_PERIOD):
            open_ = open_[most[open_] > step]
            open_ = open_[self.words[a[open_] + step] == self.words[b[open_] + step]]
            if not len(open_):
                break
            equal[open_] += 1
        return equal

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Extensions of the positions ``a`` and ``b``, which differ pairwise."""
        steps = STEPS[a % COVER_PERIOD, b % COVER_PERIOD]
        equal = self._direct(a, b, steps)
        on = np.flatnonzero(equal == steps)
        x, y = a[on] + steps[on], b[on] + steps[on]
        ranks = [self.rank[p // COVER_PERIOD * len(COVER) + self.place[p % COVER_PERIOD]] for p in (x, y)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        shared = np.zeros(len(on), np.int64)
        for i in np.unique(level):
            own = level == i
            shared[own] = np.minimum(self.minima[i][low[own]], self.minima[i][high[own] - (1 << int(i))])
        shared *= COVER_PERIOD
        equal[on] += shared + self._direct(x + shared, y + shared, np.full(len(on), COVER_PERIOD))
        return equal


def _names(values: np.ndarray) -> np.ndarray:
    """Equal values get equal numbers from 0 on, in their order."""
    return np.unique(values, return_inverse=True)[1].astype(np.int64).ravel()


def _common_blocks(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Equal blocks at the start of each sampled suffix and the next in order."""
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((a < len(order)) & (b < len(order)))
        same = inside[levels[level][a[inside]] == levels[level][b[inside]]]
        common[same] += 1 << level
        a[same] += len(COVER) << level
        b[same] += len(COVER) << level
    return common


def _grid_pairs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points ``at`` and periods such that the word at ``at`` and two of its
    neighbours recur one period later. All runs cover such a point."""
    ats, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period in range(1, longest // REPEATS + 1):
        step = max(REPEATS * period, SHORTEST) - period
        at = np.flatnonzero(words[:-period:step] == words[period::step]) * step
        if len(at):
            near = [(words[np.maximum(at + i, 0)] == words[np.minimum(at + i + period, len(words) - 1)]) for i in (-2, -1, 1, 2)]
            at = at[(near[1] & (near[0] | near[2])) | (near[2] & near[3])]
            ats.append(at)
            periods.append(np.full(len(at), period))
    return np.concatenate(ats), np.concatenate(periods)


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``document, start, length, period`` of all runs, in this order, in documents
    whose words, as positive numbers, are ``words[offsets[i]:offsets[i + 1]]``.

    A run has at least six words and four times its smallest period, and no
    neighbouring word extends it.
    """
    sizes = np.diff(offsets)
    # A number of its own before, between and after the documents keeps
    # extensions inside them.
    top = int(words.max(initial=0)) + 1
    joined = np.insert(words.astype(np.int64), np.append(offsets[:-1], offsets[-1]) - offsets[0], top + np.arange(len(offsets)))
    first = offsets[:-1] - offsets[0] + np.arange(len(sizes)) + 1
    at, period = _grid_pairs(joined, int(sizes.max(initial=0)))
    document = np.searchsorted(first, at, side="right") - 1
    inside = np.searchsorted(first, at + period, side="right") - 1 == document
    at, period, document = at[inside], period[inside], document[inside]
    some = np.unique(document)
    # Only documents with a candidate are indexed.
    spans = [joined[first[d] - 1 : first[d] + sizes[d]] for d in some]
    text = np.concatenate([*spans, [top + len(offsets)]]).astype(np.int32)
    begins = np.cumsum([1] + [len(s) for s in spans])[:-1]
    own = np.searchsorted(some, document)
    at = at - first[document] + begins[own] if len(at) else at
    if not len(at):
        return at, at, at, at
    ahead = CommonExtensions(text)(at, at + period)
    behind = CommonExtensions(text[::-1].copy())(len(text) - at, len(text) - at - period)
    start, length = at - behind, behind + period + ahead
    order = np.lexsort((period, length, start))
    order = order[length[order] >= np.maximum(REPEATS * period[order], SHORTEST)]
    start, length, period, own = start[order], length[order], period[order], own[order]
    # Multiples of a run's period find the same stretch again.
    new = np.ones(len(order), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period, own = start[new], length[new], period[new], own[new]
    start = start - begins[own]
    order = np.lexsort((period, start, own))
    return some[own][order], start[order], length[order], period[order]


def _collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), "").cast(pa.large_string()))
    flat, ends = words.flatten(), words.offsets.to_numpy()
    # The split leaves an empty string before leading and after trailing space.
    full = pc.not_equal(pc.binary_length(flat), 0)
    offsets = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))[ends - ends[0]]
    flat = flat.filter(full)
    document, start, length, period = find_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64) + 1, offsets)

    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, offsets[document] + start + period, 1)
    np.add.at(change, offsets[document] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate(([0], np.cumsum(kept)))[offsets]
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(left, flat.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)], fields=list(RUN))
    of_document = np.searchsorted(document, np.arange(len(batch) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(of_document, runs), collapsed.cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"]
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``doc_id, text``.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists
    start, length and period of each run by start, then period. ``collapsed`` keeps
    of each run its first period: a word goes if any run has it after that run's
    first period. The words left are joined by single spaces. Null and empty texts
    have no words, no runs and an empty ``collapsed``. Repeated rows give repeated
    results; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in bounded_slices(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist(), SLICE_BYTES):
                yield _collapse(batch.slice(lo, hi - lo))

    return docs.select("doc_id", "text").mapInArrow(collapse, RUNS)
