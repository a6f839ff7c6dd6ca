"""Periodic runs of words: stretches such as menus or stuck generators that repeat one phrase over and over.

A run is a stretch of words with period q (words q apart are equal) that holds
its phrase at least four times and that neither neighbour extends. Of each run,
one phrase is worth keeping.

The texts of a block of rows are searched together:

1. *Harmonic grid.* Words q apart agree on a long stretch within a run of period
   q, so it suffices to look at every (3q-2)-th word for each q: over all q that
   is about n log n places. Three equal words in a row make a place a candidate.
2. *Longest common extension.* How far two places agree, forwards and backwards,
   gives the run around a candidate. Only suffixes at the places of a difference
   cover are sorted. Any two places reach a sampled pair after the same few
   words; from there the answer is the least common prefix between the two in
   suffix order, which a sparse table holds for all ranges.

Words are split at spaces and the characters U+0009 to U+000D and compared
unchanged. Defined results: a null or empty text has no words and no runs; a
long text is searched whole; repeated rows each get their result; rows without
an id are treated like others; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabflow.llm.arrays import spread

MIN_WORDS = 6
MIN_REPEATS = 4
#: A difference cover: for any two numbers some shift takes both into it, modulo 13.
MODULUS = 13
COVER = np.array([0, 1, 3, 9])
#: Equal words at a place and one period on that make it a candidate.
EVIDENCE = 3

#: Text searched at once; a longer text is searched alone.
BLOCK_BYTES = 2 << 20

IN_COVER = np.isin(np.arange(MODULUS), COVER)
#: The least shift that takes places with these two remainders into the cover.
SHIFT = np.array([[next(s for s in range(MODULUS) if IN_COVER[(i + s) % MODULUS] and IN_COVER[(j + s) % MODULUS])
                   for j in range(MODULUS)] for i in range(MODULUS)])


def ranks(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, int]:
    """The rank of each pair of small numbers among the distinct pairs, and how many there are."""
    distinct, rank = np.unique(first.astype(np.int64) << 32 | second.astype(np.int64), return_inverse=True)
    return rank, len(distinct)


class CommonExtensions:
    """Answers how many items two places of a sequence have in common from there on.

    The sequence must end with ``MODULUS`` items that occur nowhere else.
    """

    def __init__(self, items: np.ndarray):
        self.items = items
        places = np.flatnonzero(IN_COVER[np.arange(len(items)) % MODULUS])
        places = places[places < len(items) - MODULUS + 1]
        self.number = np.full(len(items) + MODULUS, -1)
        self.number[places] = np.arange(len(places))
        rank = items[places]
        for step in range(1, MODULUS):
            rank, distinct = ranks(rank, items[places + step])
        # Ranks by the first 13, 26, 52 ... items. A sampled place leads to sampled places every 13 items.
        levels, reach = [rank], MODULUS
        while distinct < len(places):
            on = places + reach
            after = np.where(on < len(items), self.number[np.minimum(on, len(items))], -1)
            rank, distinct = ranks(rank, np.where(after >= 0, rank[after] + 1, 0))
            levels.append(rank)
            reach *= 2
        self.rank = rank
        order = np.argsort(rank)
        self.least = [self._neighbours(places[order[:-1]], places[order[1:]], levels)]
        while 2 ** len(self.least) <= len(self.least[0]):
            half, last = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _direct(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal items from both places on, ``most`` (below ``MODULUS``) at most."""
        equal = np.zeros(len(one), np.int64)
        going = np.flatnonzero(most > 0)
        for step in range(MODULUS - 1):
            going = going[self.items[one[going] + step] == self.items[other[going] + step]]
            equal[going] += 1
            going = going[most[going] > step + 1]
        return equal

    def _neighbours(self, one: np.ndarray, other: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common items of sampled places that are neighbours in suffix order."""
        common = np.zeros(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            a, b = self.number[one + common], self.number[other + common]
            same = (a >= 0) & (b >= 0) & (levels[level][a] == levels[level][b])
            common += same * (MODULUS << level)
        return common + self._direct(one + common, other + common, np.full(len(one), MODULUS - 1))

    def of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common items from each pair of different places on."""
        shift = SHIFT[one % MODULUS, other % MODULUS]
        common = self._direct(one, other, shift)
        on = np.flatnonzero(common == shift)
        a, b = self.number[one[on] + shift[on]], self.number[other[on] + shift[on]]
        # Places among the last items have no sample; what stands there is unlike anything else.
        sampled = (a >= 0) & (b >= 0)
        on, a, b = on[sampled], self.rank[a[sampled]], self.rank[b[sampled]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            table = self.least[k]
            common[on[at]] += np.minimum(table[low[at]], table[high[at] - 2**k])
        return common


def candidates(items: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and period of all grid places where ``EVIDENCE`` words equal those one period on."""
    text, period = spread(np.where(sizes >= MIN_WORDS, sizes // MIN_REPEATS, 0))
    period = period + 1
    # The words that equal those a period on are this many at least in any run.
    agreeing = np.maximum(MIN_WORDS, MIN_REPEATS * period) - period
    stride = agreeing - EVIDENCE + 1
    pair, number = spread(np.maximum(0, (sizes[text] - period - EVIDENCE) // stride + 1))
    place, period = starts[text[pair]] + number * stride[pair], period[pair]
    for step in range(EVIDENCE):
        equal = items[place + step] == items[place + step + period]
        place, period = place[equal], period[equal]
    return place, period


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Per text of numbered words, its runs in order as rows of start, length and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    top = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    # Each text ends with an item of its own, which no common extension passes.
    items = np.concatenate([*(part for i, t in enumerate(texts) for part in (t, [top + i])), np.empty(0, np.int64)]).astype(np.int64)
    place, period = candidates(items, starts, sizes)
    none = np.empty((0, 3), np.int64)
    found = [none] * len(texts)
    if not len(place):
        return found
    owner = np.searchsorted(starts, place, "right") - 1
    held = np.unique(owner)
    if len(held) < len(texts):
        # Most texts have no candidate, and need no suffix order.
        for i, runs in zip(held.tolist(), find_runs([texts[i] for i in held])):
            found[i] = runs
        return found
    ends = top + len(texts) + np.arange(MODULUS)
    forwards = CommonExtensions(np.concatenate([items, ends])).of(place, place + period)
    mirrored = len(items) - place
    backwards = CommonExtensions(np.concatenate([items[::-1], ends])).of(mirrored, mirrored - period)
    start, length = place - backwards, backwards + period + forwards
    long_enough = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    runs = np.stack([start, length, period, owner], axis=1)[long_enough]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch is found once per place, and for multiples of its period as well.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    for i in range(len(texts)):
        low, high = np.searchsorted(runs[:, 3], [i, i + 1])
        found[i] = runs[low:high, :3] - [starts[i], 0, 0]
    return found


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, with one phrase left of each run."""
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
    return b" ".join(words)


def by_size(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The batches cut such that column ``text`` of each holds ``BLOCK_BYTES`` or one row."""
    for batch in batches:
        filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(filled):
            before = filled[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(filled, before + BLOCK_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words, in order) and collapsed (the text with one phrase left of each run)."""

    def search(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_size(blocks, 1):
            words = [(t or b"").split() for t in block.column(1).cast(pa.binary()).to_pylist()]
            numbers, _ = pd.factorize(np.array([w for text in words for w in text] or [b""], object))
            runs = find_runs(np.split(numbers[: sum(map(len, words))], np.cumsum([len(w) for w in words])[:-1]))
            start, length, period = np.concatenate([*runs, np.empty((0, 3), np.int64)]).T
            ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            found = pa.StructArray.from_arrays([start, length, period], names=["start", "length", "period"])
            text = pa.array([collapsed(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.ListArray.from_arrays(ends, found), text], names=["doc_id", "runs", "collapsed"]
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {key}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
