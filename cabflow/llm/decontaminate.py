"""Finding benchmark passages in documents, also with small edits.

Benchmark items are cut into overlapping pieces. By the q-gram lemma, a region
of a text within ``e`` edits of a piece shares all but ``e * q`` of the piece's
q-grams, on diagonals that lie close together. Documents are scanned for
stretches dense in benchmark q-grams; there, shared q-grams are counted per
piece in overlapping diagonal bands; bands that reach the bound are verified by
banded alignment.

Texts are compared in lower case with white space made single. Defined results:
null or empty texts and items match nothing; pieces of fewer than twenty bytes
match only unedited, and items of fewer than eight, which have no q-gram, only as
whole words; repeated items and repeated rows are reported alike; extra columns
stay as they are; very long texts are scanned in overlapping chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.session import ensure_checkpoint_dir

Q = 8
PIECE = 80
STEP = 40
EDITS = 4
#: Benchmark text that one scan compares documents with; larger benchmarks take several scans.
BLOCK_BYTES = 8_000_000
#: Bytes of documents scanned at once.
CHUNK = 1 << 21
GAP = bytes(2 * Q)
HASH_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normal(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    out = np.empty(max(0, len(data) - Q + 1), np.uint64)
    for k in range(min(Q, len(out))):
        n = (len(data) - k) // Q
        out[k::Q] = np.frombuffer(data, "<u8", n, k)
    return out


def slots(values: np.ndarray) -> np.ndarray:
    return (values * MULTIPLIER) >> np.uint64(64 - HASH_BITS)


def edit_distance(piece: np.ndarray, text: np.ndarray) -> int:
    """Fewest edits that turn ``piece`` into a part of ``text``, which may begin anywhere in a band.

    The band is as wide as ``text`` is longer than ``piece``.
    """
    if piece.tobytes() in text.tobytes():
        return 0
    width = len(text) - len(piece) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, byte in enumerate(piece):
        new = row + (text[i : i + width] != byte)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def _in_word(byte: bytes) -> bool:
    return byte.isalnum() or byte > b"\x7f"


class Pieces:
    """The q-gram index of one block of benchmark items."""

    def __init__(self, items: Iterable[tuple[int, str | None]]):
        self.items: list[int] = []
        self.texts: list[np.ndarray] = []
        self.begins: list[int] = []
        values, places, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        base = 0
        short: dict[str, list[int]] = {}
        for item, text in items:
            data = np.frombuffer(normal(text), np.uint8)
            if 0 < len(data) < Q:
                short.setdefault(data.tobytes().decode("latin-1"), []).append(item)
            last = max(0, len(data) - PIECE)
            for at in sorted({*range(0, last, STEP), last}) if len(data) >= Q else ():
                piece = data[at : at + PIECE]
                found = grams(piece)
                values.append(found)
                places.append(base + at + np.arange(len(found)))
                owners.append(np.full(len(found), len(self.items)))
                self.items.append(item)
                self.texts.append(piece)
                self.begins.append(base + at)
            base += len(data) + PIECE
        self.short = ahocorasick.Automaton()
        for text, named in short.items():
            self.short.add_word(text, (len(text), named))
        self.short.make_automaton()
        value = np.concatenate(values)
        order = np.argsort(value, kind="stable")
        self.values, self.places, self.owners = value[order], np.concatenate(places)[order], np.concatenate(owners)[order]
        self.known = np.zeros(1 << HASH_BITS, bool)
        self.known[slots(self.values)] = True
        lengths = np.array([len(x) for x in self.texts], np.int64)
        self.edits = lengths * EDITS // PIECE
        self.least = lengths - Q + 1 - Q * self.edits
        self.span = int((lengths + self.edits).max() - Q + 1) if len(lengths) else 0

    def dense(self, values: np.ndarray) -> np.ndarray:
        """Positions of known q-grams in stretches that hold enough of them for some piece."""
        hits = self.known[slots(values)]
        before = np.concatenate([[0], np.cumsum(hits, dtype=np.int32)])
        ends = np.minimum(np.arange(len(values)) + self.span, len(values))
        full = before[ends] - before[:-1] >= self.least.min()
        if not full.any():
            return np.empty(0, np.int64)
        opened = np.concatenate([[0], np.cumsum(full, dtype=np.int32)])
        at = np.flatnonzero(hits)
        return at[opened[at + 1] > opened[np.maximum(at + 1 - self.span, 0)]]

    def regions(self, data: np.ndarray) -> Iterable[tuple[int, int, int]]:
        """(piece, place, edits) of every verified region; at ``place`` stands a q-gram that it shares with the piece."""
        values = grams(data)
        at = self.dense(values)
        low = np.searchsorted(self.values, values[at], "left")
        count = np.searchsorted(self.values, values[at], "right") - low
        post = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        if not len(post):
            return
        owner = self.owners[post]
        place = np.repeat(at, count)
        diagonal = place - self.places[post]
        half = EDITS + 1
        lowest = int(diagonal.min()) - half
        for shift in (0, half):
            band = (diagonal - lowest + shift) // (2 * half)
            keys, first, shared = np.unique(owner * (int(band.max()) + 1) + band, return_index=True, return_counts=True)
            enough = shared >= self.least[keys // (int(band.max()) + 1)]
            for key, one in zip(keys[enough], first[enough]):
                piece, b = divmod(int(key), int(band.max()) + 1)
                start = b * 2 * half - shift + lowest + self.begins[piece] - half
                text = np.zeros(len(self.texts[piece]) + 4 * half, np.uint8)
                there = data[max(0, start) : max(0, start + len(text))]
                text[max(0, -start) : max(0, -start) + len(there)] = there
                distance = edit_distance(self.texts[piece], text)
                if distance <= self.edits[piece]:
                    yield piece, int(place[one]), distance

    def short_items(self, text: bytes) -> Iterator[int]:
        """The items too short for a q-gram that stand in a text as whole words."""
        for last, (size, named) in self.short.iter(text.decode("latin-1")):
            if not (_in_word(text[last - size : last - size + 1]) or _in_word(text[last + 1 : last + 2])):
                yield from named

    def search(self, texts: Iterable[str | None]) -> list[list[dict]]:
        """Per text, the benchmark items it holds with the fewest edits of any of their pieces."""
        parts = [normal(x) for x in texts]
        ends = np.cumsum([len(x) + len(GAP) for x in parts])
        data = np.frombuffer(GAP.join([*parts, b""]), np.uint8)
        found: list[dict[int, int]] = [{} for _ in parts]
        overlap = self.span + Q + 4 * (EDITS + 1)
        for at in range(0, len(data) if self.items else 0, CHUNK):
            for piece, place, distance in self.regions(data[at : at + CHUNK + overlap]):
                # A region's edge may reach into the text before; a shared q-gram lies within one text.
                mine = found[int(np.searchsorted(ends, at + place, "right"))]
                item = self.items[piece]
                mine[item] = min(distance, mine.get(item, distance))
        if len(self.short):
            for text, mine in zip(parts, found):
                mine.update((item, 0) for item in self.short_items(text))
        return [[{"item_id": k, "edits": v} for k, v in sorted(x.items())] for x in found]


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the benchmark items found in ``text``, as (item_id, edits).

    The benchmark is a query set that every document is compared with. It is
    taken in blocks of bounded size, each sent to all tasks. With several blocks
    the documents are written after each, so a task holds one block at a time.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    context = benchmark.sparkSession.sparkContext
    if blocks > 1:
        ensure_checkpoint_dir(docs.sparkSession)
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text")
        found = _search(context.broadcast([tuple(r) for r in mine.toLocalIterator()]))(F.col("text"))
        docs = docs.withColumn(name, F.concat(name, found) if block else found)
        if block < blocks - 1:
            docs = docs.checkpoint()
    return docs


def _search(items) -> Callable[[Column], Column]:
    """The search for one broadcast block of benchmark items, indexed once per task."""

    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces(items.value)
        for texts in batches:
            yield pd.Series(pieces.search(texts))

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id and the benchmark items found, one row per document."""
    return with_leaks(docs.select("doc_id", "text"), benchmark, "leaks").select("doc_id", "leaks")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    found = "_leaks"
    while found in docs.columns:
        found += "_"
    return with_leaks(docs, benchmark, found).where(F.size(found) == 0).select(*docs.columns)
