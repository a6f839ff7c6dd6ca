"""Removing long byte strings that stand more than once, by longest-previous-factor arrays.

A suffix array of a whole corpus would need all of it in one place. Here text is
dealt out by content such that equal strings of the least length meet:

1. Every window of that length has an anchor: of the short grams in it, the one
   with the smallest hash. Equal windows have equal anchors. Neighbouring windows
   mostly share theirs and form a piece of text. Anchors with only one piece in
   the whole corpus hold nothing that repeats; that is most text, and it stays
   where it is.
2. Pieces of the other anchors are dealt out by anchor. Each part sorts its
   suffixes by prefix doubling, up to the least length. Its longest-previous-factor
   array follows from the previous and next smaller position of each suffix in
   this order. Factors count from the least length on, so suffixes that share it
   are put in order of position: the previous smaller one is then the neighbour
   before, the next smaller one never counts, and the neighbour after is a later
   copy.
3. What was found goes back to the documents, and covered bytes are cut.

A document goes through these steps in a bucket with others, which sends each
piece once, whatever number of copies it holds. An anchor with very many pieces,
as around a notice that stands on every page, would fill a part; its windows are
dealt out one by one instead, each as a hash.

Defined results: texts are compared as UTF-8 bytes; a null text is empty; a text
shorter than a window keeps all; a long text is never split or cut short; matches
don't reach over the end of a document; repeated rows are copies of each other,
of which the first is either; rows without an id come after all others; extra
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.arrays import spread

LENGTH = 200
#: Bytes of text per bucket of documents, and of pieces per part if all text repeats.
BUCKET_BYTES = 4 << 20
PART_BYTES = 1 << 20
#: Different pieces of one anchor beyond which its windows are dealt out one by one.
CROWDED = 2000

ODD = np.uint64(0x9E3779B97F4A7C15)
OTHER = np.uint64(0xD6E8FEB86659FD93)
HASHED_AT_ONCE = 1 << 14
LAST_ID = np.iinfo(np.int64).max
EARLIER, LATER = 1, 2


def mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * OTHER
    return value ^ (value >> np.uint64(29))


def doubled_hashes(data: np.ndarray, gram: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``gram`` and of ``most`` bytes (powers of two), by doubling."""
    out = [np.empty(len(data) - size + 1, np.uint64) for size in (gram, most)]
    # Block by block, so that the steps between work on few enough values for the processor's cache.
    for begin in range(0, len(data) - gram + 1, HASHED_AT_ONCE):
        hashes = data[begin : begin + HASHED_AT_ONCE + most - 1].astype(np.uint64) + np.uint64(1)
        size, power = 1, int(ODD)
        while True:
            for kept, wanted in zip(out, (gram, most)):
                if size == wanted:
                    kept[begin : begin + HASHED_AT_ONCE] = hashes[:HASHED_AT_ONCE]
            if size == most or len(hashes) <= size:
                break
            hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
            size, power = 2 * size, power * power % (1 << 64)
    return out[0], out[1]


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima of blocks."""
    blocks = np.full((-(-len(values) // width) + 1, width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


class Pieces:
    """The texts of one bucket in order of their ids, cut into pieces of windows with one anchor.

    The same rows give the same pieces in whatever order they come.
    """

    def __init__(self, docs: pa.Table, length: int):
        docs = docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")]))
        texts = docs.column("text").to_pylist()
        self.length, self.doc_ids = length, docs.column("doc_id")
        self.data = b"".join(texts)
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = self.doc_ids.fill_null(LAST_ID).to_numpy()
        text, number = spread(np.maximum(0, self.sizes - length + 1))
        #: Where the windows begin.
        self.at = self.starts[text] + number
        if not len(self.at):
            self.first = self.size = np.empty(0, np.int64)
            self.anchor = self.name = np.empty(0, np.uint64)
            return
        gram, self.most = 1 << max(0, (length // 4).bit_length() - 1), 1 << length.bit_length() - 1
        grams, self.hashes = doubled_hashes(self.bytes, gram, self.most)
        # The leftmost of equal grams, so that equal windows have their anchor at the same place.
        ranked = grams * OTHER
        ranked &= np.uint64(0xFFFFFFFF << 32)
        ranked |= np.arange(len(grams), dtype=np.uint64)
        least = least_in_windows(ranked, length - gram + 1).astype(np.uint32)
        place = least[self.at]
        #: Per piece: its first window, number of windows, anchor, and name (a hash of its text).
        self.first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        self.size = np.diff(np.append(self.first, len(place)))
        self.anchor = mixed(grams[place[self.first]])
        begin = self.at[self.first]
        self.name = mixed(self.window(begin) * ODD + self.window(begin + self.size - 1) + self.size.astype(np.uint64))

    def window(self, at: np.ndarray) -> np.ndarray:
        """A hash of the windows that begin at these bytes."""
        return mixed(self.hashes[at] * OTHER + mixed(self.hashes[at + self.length - self.most]))

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The id of the documents that hold these bytes."""
        # Of several texts that begin at one place, all but the last are empty.
        return self.ids[np.searchsorted(self.starts, at, "right") - 1]

    def windows_of(self, pieces: np.ndarray) -> np.ndarray:
        """Numbers of all windows of these pieces."""
        piece, number = spread(self.size[pieces])
        return self.first[pieces][piece] + number


def packed(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


ANCHORS = "bucket long, anchor long, pieces long"


def anchors(docs: pa.Table, length: int) -> pa.Table:
    """The anchors of one bucket, each with its number of different pieces."""
    mine = Pieces(docs, length)
    _, one = np.unique(mine.name, return_index=True)
    anchor, pieces = np.unique(mine.anchor[one], return_counts=True)
    bucket = np.full(len(anchor), docs.column("bucket")[0].as_py())
    return pa.table({"bucket": bucket, "anchor": anchor.view(np.int64), "pieces": pieces})


DEALT = "part long, bucket long, names binary, ids binary, places binary, sizes binary, several binary, texts binary"


def deal_pieces(docs: pa.Table, told: pa.Table, length: int, parts: int) -> pa.Table:
    """The different pieces of one bucket whose anchors have others, one row per part that they go to.

    ``sizes`` counts windows. It is zero for a window dealt out by itself, which has no text.
    """
    columns = [c.split()[0] for c in DEALT.split(", ")]
    rows: list[tuple] = []
    if docs.num_rows and told.num_rows:
        mine = Pieces(docs, length)
        _, one = np.unique(mine.name, return_index=True)
        crowded = told.column("crowded").to_numpy()
        asked = told.column("anchor").to_numpy().view(np.uint64)
        pieces = one[np.isin(mine.anchor[one], asked[~crowded])]
        alone = mine.windows_of(np.flatnonzero(np.isin(mine.anchor, asked[crowded])))
        alone = mine.at[alone]
        window, here, times = np.unique(mine.window(alone), return_index=True, return_counts=True)
        name = np.concatenate([mine.name[pieces], window])
        at = np.concatenate([mine.at[mine.first[pieces]], alone[here]])
        size = np.concatenate([mine.size[pieces], np.zeros(len(here), np.int64)])
        several = np.concatenate([np.zeros(len(pieces), bool), times > 1])
        part = (np.concatenate([mine.anchor[pieces], window]) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bucket, ids = docs.column("bucket")[0].as_py(), mine.owner(at)
        for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
            texts = b"".join([mine.data[a : a + n + length - 1] for a, n in zip(at[group].tolist(), size[group].tolist()) if n])
            arrays = (name[group], ids[group], at[group], size[group], several[group])
            rows.append((int(part[group[0]]), bucket, *map(packed, arrays), texts))
    types = [pa.int64(), pa.int64()] + [pa.binary()] * 6
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=columns)


def rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of each pair of ranks among the distinct pairs."""
    n = len(first)
    if n < 1 << 21:
        # Two ranks and the place fit one number, and numbers sort much faster than places by numbers.
        joined = np.sort(first << 42 | second << 21 | np.arange(n))
        order, value = joined & ((1 << 21) - 1), joined >> 21
    else:
        order = np.lexsort((second, first))
        value = np.stack([first[order], second[order]], axis=1)
    new = value[1:] != value[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(new if new.ndim == 1 else new.any(axis=1))])
    return rank


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix by its first ``length`` bytes; equal ones share a rank."""
    rank, reach = text.astype(np.int64), 1
    while reach < length:
        step = min(reach, length - reach)
        rank = rank_pairs(rank[:-step], rank[step:])
        reach += step
    return rank


def copies(classes: np.ndarray) -> np.ndarray:
    """For members of classes, in order of position: whether an earlier and whether a later one is in the same class."""
    joined = np.sort(classes << 32 | np.arange(len(classes)))
    same = joined[1:] >> 32 == joined[:-1] >> 32
    flags = np.zeros(len(classes), np.uint8)
    flags[joined[1:][same] & 0xFFFFFFFF] |= EARLIER
    flags[joined[:-1][same] & 0xFFFFFFFF] |= LATER
    return flags


FOUND = "bucket long, names binary, sizes binary, flags binary"


def match_part(rows: pa.Table, length: int) -> pa.Table:
    """For the pieces of one part: which of their windows stand elsewhere, before or after."""
    lengths = np.array([len(x) // 8 for x in rows.column("names").to_pylist()])
    bucket = np.repeat(rows.column("bucket").to_numpy(), lengths)
    name, ids, place, size = (unpacked(rows.column(c), k) for c, k in
                              (("names", np.uint64), ("ids", np.int64), ("places", np.int64), ("sizes", np.int64)))
    several, texts = unpacked(rows.column("several"), np.bool_), b"".join(rows.column("texts").to_pylist())
    held = np.where(size > 0, size + length - 1, 0)
    begin = np.cumsum(held) - held
    # In order of position: by document, then by place.
    order = np.lexsort((place, bucket, ids))
    long, alone = order[size[order] > 0], order[size[order] == 0]
    flags = [np.empty(0, np.uint8)] * len(order)
    if len(long):
        text = b"".join([texts[a : a + n] for a, n in zip(begin[long].tolist(), held[long].tolist())])
        piece, number = spread(size[long])
        starts = np.cumsum(held[long]) - held[long]
        found = copies(suffix_ranks(np.frombuffer(text, np.uint8), length)[starts[piece] + number])
        for i, mine in zip(long.tolist(), np.split(found, np.cumsum(size[long])[:-1])):
            flags[i] = mine
    if len(alone):
        found = copies(np.unique(name[alone], return_inverse=True)[1]) | several[alone] * np.uint8(LATER)
        for i, k in zip(alone.tolist(), range(len(alone))):
            flags[i] = found[k : k + 1]
    told = np.array([i for i, mine in enumerate(flags) if mine.any()], np.int64)
    told = told[np.argsort(bucket[told], kind="stable")]
    groups = np.split(told, np.flatnonzero(np.diff(bucket[told])) + 1) if len(told) else []
    return pa.table({
        "bucket": pa.array([int(bucket[g[0]]) for g in groups], pa.int64()),
        "names": pa.array([packed(name[g]) for g in groups], pa.binary()),
        "sizes": pa.array([packed(size[g]) for g in groups], pa.binary()),
        "flags": pa.array([b"".join([packed(flags[i]) for i in g]) for g in groups], pa.binary()),
    })


def looked_up(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    """For each name its place among the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(names), -1)
    at = np.minimum(np.searchsorted(known, names), len(known) - 1)
    return np.where(known[at] == names, at, -1)


def first_of_each(names: np.ndarray) -> np.ndarray:
    """Whether each name stands here for the first time."""
    first = np.zeros(len(names), bool)
    first[np.unique(names, return_index=True)[1]] = True
    return first


def window_flags(mine: Pieces, found: pa.Table) -> np.ndarray:
    """Per window of the bucket, whether it also stands earlier and later."""
    flags = np.zeros(len(mine.at), np.uint8)
    # Copies of a whole piece within the bucket.
    name, group, times = np.unique(mine.name, return_inverse=True, return_counts=True)
    first = first_of_each(mine.name)
    own = np.where(first, np.where(times[group] > 1, LATER, 0), EARLIER).astype(np.uint8)
    flags |= np.repeat(own, mine.size)
    if not found.num_rows:
        return flags
    names, sizes, told = unpacked(found.column("names"), np.uint64), unpacked(found.column("sizes"), np.int64), unpacked(found.column("flags"), np.uint8)
    begin = np.cumsum(np.maximum(sizes, 1)) - np.maximum(sizes, 1)
    long, alone = (which[np.argsort(names[which])] for which in (np.flatnonzero(sizes > 0), np.flatnonzero(sizes == 0)))
    at = looked_up(mine.name, names[long])
    answered = np.flatnonzero(at >= 0)
    piece, number = spread(mine.size[answered])
    flags[mine.first[answered][piece] + number] |= told[begin[long][at[answered]][piece] + number]
    if len(alone):
        windows = mine.windows_of(np.flatnonzero(at < 0))
        hashes = mine.window(mine.at[windows])
        at = looked_up(hashes, names[alone])
        windows, hashes, at = windows[at >= 0], hashes[at >= 0], at[at >= 0]
        flags[windows] |= told[begin[alone][at]] | np.where(first_of_each(hashes), 0, EARLIER).astype(np.uint8)
    return flags


CUT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def cut_bucket(docs: pa.Table, found: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """The texts of one bucket without the bytes that repeated windows cover."""
    mine = Pieces(docs, length)
    gone = mine.at[(window_flags(mine, found) & (EARLIER if keep_first else EARLIER | LATER)) > 0]
    edges = np.zeros(len(mine.bytes) + 1, np.int8)
    edges[gone] += 1
    edges[gone + length] -= 1
    covered = np.cumsum(edges[:-1], dtype=np.int32) > 0
    # A span ends with its document, even if the next one begins with another.
    begins, ends = covered.copy(), covered.copy()
    filled = mine.sizes > 0
    inner = np.ones(len(covered) + 1, bool)
    inner[mine.starts[filled]] = inner[-1] = False
    begins[1:] &= ~(covered[:-1] & inner[1:-1])
    ends[:-1] &= ~(covered[1:] & inner[1:-1])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    owner = np.searchsorted(mine.starts, start, "right") - 1
    spans = pa.StructArray.from_arrays([start - mine.starts[owner], end - mine.starts[owner]], names=["start", "end"])
    counts = np.bincount(owner, minlength=len(mine.sizes))
    left = np.append(0, np.cumsum(~covered))[np.append(mine.starts, len(covered))]
    kept = mine.bytes[~covered].tobytes()
    offsets = lambda sums: pa.array(sums, pa.int32())
    return pa.table({
        "doc_id": mine.doc_ids,
        "n_bytes": mine.sizes,
        "spans": pa.ListArray.from_arrays(offsets(np.append(0, np.cumsum(counts))), spans),
        "kept": pa.array([kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())], pa.binary()),
    })


def cut_repeated_bytes(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """doc_id, n_bytes, spans (start and end of what was cut) and kept (the remaining bytes), one row per document.

    Every byte that a string of ``length`` bytes covers is cut if that string
    also stands earlier, or with ``keep_first`` false if it stands anywhere else.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A piece of text is up to four times as long as it has windows.
    buckets, parts = size // BUCKET_BYTES + 1, 4 * size // PART_BYTES + 1
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "bucket", F.pmod(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text")), F.lit(buckets))
    )
    # All three uses of ``rows`` group by bucket, so the texts are shuffled once.
    by_bucket = rows.groupBy("bucket")
    seen = by_bucket.applyInArrow(lambda mine: anchors(mine, length), ANCHORS)
    pieces = F.sum("pieces").over(Window.partitionBy("anchor"))
    shared = seen.select("bucket", "anchor", pieces.alias("all")).where("all > 1")
    told = shared.select("bucket", "anchor", (F.col("all") > CROWDED).alias("crowded"))
    dealt = by_bucket.cogroup(told.groupBy("bucket")).applyInArrow(
        lambda mine, asked: deal_pieces(mine, asked, length, parts), DEALT
    )
    found = dealt.groupBy("part").applyInArrow(lambda part: match_part(part, length), FOUND)
    return by_bucket.cogroup(found.groupBy("bucket")).applyInArrow(
        lambda mine, answers: cut_bucket(mine, answers, length, keep_first), CUT
    )
