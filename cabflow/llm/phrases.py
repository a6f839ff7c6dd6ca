"""Removing passages of words that stand in an earlier document.

A passage is a window of consecutive words. Three steps find and cut those that
an earlier document (one with a smaller id) holds as well:

1. Documents are dealt into buckets. Each bucket hashes its windows and sends
   every distinct one once, however many of its documents share it. Equal hashes
   of all buckets meet, and each bucket is told which windows some document of
   it must lose.
2. Each bucket takes the words of these confirmed windows from its documents and
   compiles them into Aho-Corasick automata, a bounded number of windows each.
3. All documents of the bucket stream through its automata, which locate every
   occurrence; covered words are cut.

An automaton never holds more than its own bucket's text, and a passage shared
by thousands of documents is sent once per bucket, not once per occurrence.

Words are split at spaces and the characters U+0009 to U+000D and compared
unchanged. Defined results: a null text has no words; a text shorter than a
window keeps all words; repeated rows of one document (same id) do not affect
each other and get the same result; rows without an id neither lose words nor
make others lose any; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Bytes of text per bucket of documents, and of hashes per group of windows.
BUCKET_BYTES = 4 << 20
GROUP_BYTES = 24 << 20
#: Windows compiled into one automaton.
PER_AUTOMATON = 120_000
#: Letters that a word is spelt with in an automaton.
LETTERS = 2

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = 1 << n.bit_length()
        for i, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def window_hashes(tokens: list[bytes], window: int = WINDOW) -> np.ndarray:
    """A 63-bit hash of every window of words, from running sums over their bytes."""
    n = len(tokens) - window + 1
    if n < 1:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(tokens) + b" ", np.uint8)
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])[:n]
    value = (sums[ends[window - 1 :]] - sums[starts]) * inverse[starts]
    value = (value ^ (value >> np.uint64(32))) * MIX
    return (value ^ (value >> np.uint64(29))) >> np.uint64(1)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


class BucketWindows:
    """The distinct windows of a bucket's documents, those of one group of windows together.

    ``docs`` holds (id, words) in ascending order of the ids, so a window belongs
    to the first document that has it. The same documents always give the same
    numbering, which lets a window be named by its number within its group.
    """

    def __init__(self, docs: list[tuple[int, list[bytes]]], groups: int, window: int):
        found = [window_hashes(tokens, window) for _, tokens in docs]
        sizes = np.array([len(x) for x in found], np.int64)
        hashes = np.concatenate([*found, np.empty(0, np.uint64)])
        document = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
        ids = np.array([x for x, _ in docs], np.int64)
        order = np.argsort(hashes, kind="stable")
        value = hashes[order]
        new = np.ones(len(value), bool)
        new[1:] = value[1:] != value[:-1]
        first, last = order[new], order[np.append(new[1:], True)[: len(new)]]
        shared = np.zeros(len(hashes), bool)
        shared[first] = ids[document[first]] != ids[document[last]]
        at = np.sort(first)
        group = (hashes[at] % np.uint64(groups)).astype(np.int32)
        at = at[np.argsort(group, kind="stable")]
        size = np.bincount(group, minlength=groups)
        self.start, self.size = np.cumsum(size) - size, size
        self.hashes, self.shared, self.document = hashes[at], shared[at], document[at]
        self.word = at - (np.cumsum(sizes) - sizes)[self.document]
        self.ids = ids


def in_order(docs: pd.DataFrame) -> pd.DataFrame:
    """The documents in one order whatever order they came in, those without an id last."""
    return docs.sort_values(["known", "doc_id", "version"], ascending=[False, True, True])


def hash_bucket(docs: pd.DataFrame, groups: int, window: int) -> pd.DataFrame:
    """Per group of windows, one row with the bucket's distinct windows and the documents that they belong to.

    ``marked`` holds each window's hash, doubled, plus one if another document
    of the bucket has the window as well. ``ids`` and ``counts`` say how many of
    them in turn belong to which document.
    """
    known = in_order(docs[docs["known"]])
    mine = BucketWindows([(r.doc_id, split_words(r.text)) for r in known.itertuples(index=False)], groups, window)
    marked = (mine.hashes // np.uint64(groups)) * np.uint64(2) + mine.shared
    bucket = int(docs["bucket"].iloc[0])
    rows = []
    for g in np.flatnonzero(mine.size).tolist():
        there = slice(mine.start[g], mine.start[g] + mine.size[g])
        owner = mine.document[there]
        runs = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        counts = np.diff(np.append(runs, len(owner))).astype(np.int32)
        rows.append((g, bucket, mine.ids[owner[runs]].tobytes(), counts.tobytes(), marked[there].tobytes()))
    return pd.DataFrame(rows, columns=["part", "bucket", "ids", "counts", "marked"])


def confirm(rows: pd.DataFrame) -> pd.DataFrame:
    """For one group of windows: per bucket, the windows that a document there must lose.

    ``marks`` holds the window's number within its bucket and group, doubled,
    plus one if the document that it belongs to must lose it too.
    """
    whole = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
    document = np.repeat(whole("ids", np.int64), whole("counts", np.int32))
    marked = whole("marked", np.uint64)
    sizes = np.array([len(x) // 8 for x in rows["marked"]])
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(marked >> np.uint64(1))
    value = marked[order] >> np.uint64(1)
    new = np.concatenate([[True], value[1:] != value[:-1]])
    first = np.minimum.reduceat(document[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    later = np.zeros(len(marked), bool)
    later[order] = document[order] > first
    lost = np.flatnonzero(later | (marked % np.uint64(2) == 1))
    row = np.searchsorted(begins, lost, "right") - 1
    marks = (2 * (lost - begins[row]) + later[lost]).astype(np.int32)
    told, at = np.unique(row, return_index=True)
    return pd.DataFrame({
        "bucket": rows["bucket"].to_numpy()[told],
        "part": rows["part"].to_numpy()[told],
        "marks": [x.tobytes() for x in np.split(marks, at[1:])] if len(told) else [],
    })


def confirmed_windows(
    docs: list[tuple[int, list[bytes]]], replies: pd.DataFrame, groups: int, window: int
) -> Iterator[tuple[int, int, int | None]]:
    """(document, first word, document's id if it keeps the window) of the windows that a bucket was told of."""
    if not len(replies):
        return
    mine = BucketWindows(docs, groups, window)
    marks = np.frombuffer(b"".join(replies["marks"]), np.int32)
    at = np.repeat(mine.start[replies["part"]], [len(x) // 4 for x in replies["marks"]]) + (marks >> 1)
    # In the order of the text, since automata of overlapping windows are built and followed much faster.
    order = np.lexsort((mine.word[at], mine.document[at]))
    at, loses = at[order], (marks & 1)[order]
    for i, word, lost in zip(mine.document[at].tolist(), mine.word[at].tolist(), loses.tolist()):
        yield i, word, None if lost else docs[i][0]


def spell(texts: list[list[bytes]]) -> list[str]:
    """Each text as a string in which every word has ``LETTERS`` letters of its own.

    An automaton tries the continuations of a state one by one, so words are spelt
    with few different letters. Each place in a word has its own letters; matches
    therefore begin and end at whole words.
    """
    numbers, distinct = pd.factorize(np.array([w for tokens in texts for w in tokens] or [b""], object))
    radix = math.isqrt(len(distinct)) + 1
    spelt = np.stack([numbers // radix, radix + numbers % radix], axis=1).astype("<u4")
    ends = np.cumsum([len(tokens) for tokens in texts]).tolist()
    return [spelt[a:b].tobytes().decode("utf-32-le") for a, b in zip([0, *ends], ends)]


def cut_bucket(docs: pd.DataFrame, replies: pd.DataFrame, groups: int, window: int) -> pd.DataFrame:
    """Locate the confirmed windows in all documents of a bucket and cut the words they cover."""
    docs = in_order(docs)
    held = [(r.doc_id if r.known else None, split_words(r.text)) for r in docs.itertuples(index=False)]
    covered = [np.zeros(len(tokens) + 1, np.int32) for _, tokens in held]
    coded = spell([tokens for _, tokens in held]) if len(replies) else []

    def locate(automaton: ahocorasick.Automaton) -> None:
        automaton.make_automaton()
        for (doc_id, _), words, marks in zip(held, coded, covered):
            if doc_id is None or len(words) < LETTERS * window:
                continue
            ends = [end for end, keeper in automaton.iter(words) if keeper != doc_id]
            if ends:
                at = np.array(ends) // LETTERS
                np.add.at(marks, at - (window - 1), 1)
                np.add.at(marks, at + 1, -1)

    automaton = None
    for i, word, keeper in confirmed_windows([x for x in held if x[0] is not None], replies, groups, window):
        if automaton is None:
            automaton = ahocorasick.Automaton()
        automaton.add_word(coded[i][LETTERS * word : LETTERS * (word + window)], keeper)
        if len(automaton) >= PER_AUTOMATON:
            locate(automaton)
            automaton = None
    if automaton is not None:
        locate(automaton)
    out = []
    for (_, tokens), marks in zip(held, covered):
        gone = np.cumsum(marks[:-1]) > 0
        kept = [w for w, g in zip(tokens, gone.tolist()) if not g] if gone.any() else tokens
        out.append((len(tokens), len(tokens) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
    result = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
    result.insert(0, "doc_id", docs["doc_id"].where(docs["known"]).astype("Int64").to_numpy())
    return result


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the remaining words, joined by single spaces), one row per document."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    # A text has at most one word per two bytes; about six is usual. Each window takes eight bytes.
    groups = size * 8 // 6 // GROUP_BYTES + 1
    rows = docs.select(
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNotNull().alias("known"), "text",
        F.xxhash64("text").alias("version"),
    ).withColumn("bucket", F.pmod(F.when(F.col("known"), F.xxhash64("doc_id")).otherwise(F.col("version")), F.lit(buckets)))
    # Both uses of ``rows`` group by bucket, so the texts are shuffled once.
    hashed = rows.groupBy("bucket").applyInPandas(
        lambda mine: hash_bucket(mine, groups, window),
        "part int, bucket long, ids binary, counts binary, marked binary",
    )
    replies = hashed.groupBy("part").applyInPandas(confirm, "bucket long, part int, marks binary")
    return rows.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInPandas(
        lambda mine, told: cut_bucket(mine, told, groups, window),
        "doc_id long, n_words long, n_removed long, kept string",
    )
