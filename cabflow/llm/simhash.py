"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
all word shingles. Two texts are linked if their fingerprints differ in few
bits. Fingerprints are cut into segments; a pair within the distance must have
a segment in which it differs by no more than that segment's small radius, so
looking up every value in this Hamming ball finds all pairs. Complete distances
are checked before a link counts.

Copies share a fingerprint and are looked up once. Within a group of similar
fingerprints only a spanning forest of the links leaves a task, never all
pairs. Segment values that very many fingerprints share are split over tasks.

Defined results: a null text counts as empty; texts without words have
fingerprint zero and are linked like others; rows without a ``doc_id`` get a
fingerprint and the component of equal fingerprints but make no links; repeated
rows share a component; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import smallest_reachable
from cabflow.session import ensure_checkpoint_dir

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of one segment value that a single task compares others with.
BLOCK = 4096
#: Fingerprints per segment value up to which comparing them costs less than more lookups would.
FULL_SLOT = 512
#: Size of the table of crowded segment values up to which it is sent to all tasks.
SENT_BYTES = 8 << 20
#: Pairs compared at once within a task.
PAIRS_AT_ONCE = 1 << 20

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of one text."""
    tokens = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(tokens) - shingle_words + 1)
    last = ends[-n:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last)])
    ones = np.zeros(BITS, np.int64)
    raw = np.frombuffer(hashes, np.uint8).reshape(n, BITS // 8)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(raw[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def simhash_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint (long) of a text column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and simhash (long), one row per input row."""
    return docs.select("doc_id", simhash_of(F.col("text"), shingle_words).alias("simhash"))


def hex_digits(simhash: Column) -> Column:
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def segments(n: int, max_bits: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment for ``n`` fingerprints.

    Segments are as many as possible while chance alone puts at most ``FULL_SLOT``
    fingerprints at one value, so lookups return few chance matches at any size.
    Radii sum to ``max_bits - segments + 1``: a pair further apart than its
    radius in every segment is further apart than ``max_bits`` in total.
    """
    most = max(2, min(max_bits, BITS // max(1, (n // FULL_SLOT).bit_length())))
    spare = max(0, max_bits - most + 1)
    out, shift = [], 0
    for i in range(most):
        width = (BITS - shift) // (most - i)
        out.append((shift, width, spare // most + (i < spare % most)))
        shift += width
    return out


def ball(width: int, radius: int) -> list[int]:
    """All differences of at most ``radius`` bits within ``width`` bits, nothing included."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest linked node) that connect what the pairs (a, b) connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for side in (label[x], label[y], x, y):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    hung = label != np.arange(len(nodes))
    return nodes[hung], nodes[label[hung]]


def link_sorted(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links found in rows sorted by slot, each slot's table entries before its lookups."""
    slots, prints, ids = (np.empty(0, t) for t in (np.int64, np.uint64, np.int64))
    for frame in frames:
        slot, lookup = frame["slot"].to_numpy(), frame["lookup"].to_numpy().astype(bool)
        bits, node = frame["simhash"].to_numpy().view(np.uint64), frame["node"].to_numpy()
        slots, prints, ids = (np.concatenate([x, y[~lookup]]) for x, y in ((slots, slot), (prints, bits), (ids, node)))
        low = np.searchsorted(slots, slot[lookup], "left")
        count = np.searchsorted(slots, slot[lookup], "right") - low
        bits, node = bits[lookup], node[lookup]
        total = np.cumsum(count)
        at = 0
        while at < len(count):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
            n = count[at:to]
            left = np.repeat(np.arange(at, to), n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[at:to], n)
            near = np.bitwise_count(bits[left] ^ prints[right]) <= max_bits
            near &= node[left] != ids[right]
            if near.any():
                a, b = forest(node[left[near]], ids[right[near]])
                yield pd.DataFrame({"a": a, "b": b})
            at = to
        stay = slots == slot[-1] if len(slot) else slots == slots
        slots, prints, ids = slots[stay], prints[stay], ids[stay]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """a and b: links that connect all of ``prints`` (node, simhash: distinct) within ``max_bits``."""
    parts = segments(prints.count(), max_bits)

    def slot(i: int, shift: int, width: int, flips) -> F.Column:
        value = F.shiftrightunsigned("simhash", shift).bitwiseAND((1 << width) - 1)
        return F.xxhash64(F.lit(i), value.bitwiseXOR(flips))

    entries = prints.select(
        "node", "simhash", F.explode(F.array(*(slot(i, s, w, F.lit(0)) for i, (s, w, _) in enumerate(parts)))).alias("key")
    )
    asked = None
    for i, (shift, width, radius) in enumerate(parts):
        flips = F.explode(F.array(*(F.lit(x).cast("long") for x in ball(width, radius))))
        one = prints.select("node", "simhash", flips.alias("flip")).select(
            "node", "simhash", slot(i, shift, width, F.col("flip")).alias("key")
        )
        asked = one if asked is None else asked.unionByName(one)
    # A value shared by very many fingerprints: its entries are dealt over blocks, its lookups go to every block.
    crowded = (
        entries.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    ).checkpoint()
    found = crowded.count()
    if found:
        crowded = F.broadcast(crowded) if found * 16 <= SENT_BYTES else crowded
        entries, asked = (x.join(crowded, "key", "left") for x in (entries, asked))
    else:
        entries, asked = (x.withColumn("blocks", F.lit(1)) for x in (entries, asked))
    block = F.coalesce(F.col("blocks"), F.lit(1))
    entries = entries.withColumn("block", F.pmod(F.xxhash64("node"), block).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), block - 1)))
    rows = entries.withColumn("lookup", F.lit(0)).unionByName(asked.withColumn("lookup", F.lit(1)))
    return (
        rows.select("node", "simhash", "lookup", F.xxhash64("key", "block").alias("slot"))
        .repartition("slot")
        .sortWithinPartitions("slot", "lookup")
        .mapInPandas(lambda frames: link_sorted(frames, max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (smallest reachable doc_id), one row per input row."""
    ensure_checkpoint_dir(docs.sparkSession)
    printed = fingerprints(docs, shingle_words).checkpoint()
    distinct = printed.groupBy("simhash").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = smallest_reachable(links(distinct.where("node is not null"), max_bits))
    component = distinct.join(roots, "node", "left").select("simhash", F.coalesce("root", "node").alias("component_id"))
    return printed.join(component, "simhash").select(
        "doc_id", hex_digits(F.col("simhash")).alias("fingerprint"), "component_id"
    )
