"""Judging web addresses by rules and by a block list held in a Bloom filter cascade.

Rules name a host, which covers its subdomains, and the beginning of a path;
the longest fitting rule decides. All other addresses are blocked if their host
is on the list.

The list is looked up without a join. The first filter of the cascade encodes
the listed hosts. Hosts of the corpus that pass it wrongly are encoded in a
second filter, listed hosts that pass that one in a third, and so on until
nothing passes wrongly. As all hosts to be judged took part, the answer is
exact. The filters are built and checked by Spark; only their bits, about two
bytes per listed host, are sent to all tasks. A long list is dealt over several
cascades by a hash of the host, which are built and used one after the other.

Defined results: an address that is null or without ``://`` has an empty host
and path and is allowed unless a rule or the list names the empty host;
repeated rows are judged alike; extra columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.session import ensure_checkpoint_dir

#: Verdict, host, beginning of the path.
Rule = tuple[str, str, str]

HASHES = 7
BITS_PER_KEY = 10
#: Size of the first filter of one cascade, about; a longer list is dealt over several cascades.
CASCADE_BYTES = 256 << 20


def host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The fitting rule with the most characters as (rule, verdict), or null; of equal ones the first in the alphabet."""
    found = None
    for verdict, domain, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        value = F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<rule: string, verdict: string>") if found is None else found


class Cascade:
    """Bloom filters that alternate between listed keys and keys that pass wrongly."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def depth(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of filters that each key passes before one refuses it."""
        depth = np.zeros(len(first), np.int64)
        for number, bits in enumerate(self.levels):
            at = np.flatnonzero(depth == number)
            passed = np.ones(len(at), bool)
            for i in range(HASHES):
                place = (first[at] + np.uint64(i) * second[at]) % np.uint64(8 * len(bits))
                passed &= (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            depth[at[passed]] += 1
        return depth

    def column(self, first: Column, second: Column) -> Column:
        cascade = self

        @F.pandas_udf("int")
        def depth(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series(cascade.depth(a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64)), dtype="int32")

        return depth(first, second)


def hashes(key: Column) -> tuple[Column, Column]:
    """Two hashes of a key; the second is odd."""
    return F.xxhash64(key), F.xxhash64(key, F.lit("step")).bitwiseOR(F.lit(1))


def filter_bits(keys: DataFrame, count: int) -> np.ndarray:
    """The bits of a Bloom filter over ``keys`` (first, second), merged by Spark in blocks of 4 KB."""
    size = -(-count * BITS_PER_KEY // 32768) * 32768

    @F.pandas_udf("array<long>")
    def places(a: pd.Series, b: pd.Series) -> pd.Series:
        first, second = a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64)
        found = [(first + np.uint64(i) * second) % np.uint64(size) for i in range(HASHES)]
        return pd.Series(list(np.stack(found, axis=1).astype(np.int64)))

    blocks = (
        keys.select(F.explode(places("first", "second")).alias("place"))
        .groupBy(F.floor(F.col("place") / 32768).alias("block"))
        .agg(F.bitmap_construct_agg((F.col("place") % 32768)).alias("bits"))
    )
    bits = np.zeros(size // 8, np.uint8)
    for row in blocks.toLocalIterator():
        bits[row.block * 4096 : row.block * 4096 + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def build_cascade(keys: DataFrame) -> Cascade:
    """The cascade for ``keys`` (first, second, listed: one row per key of the corpus)."""
    cascade = Cascade()
    wrong = keys.where("listed")
    while count := wrong.count():
        cascade.levels.append(filter_bits(wrong, count))
        # Filter k encodes listed keys if k is even; the others that pass all filters are wrong.
        depth = len(cascade.levels)
        passed = keys.where(F.col("listed") == F.lit(depth % 2 == 0))
        wrong = passed.where(cascade.column(F.col("first"), F.col("second")) == depth)
    return cascade


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule (null if none fits), verdict and listed, one row per page.

    ``listed`` has one column of blocked hosts.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    split = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    blocked = listed.toDF("blocked").where("blocked is not null").distinct()
    first, second = hashes(F.col("host"))
    hosts = split.select("host").distinct()
    keys = hosts.join(blocked, F.col("host") == F.col("blocked"), "left").select(
        "host", first.alias("first"), second.alias("second"), F.col("blocked").isNotNull().alias("listed")
    ).checkpoint()
    parts = keys.where("listed").count() * BITS_PER_KEY // (8 * CASCADE_BYTES) + 1
    part = lambda value: F.pmod(F.xxhash64(F.lit("part"), value), F.lit(parts))
    judged = split.withColumn("listed", F.lit(False))
    for number in range(parts):
        cascade = build_cascade(keys.where(part(F.col("first")) == number))
        on_list = cascade.column(first, second) % 2 == 1
        if parts > 1:
            on_list = F.when(part(first) == number, on_list).otherwise(F.col("listed"))
        judged = judged.withColumn("listed", on_list)
        if number < parts - 1:
            # Written, so that no task holds the bits of more than one cascade.
            judged = judged.checkpoint()
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("by", rule).select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed",
    )
