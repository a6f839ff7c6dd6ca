"""Periodic runs against a plain search of every period, on small texts made up for these tests."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import periodic_runs as P


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1) if end > start + q else start + 1
    # A stretch that a neighbour extends is not a run of its own.
    whole = [(s, n, q) for (s, n), q in found.items() if s == 0 or words[s - 1] != words[s - 1 + q]]
    return sorted(whole, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=6), max_size=5))
def test_equals_plain_search(pieces):
    texts = [[w for phrase, times in text for w in phrase * times] for text in pieces]
    got = P.find_runs([np.array(t, np.int64) for t in texts])
    assert [[tuple(r) for r in g.tolist()] for g in got] == [plain_runs(t) for t in texts]


def test_common_extensions():
    rng = np.random.default_rng(1)
    base = np.tile(rng.integers(0, 3, 40), 6)
    items = np.concatenate([base, rng.integers(0, 2, 60), 100 + np.arange(P.MODULUS)])
    one, other = np.divmod(np.arange(300 * 300), 300)
    one, other = one[one != other], other[one != other]
    for a, b, got in zip(one[::7], other[::7], P.CommonExtensions(items).of(one, other)[::7]):
        n = 0
        while max(a, b) + n < len(items) and items[a + n] == items[b + n]:
            n += 1
        assert got == n


def test_table_of_texts(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \t\n", "one", "a b " * 3, "a  b\n" * 4, "x " * 6, "Été  z " * 30 + "end", "go " + "a b c d e " * 500,
             " ".join(rng.choice(list("abc"), 4000)), "x " * 5]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, "k " * 9, "", ""), (6, "x " * 6, "", "")]
    got = P.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, period string").repartition(2)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "k " * 9 if row.doc_id is None else texts[row.doc_id]
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == runs
        assert row.collapsed == plain_collapse(words, runs)


def test_blocks_cover_all_rows(monkeypatch):
    monkeypatch.setattr(P, "BLOCK_BYTES", 5)
    texts = ["abc", "de", None, "", "f" * 20, "g", None]
    blocks = list(P.by_size(iter([pa.RecordBatch.from_pydict({"t": texts})]), 0))
    assert [b.column(0).to_pylist() for b in blocks] == [["abc", "de", None, ""], ["f" * 20], ["g", None]]


def test_empty_table(spark):
    assert P.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
