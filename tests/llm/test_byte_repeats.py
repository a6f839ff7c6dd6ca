"""Cut byte strings against a plain search of all windows, on small texts made up for these tests."""

import numpy as np
import pytest

from cabflow.llm import byte_repeats as B


def plain_cut(texts, length, keep_first):
    """Per text (in order of ids) what is left, and the spans that were cut."""
    places = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - length + 1):
            places.setdefault(t[k : k + length], []).append((i, k))
    out = []
    for i, t in enumerate(texts):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            where = places[t[k : k + length]]
            if len(where) > 1 and (not keep_first or where[0] != (i, k)):
                gone[k : k + length] = True
        edges = np.flatnonzero(np.diff(np.append(False, gone).astype(int)))
        out.append((bytes(np.frombuffer(t, np.uint8)[~gone[:-1]]), list(zip(edges[::2].tolist(), edges[1::2].tolist()))))
    return out


def made_up_texts(rng, letters, n=60):
    notice = "".join(rng.choice(list(letters), 45))
    texts = []
    for i in range(n):
        own = lambda m: "".join(rng.choice(list(letters), m))
        kind = i % 6
        texts.append([own(80), own(30) + notice + own(40), notice, own(10) + notice[5:40] + notice, own(3), "é" + own(2) * 40][kind])
    texts[12:15] = [texts[0], texts[0][:50] + "x" + texts[0][51:], texts[1] + texts[0]]
    return texts


@pytest.mark.parametrize("crowded", [0, 3, 2000])
@pytest.mark.parametrize("letters", ["ab", "abcdefghijkl"])
@pytest.mark.parametrize("keep_first", [True, False])
def test_equals_plain_search(spark, monkeypatch, crowded, letters, keep_first):
    monkeypatch.setattr(B, "BUCKET_BYTES", 700)
    monkeypatch.setattr(B, "PART_BYTES", 2000)
    monkeypatch.setattr(B, "CROWDED", crowded)
    texts = made_up_texts(np.random.default_rng(3), letters) + [None, ""]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = B.cut_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, kept string, bucket string").repartition(3), 20, keep_first)
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(texts)
    whole = [(t or "").encode() for t in texts]
    for i, (kept, spans) in enumerate(plain_cut(whole, 20, keep_first)):
        assert got[i].n_bytes == len(whole[i])
        assert (bytes(got[i].kept), [tuple(s) for s in got[i].spans]) == (kept, spans), i


def test_repeated_rows_and_rows_without_id(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long), (1, long), (None, long + "."), (None, None), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, bytes(r.kept)) for r in B.cut_repeated_bytes(docs).collect())
    assert kept == [(0, b""), (0, b"."), (1, b""), (1, long.encode()), (2, b"short")]
    assert {bytes(r.kept) for r in B.cut_repeated_bytes(docs, keep_first=False).collect()} == {b"", b".", b"short"}


def test_empty_table(spark):
    assert B.cut_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_ranks_are_lexicographic():
    text = np.random.default_rng(4).integers(97, 99, 300).astype(np.uint8)
    rank = B.suffix_ranks(text, 11)
    parts = [text[i : i + 11].tobytes() for i in range(290)]
    order = {p: i for i, p in enumerate(sorted(set(parts)))}
    assert rank.tolist() == [order[p] for p in parts]
