"""Operators against plain statements of their rules, on texts made up for these tests."""

import re
import string

import numpy as np
import pytest

from cabflow.llm import decontaminate, line_windows, secret_scan, url_filter

VOCABULARY = "alpha beta gamma delta zeta theta iota kappa omicron sigma tau upsilon".split()


def prose(random: np.random.Generator, n: int) -> str:
    return " ".join(random.choice(VOCABULARY, n))


def without_repeated_lines(texts: list[str]) -> list[str]:
    """Cuts lines of windows of three lines with words that stand earlier; the first window stays."""
    first, out = {}, []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            where, end = first.setdefault((lines[a], lines[b], lines[c]), (i, c))
            if (where, end) != (i, c):
                gone.update(range(max(a, end + 1) if where == i else a, c + 1))
        out.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return out


def test_repeated_lines_of_few_different_lines(spark):
    random = np.random.default_rng(5)
    texts = ["\n".join(random.choice(["a", "b", "c", "d", "", " "], n)) for n in random.integers(0, 14, 150)]
    texts += ["home\nabout\ncontact\n" + x for x in texts[:60]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_windows.cut_repeated_lines(rows).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeated_lines(texts)


def fewest_edits(piece: str, text: str) -> int:
    """Edits between ``piece`` and the part of ``text`` nearest to it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(piece, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(random: np.random.Generator, text: str, edits: int) -> str:
    for _ in range(edits):
        at = int(random.integers(0, len(text)))
        text = text[:at] + random.choice(["", "x", "yz"]) + text[at + int(random.integers(0, 2)) :]
    return text


def test_benchmark_passages_within_the_edits():
    random = np.random.default_rng(11)
    items = [prose(random, 14)[:size] for size in (80, 80, 80, 60, 40, 19, 12)]
    texts = [
        f"{prose(random, 6)} {edited(random, items[k % len(items)], k // len(items))} {prose(random, 6)}" for k in range(56)
    ]
    found = decontaminate.Pieces(list(enumerate(items))).search(texts)
    for text, leaks in zip(texts, found):
        near = {i for i, x in enumerate(items) if fewest_edits(x.strip(), text) <= len(x.strip()) * 4 // 80}
        assert {x["item_id"] for x in leaks} == near


def test_short_benchmark_items_match_as_whole_words(spark, monkeypatch):
    items = [(1, "Tau 7"), (2, "é"), (3, "42"), (4, "42"), (5, "..."), (6, prose(np.random.default_rng(1), 30))]
    texts = ["so TAU \n 7!", "tau 77", "café", "é 42", "421 142", None, "", items[5][1]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = None
    for size in (decontaminate.BLOCK_BYTES, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
        assert got == {0: [1], 1: [], 2: [], 3: [2, 3, 4], 4: [], 5: [], 6: [], 7: [6]}
        clean = decontaminate.without_leaks(docs, benchmark)
        assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {1, 2, 4, 5, 6}
        assert whole in (None, got)
        whole = got


def test_long_texts_with_many_strings_keep_their_places(spark):
    random = np.random.default_rng(2)
    letters = list(string.ascii_letters + string.digits)
    parts = [f"{prose(random, 9)} 😀 {''.join(random.choice(letters, 30))} token={k:08d}" for k in range(300)]
    text = "\n".join(parts)
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    known = [(m.start(), m.end()) for m in re.finditer("token=[0-9]+", text)]
    assert [(x.start, x.end) for x in row.known] == known
    strings = {(m.start(), m.end()) for m in re.finditer("[A-Za-z0-9]{30}", text)}
    found = {(x.start, x.end) for x in row.found if x.kind == "random"}
    assert found <= strings and len(found) > 280


@pytest.mark.parametrize("size", [url_filter.CASCADE_BYTES, 200])
def test_lists_of_any_size_are_exact(spark, monkeypatch, size):
    monkeypatch.setattr(url_filter, "CASCADE_BYTES", size)
    pages = spark.createDataFrame([(i, f"http://h{i}.net/", "clash") for i in range(2000)], "page_id long, url string, host string")
    listed = spark.createDataFrame([(f"h{i}.net",) for i in range(0, 2400, 5)], "x string")
    got = url_filter.judge_urls(pages, listed, [])
    assert {r.page_id for r in got.where("listed").collect()} == set(range(0, 2000, 5)) and got.count() == 2000
    assert url_filter.judge_urls(pages.limit(0), listed, []).collect() == []
