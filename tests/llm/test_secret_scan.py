"""Random strings are found wherever they stand. All keys are made up for these tests."""

import string

import numpy as np

from cabflow.llm import secret_scan

WORDS = "alpha beta gamma delta zeta theta iota kappa omicron sigma".split()


def keys(alphabet: str, size: int, n: int) -> list[str]:
    random = np.random.default_rng(size)
    return ["".join(random.choice(list(alphabet), size)) for _ in range(n)]


def test_keys_without_words_before_them_are_found(spark):
    made = keys(string.ascii_letters + string.digits, 40, 100)
    text = " ".join(WORDS * 3)
    texts = [f"{text} {k}" for k in made[:60]]
    texts += [*made[60:70], *(f"{'Ключ доступа ' * 9}{k}" for k in made[70:80]), "\n".join(made[80:])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: sum(x.kind == "random" for x in r.found) for r in secret_scan.find_secrets(rows).collect()}
    assert sum(got[i] for i in range(60)) >= 58
    assert sum(got[i] for i in range(60, 80)) >= 19 and got[80] >= 19


def test_long_keys_of_every_encoding_pass_as_random(spark):
    letters = string.ascii_letters + string.digits
    kinds = [(string.ascii_uppercase + string.digits, 64), (letters, 800), (letters + "+/", 1600), (letters + "-_", 2400)]
    rows = spark.createDataFrame([(i, k) for i, kind in enumerate(kinds) for k in keys(*kind, 40)], "kind int, key string")
    far = rows.select("kind", secret_scan.deviation(rows["key"]).alias("far")).where(f"far < {secret_scan.FURTHEST}")
    passed = [r.kind for r in far.collect()]
    assert all(passed.count(i) >= 38 for i in range(len(kinds)))
