"""Licences named or quoted in text, by a positional index of rare words.

Each licence name and template has a mandatory phrase, indexed by word and
position. How rare words are is counted over the corpus. In a text, the licence
words that it holds are looked up from the rarest on, until each phrase whose
words all occur has had its share of lookups; intersecting the positions that
they imply leaves the places where the whole phrase is compared. A template
counts if enough of its words stand around that phrase, weighted by how rare
they are, so a licence that is quoted in part is found too. Of names that begin
at one place the longest counts.

Words are runs of ASCII letters (in lower case), digits and all other
characters beyond ASCII. Defined results: a null text counts as empty and has
no licence; repeated rows get the same result; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further names of licences.
NAMES = {
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution non commercial share alike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
    "creative commons attribution non commercial no derivatives": "cc-by-nc-nd",
    "boost software license": "boost",
    "eclipse public license": "epl",
}

#: Licence texts: label, a characteristic passage, and the phrase that must stand in it unchanged and in no other licence.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
     " documentation files", "free of charge to any person obtaining a copy"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
     " the following conditions are met", "redistribution and use in source and binary forms"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by"
     " the free software foundation", "the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     "except in compliance with the license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
     " granted", "for any purpose with or without fee"),
    ("cc-by", "licensed under a creative commons attribution international license", "creative commons attribution"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related rights",
     "has waived all copyright and related"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of"
     " the software", "shall be included in all copies or substantial portions"),
    ("mit", "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the"
     " authors or copyright holders be liable for any claim damages or other liability",
     "in no event shall the authors or copyright holders be liable"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following"
     " disclaimer", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "any express or implied warranties including but not limited to the implied warranties of merchantability and"
     " fitness for a particular purpose are disclaimed", "and fitness for a particular purpose are disclaimed"),
    ("gpl", "without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general"
     " public license for more details", "see the gnu general public license for more details"),
    ("apache", "software distributed under the license is distributed on an as is basis without warranties or conditions of"
     " any kind either express or implied", "distributed on an as is basis without warranties or conditions"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software including"
     " all implied warranties", "disclaims all warranties with regard to this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
     "in no event will the authors be held liable"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original"
     " software", "altered source versions must be plainly marked"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
     " accompanying documentation covered by this license", "to any person or organization obtaining a copy"),
)
#: Words of a text looked up per mandatory phrase, and the share of a template's weight that must be in place.
RARE_WORDS = 3
LEAST_SHARE = 0.5

#: A-Z in lower case; every other ASCII character but digits and a-z becomes a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


VOCABULARY = frozenset(w for text in (*PHRASES, *NAMES, *(t for _, t, _ in TEMPLATES)) for w in tokens(text))


class Entry(NamedTuple):
    """A phrase or template: its words with their weights, and the mandatory phrase that starts at ``at``."""

    label: str
    words: list[bytes]
    weights: list[float]
    phrase: list[bytes]
    at: int
    lookups: int
    base: bool


class Index:
    """Postings of all words of the mandatory phrases, given how many documents hold each word."""

    def __init__(self, holders: dict[str, int], documents: int):
        self.rarity = {w: math.log((1 + documents) / (1 + holders.get(w.decode(), 0))) + 1e-6 for w in VOCABULARY}
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.entries: list[Entry] = []
        named = [(label, phrase, phrase, names is PHRASES) for names in (PHRASES, NAMES) for phrase, label in names.items()]
        for label, text, must, base in named + [(*t, False) for t in TEMPLATES]:
            words, phrase = tokens(text), tokens(must)
            at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
            for i, word in enumerate(phrase):
                self.postings.setdefault(word, []).append((len(self.entries), i))
            lookups = min(RARE_WORDS, len(phrase))
            self.entries.append(Entry(label, words, [self.rarity[w] for w in words], phrase, at, lookups, base))
        self.needed = [frozenset(e.phrase) for e in self.entries]

    def candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(entry, first word) of the places where the rarest words of the text stand as in a mandatory phrase."""
        held: dict[bytes, list[int]] = {}
        for at, word in enumerate(words):
            if word in self.postings:
                held.setdefault(word, []).append(at)
        left = {i: self.entries[i].lookups for i, needed in enumerate(self.needed) if needed <= held.keys()}
        starts: dict[int, set[int]] = {}
        for word in sorted(held, key=lambda w: (-self.rarity[w], w)) if left else ():
            for entry, i in self.postings[word]:
                if left.get(entry):
                    left[entry] -= 1
                    implied = {at - i for at in held[word]}
                    starts[entry] = starts[entry] & implied if entry in starts else implied
        for entry, places in starts.items():
            for start in places:
                yield entry, start

    def share(self, entry: Entry, words: list[bytes], start: int) -> float:
        """The part of a template's weight that stands in place around its mandatory phrase at ``start``."""
        there = enumerate(zip(entry.words, entry.weights), start - entry.at)
        in_place = (weight for i, (word, weight) in there if 0 <= i < len(words) and words[i] == word)
        return min(1.0, sum(in_place) / sum(entry.weights))

    def scan(self, text: str | None) -> dict:
        """Word count, places of the named phrases, and labels with the best score."""
        words = tokens(text)
        found, longest = [], {}
        for number, start in self.candidates(words):
            entry = self.entries[number]
            size = len(entry.phrase)
            if start >= 0 and words[start : start + size] == entry.phrase:
                share = 1.0 if entry.base else self.share(entry, words, start)
                if share >= LEAST_SHARE:
                    found.append((entry, start, share))
                    longest[start] = max(size, longest.get(start, 0))
        counted = [(e, start, share) for e, start, share in found if e.base or len(e.phrase) == longest[start]]
        return {
            "n_words": len(words), "places": sorted(start for e, start, _ in counted if e.base),
            "named": sorted({e.label for e, _, _ in counted if e.base}), "labels": sorted({e.label for e, _, _ in counted}),
            "score": max((share for _, _, share in counted), default=0.0),
        }


def word_holders(docs: DataFrame) -> dict[str, int]:
    """How many documents hold each word of the phrases and templates: one number per word, however large the corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(VOCABULARY.intersection(tokens(text)))
        words = pd.Series([w.decode() for w in held], dtype=object)
        yield pd.DataFrame({"word": words, "held": pd.Series(list(held.values()), dtype="int64")})

    counted = docs.select("text").mapInPandas(count, "word string, held long")
    return {r.word: r.held for r in counted.groupBy("word").agg(F.sum("held").alias("held")).collect()}


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, places (word numbers of the named phrases), named, labels and score, one row per document."""
    index = Index(word_holders(docs), docs.count())

    @F.pandas_udf("n_words long, places array<long>, named array<string>, labels array<string>, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.scan(t) for t in texts], columns=["n_words", "places", "named", "labels", "score"])

    return docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")
