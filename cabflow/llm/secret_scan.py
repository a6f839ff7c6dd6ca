"""Secrets in text: known forms, and strings that pass a battery of randomness tests.

Known forms are credentials assigned to a telling name, access key ids and long
hexadecimal strings. Further spans come from long unbroken strings of key
characters. The encoding of each is inferred from its characters (hexadecimal,
base 32, letters and digits, base 64), and three statistics compare it with
random text over that alphabet: chi-squared for even use of the alphabet, the
number of runs above and below the middle of the alphabet, and the correlation
of neighbouring characters. Words and identifiers deviate; keys do not.

How often ordinary text looks as random is measured: a candidate comes with a
decoy of the same length, made of the ordinary words that stand before it. Per
class of lengths, over the whole corpus, the limit is the largest deviation at
which decoys make up no more than a set share of what passes. Candidates without
enough words before them do not shape it. For them, and where decoys are too few
to tell, a fixed limit holds as well, which random strings rarely exceed.

Positions count code points. Defined results: a null or empty text has no
spans; the time a very long text takes grows in proportion to its strings; repeated rows get the same result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.columns import cut_from, let, running_sums, text_blocks
from cabflow.session import ensure_checkpoint_dir

#: Kind, pattern, group whose length counts, and the least length.
FORMS = (
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: Encodings from the narrowest to the widest: name, pattern, characters in order.
ENCODINGS = (
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("hex upper", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base 32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base 36", "^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("base 36 upper", "^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("letters and digits", "^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base 64", "^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base 64 for addresses", "^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    ("any", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
#: Largest share of false finds accepted per class of lengths.
FALSE_DISCOVERY = 0.01
#: Deviation beyond which a string is not random whatever the decoys say; three standard normal squares rarely reach it.
FURTHEST = 20
#: Decoys that a class of lengths needs for a limit of its own, and the whole deviation accepted at most without
#: decoys; 99 of 100 random strings stay within it.
FEWEST_DECOYS = 20
UNMEASURED = 11
SPAN = "struct<start: int, rank: int, kind: string, end: int>"


def matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of the matches of a pattern whose group has at least ``least`` characters.

    The text between the matches, from a split at the same pattern, gives their positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.split(text, pattern, -1)
    empty = F.array().cast(f"array<{SPAN}>")

    def spans(found: Column) -> Column:
        sizes = F.transform(found["whole"], lambda x: F.length(x))
        steps = F.zip_with(F.slice(found["between"], F.lit(1), F.size(found["whole"])), sizes, lambda gap, size: F.length(gap) + size)
        places = F.arrays_zip(
            running_sums(steps).alias("end"), sizes.alias("size"),
            F.transform(found["counted"], lambda x: F.length(x)).alias("counted"),
        )
        return F.transform(
            F.filter(places, lambda x: x["counted"] >= least),
            lambda x: F.struct(
                (x["end"] - x["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["end"].alias("end")
            ),
        )

    found = F.struct(whole.alias("whole"), counted.alias("counted"), between.alias("between"))
    return F.when(text.rlike(pattern), let(found, spans)).otherwise(empty)


def deviation(value: Column) -> Column:
    """How far a string is from random text in its encoding: the sum of three squared, standardised statistics."""
    letters = F.lit(ENCODINGS[-1][2])
    for _, pattern, alphabet in reversed(ENCODINGS[:-1]):
        letters = F.when(value.rlike(pattern), F.lit(alphabet)).otherwise(letters)

    def statistics(x: Column) -> Column:
        at, n, size = x["at"], F.size(x["at"]).cast("double"), x["size"].cast("double")
        total = lambda items: F.aggregate(items, F.lit(0.0), lambda acc, y: acc + y)
        squares = total(
            F.transform(F.array_distinct(at), lambda k: F.pow(F.size(F.filter(at, lambda y: y == k)), F.lit(2.0)))
        )
        uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
        later = F.slice(at, F.lit(2), F.greatest(F.size(at) - 1, F.lit(0)))
        pairs = F.slice(F.zip_with(at, later, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), F.lit(1), F.size(later))
        middle = (size - 1) / 2
        changes = total(F.transform(pairs, lambda y: ((y["a"] > middle) != (y["b"] > middle)).cast("double")))
        runs = (2 * changes - (n - 1)) / F.sqrt(n - 1)
        moment = total(F.transform(pairs, lambda y: (y["a"] - middle) * (y["b"] - middle)))
        serial = moment * 12 / (size * size - 1) / F.sqrt(n - 1)
        return F.pow(F.greatest(uneven, F.lit(0.0)), F.lit(2.0)) + runs * runs + serial * serial

    def placed(alphabet: Column) -> Column:
        characters = F.filter(F.split(value, ""), lambda c: c != "")
        return F.struct(
            F.transform(characters, lambda c: F.instr(alphabet, c) - 1).alias("at"), F.length(alphabet).alias("size")
        )

    return let(let(letters, placed), statistics)


def length_class(size: Column) -> Column:
    """Classes whose bounds grow by half: 20, 30, 45, ..."""
    return F.floor(F.log(size / 20.0) / F.log(F.lit(1.5))).cast("int")


def limits(scored: DataFrame) -> dict[int, int]:
    """The largest accepted whole deviation per class of lengths, from (size, real, decoy) rows.

    Rows whose decoy is null count neither as real nor as decoys.
    """
    paired = F.col("decoy").isNotNull().cast("int")
    counted = (
        scored.select(
            length_class(F.col("size")).alias("lengths"),
            F.explode(F.array(F.struct(F.col("real").alias("far"), paired.alias("real"), F.lit(0).alias("decoys")),
                              F.struct(F.col("decoy").alias("far"), F.lit(0).alias("real"), paired.alias("decoys")))).alias("x"),
        )
        .where("x.far is not null")
        .groupBy("lengths", F.floor(F.least("x.far", F.lit(1000.0))).cast("int").alias("far"))
        .agg(F.sum("x.real").alias("real"), F.sum("x.decoys").alias("decoys"))
    )
    up_to = Window.partitionBy("lengths").orderBy("far")
    summed = counted.select(
        "lengths", "far", F.sum("real").over(up_to).alias("real"), F.sum("decoys").over(up_to).alias("decoys")
    )
    passed = F.when(F.col("decoys") <= FALSE_DISCOVERY * F.col("real"), F.col("far"))
    # One row per class of lengths; lengths grow by half from class to class, so they are few.
    found = summed.groupBy("lengths").agg(F.coalesce(F.max(passed), F.lit(-1)).alias("far"), F.max("decoys").alias("decoys"))
    return {r.lengths: r.far if r.decoys >= FEWEST_DECOYS else UNMEASURED for r in found.collect()}


def words_before(blocks: Column, start: Column, size: Column) -> Column:
    """The last ``size`` letters of the ordinary words that end before ``start`` in a text in blocks; null if too few stand near.

    Strings of key characters that are long or hold more than letters are no ordinary words.
    """
    reach = F.least(3 * size, start)
    # A word that the reach cuts may be the end of a longer string, so it is left out.
    whole = F.regexp_replace(cut_from(blocks, start - reach, reach), "^[A-Za-z0-9+/_-]+", "")
    plain = F.filter(F.split(whole, "[^A-Za-z0-9+/_-]+"), lambda w: (F.length(w) < 20) & w.rlike("^[A-Za-z]+$"))
    return let(F.array_join(plain, ""), lambda letters: F.when(F.length(letters) >= size, F.right(letters, size)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, known (spans of the known forms) and found (those and the random strings), each sorted.

    A span is (start, rank of its kind, kind, end). Random strings within a known span are not repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    known = F.concat(*(matches(text, p, group, least, kind, i) for i, (kind, p, group, least) in enumerate(FORMS)))
    spans = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.array_sort(known).alias("known"),
        matches(text, CANDIDATE, 0, 20, RANDOM, len(FORMS)).alias("strings"),
    )

    def judged(span: Column, blocks: Column) -> Column:
        size = span["end"] - span["start"]
        value = cut_from(blocks, span["start"], size)
        decoy = words_before(blocks, span["start"], size)
        return F.struct(
            span.alias("span"), size.alias("size"), deviation(value).alias("real"), deviation(decoy).alias("decoy")
        )

    blocks = F.when(F.size("strings") > 0, text_blocks(text))
    strings = let(blocks, lambda b: F.transform("strings", lambda span: judged(span, b)))
    scored = spans.select("doc_id", "known", strings.alias("strings")).checkpoint()
    far = limits(scored.select(F.explode("strings").alias("s")).select("s.size", "s.real", "s.decoy"))

    def passes(x: Column) -> Column:
        most = F.lit(-1)
        for lengths, value in far.items():
            most = F.when(length_class(x["size"]) == lengths, value).otherwise(most)
        most = F.when(x["decoy"].isNull(), F.least(most, F.lit(UNMEASURED))).otherwise(most)
        inside = F.exists("known", lambda k: (k["start"] <= x["span"]["start"]) & (x["span"]["end"] <= k["end"]))
        return (F.floor(x["real"]) <= F.least(most, F.lit(FURTHEST))) & ~inside

    more = F.transform(F.filter("strings", passes), lambda x: x["span"])
    return scored.select("doc_id", "known", F.array_sort(F.concat("known", more)).alias("found"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
