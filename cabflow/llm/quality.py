"""Quality rules whose thresholds follow each language and source.

Every document gets a few ratios (symbols, repeated lines and repeated phrases
per word, mean word length). Quantile sketches of each ratio are built per
language and source and merged per language; the thresholds are outlier fences
read from them, so a source with unusual but consistent text keeps its
documents. The fence of a small source leans on that of its language.
Documents under fixed minimum rules are refused in any case.

Defined results: a null text counts as empty; documents without words are
refused; null languages or sources form groups of their own; repeated rows are
judged alike; extra input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.columns import has_word, let, words
from cabflow.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Per ratio: the least distance of a fence from the quartile it starts at.
#: It keeps a group whose documents hardly differ from refusing small deviations.
UPPER_FENCES = {"symbol_ratio": 0.2, "dup_line_ratio": 0.3, "repeat_ratio": 0.2, "mean_word_chars": 3.0}
LOWER_FENCES = {"mean_word_chars": 2.0}
IQR_FACTOR = 3.0
SKETCH_K = 400
#: A source of this many documents has the same say in its fence as its language.
LANGUAGE_WEIGHT = 100


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more.

    A text with a repeated window gets one number per window, its hash above its
    position, so that sorting puts equal windows side by side; the positions of
    equal neighbours, sorted again, give the words they cover.
    """

    def windows(hashes: Column) -> Column:
        found = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return F.slice(found, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    def positions(keys: Column, bits: Column) -> Column:
        equal = F.filter(
            F.sequence(F.lit(1), F.size(keys) - 1),
            lambda j: F.call_function("shiftrightunsigned", F.get(keys, j).bitwiseXOR(F.get(keys, j - 1)), bits) == 0,
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        pairs = F.transform(
            equal, lambda j: F.array(F.get(keys, j - 1).bitwiseAND(mask), F.get(keys, j).bitwiseAND(mask))
        )
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes))).cast("int")
        keys = lambda b: F.sort_array(
            F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, b).bitwiseOR(i.cast("long")))
        )
        repeated = let(bits, lambda b: let(keys(b), lambda k: let(positions(k, b), covered)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(repeated)

    return let(let(F.transform(tokens, lambda word: F.xxhash64(word)), windows), count)


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules are made of, one row per input row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source", "text",
        words(F.col("text")).alias("tokens"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
    )
    return counted.select(
        "doc_id", "lang", "source",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("tokens")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def ratios() -> dict[str, Column]:
    """The judged ratios; null for a document without words."""
    n = F.nullif(F.col("n_words"), F.lit(0))
    return {
        "symbol_ratio": F.col("n_symbols") / n,
        "dup_line_ratio": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
        "repeat_ratio": F.col("n_repeat_words") / n,
        "mean_word_chars": F.col("word_chars") / n,
    }


def fences(measured: DataFrame) -> DataFrame:
    """lang, source and a lower and upper fence per ratio: one row per language and source."""
    names = list(UPPER_FENCES)
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(x, F.lit(SKETCH_K)).alias(x) for x in names)
    )
    languages = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(x).alias(x) for x in names))

    def limits(name: str, side: str) -> list[Column]:
        quartile = lambda q: F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))
        low, high = quartile(0.25), quartile(0.75)
        reach = IQR_FACTOR * (high - low)
        found = [(high + F.greatest(reach, F.lit(UPPER_FENCES[name]))).alias(f"{side}{name}_max")]
        if name in LOWER_FENCES:
            found.append((low - F.greatest(reach, F.lit(LOWER_FENCES[name]))).alias(f"{side}{name}_min"))
        return found

    own = sketches.select("lang", "source", "n", *(c for x in names for c in limits(x, "own_")))
    wide = languages.select(F.col("lang").alias("wide_lang"), *(c for x in names for c in limits(x, "wide_")))
    share = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    both = own.join(wide, F.col("lang").eqNullSafe(F.col("wide_lang")))
    ends = [f"{x}_max" for x in UPPER_FENCES] + [f"{x}_min" for x in LOWER_FENCES]
    return both.select(
        F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source"),
        *((share * F.col(f"own_{x}") + (1 - share) * F.col(f"wide_{x}")).alias(x) for x in ends),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    The counts are written once to the session's checkpoint folder, so the
    texts are read in a single pass although thresholds need all of them first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = text_counts(docs).checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    measured = counts.withColumns(ratios()).withColumn("base_failed", failed)
    limits = fences(measured.where("n_words > 0"))
    judged = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("fence_lang")) & F.col("source").eqNullSafe(F.col("fence_source")),
        "left",
    )
    outside = F.lit(False)
    for name in UPPER_FENCES:
        outside = outside | F.coalesce(F.col(name) > F.col(f"{name}_max"), F.lit(False))
    for name in LOWER_FENCES:
        outside = outside | F.coalesce(F.col(name) < F.col(f"{name}_min"), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~outside).alias("kept"),
        "lang", "source", *ratios(),
    )
