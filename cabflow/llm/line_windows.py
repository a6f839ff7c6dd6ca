"""Removing passages of three or more lines that stand earlier in the corpus.

Every run of three consecutive lines is hashed. A window that occurs again,
in a later document or further down in the same one, marks its lines, and the
marks of overlapping windows merge into whole passages, which are cut. The
first occurrence always stays complete.

Defined results: lines without a word are no part of windows and stay; a text
of fewer than three lines with words is never cut; documents are ordered by
``doc_id``; repeated rows of one document (same id and text) count once and
get the same result; rows with a null id or text pass unchanged. Extra columns
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.columns import has_word, let
from cabflow.session import ensure_checkpoint_dir

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """doc_id, version (hash of the text), at and end (numbers of the first and last line) and two hashes per window."""

    def windows(lines: Column) -> Column:
        text = lambda i: F.get(lines, i)["line"]
        hashed = F.transform(
            lines,
            lambda x, i: F.struct(
                x["at"].alias("at"),
                F.get(lines, i + (WINDOW - 1))["at"].alias("end"),
                F.xxhash64(x["line"], text(i + 1), text(i + 2)).alias("h1"),
                F.hash(x["line"], text(i + 1), text(i + 2)).alias("h2"),
            ),
        )
        return F.slice(hashed, F.lit(1), F.greatest(F.size(lines) - (WINDOW - 1), F.lit(0)))

    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    lines = F.filter(numbered, lambda x: has_word(x["line"]))
    return (
        docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), F.explode(let(lines, windows)).alias("w"))
        .select("doc_id", "version", "w.*")
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, version and ``repeated``: the numbers of the lines to cut, for documents that have any."""
    ensure_checkpoint_dir(docs.sparkSession)
    windows = line_windows(docs).checkpoint()
    place = F.struct("doc_id", "version", "at", "end")
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        # Within a struct the hashes are dealt anew, so that the join may split a window that very many places share.
        .select(F.struct("h1", "h2").alias("window"), "first")
    )
    same_window = (F.col("h1") == F.col("window.h1")) & (F.col("h2") == F.col("window.h2"))
    later = windows.join(first, same_window).where(place != F.col("first"))
    same_text = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.version") == F.col("version"))
    start = F.when(same_text, F.greatest("at", F.col("first.end") + 1)).otherwise(F.col("at"))
    return (
        later.select("doc_id", "version", start.alias("start"), "end")
        .where("start <= end")
        .select("doc_id", "version", F.explode(F.sequence("start", "end")).alias("line"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("repeated"))
    )


def cut_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_lines_cut`` in place of any such column."""
    ids = repeated_lines(docs).toDF("cut_id", "cut_version", "repeated")
    same_text = F.xxhash64(docs["text"]) == ids["cut_version"]
    joined = docs.join(ids, (docs["doc_id"] == ids["cut_id"]) & same_text, "left")

    def kept(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        return F.transform(F.array_sort(F.array_except(numbers, ids["repeated"])), lambda i: F.get(lines, i))

    cut = F.array_join(let(F.split(docs["text"], "\n"), kept), "\n")
    text = F.when(ids["repeated"].isNull(), docs["text"]).otherwise(cut)
    others = [docs[c] if c != "text" else text.alias("text") for c in docs.columns if c != "n_lines_cut"]
    return joined.select(*others, F.coalesce(F.size(ids["repeated"]), F.lit(0)).alias("n_lines_cut"))
