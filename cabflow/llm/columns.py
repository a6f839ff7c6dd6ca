"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: the space and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"
BETWEEN_WORDS = "[ \\t\\n\\x0B\\f\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row.

    A column used inside a lambda would be computed again for every element;
    binding it as the only element of an array avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Elements that are summed, or characters that are cut from, at once.
SUMMED = 64
BLOCK_BITS = 12


def running_sums(numbers: Column) -> Column:
    """The sum up to and including each element of an array of integers.

    Every step copies the sums before it, so blocks are summed first and then joined.
    """

    def up_to(values: Column, value: Callable[[Column], Column]) -> Column:
        step = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + value(x)))
        return F.aggregate(values, F.array(F.lit(0)), step)

    def joined(blocks: Column) -> Column:
        before = F.slice(up_to(blocks, lambda x: F.element_at(x, -1)), F.lit(1), F.size(blocks))
        shifted = lambda block, base: F.transform(F.slice(block, F.lit(2), F.size(block) - 1), lambda x: x + base)
        return F.flatten(F.zip_with(blocks, before, shifted))

    def blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(SUMMED))
        return F.transform(starts, lambda at: up_to(F.slice(values, at, F.lit(SUMMED)), lambda x: x))

    return let(let(numbers, blocks), joined)


def text_blocks(text: Column) -> Column:
    """A text in blocks of equal length, for :func:`cut_from`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << BLOCK_BITS}}}"), F.lit(0))


def cut_from(blocks: Column, start: Column, size: Column) -> Column:
    """``size`` characters from ``start`` (from 0) of a text in blocks, without a walk through all that stands before."""
    first = F.shiftright(start, BLOCK_BITS)
    count = F.shiftright(start + size - 1, BLOCK_BITS) - first + 1
    near = F.array_join(F.slice(blocks, first + 1, count), "")
    return F.substring(near, start - F.shiftleft(first, BLOCK_BITS) + 1, size)


def words(text: Column) -> Column:
    """The words of a text, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES)) != ""


def semi_join(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is (or with ``keep=False`` is not) in the one-column ``ids``.

    Null ids match each other. The columns of ``docs`` stay as they are.
    """
    wanted = ids.toDF("doc_id")
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi" if keep else "left_anti")
