"""Decode raw JSON request bodies into the ten trip fields as text.

A body counts as a trip record only if, apart from surrounding white space, it
is exactly one strict JSON object: double quotes only, no NaN or Infinity
tokens, no comments and nothing after the closing brace. Spark's JSON reader
stops after the first value, so the body is read as the first of two elements
of an array whose second holds a hash of the body: whatever follows the object
then fails to parse, adds elements or keeps the second from being reached.

Field values keep their JSON text: a string gives its unescaped content, a
number its text as written ('2.10' stays '2.10', '-0' stays '-0'), true/false give
'true' and 'false', null or an absent key give null. Key matching is
case-sensitive. Spark renders numbers anew when it reads JSON into text, so one
pass over the body first puts every number into quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import TRIP_FIELDS

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}
_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
# Everything up to the next number: strings are taken whole, so digits in them don't count.
# \G starts each search where the last one ended, and the possessive repeats never step back.
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BEFORE_NUMBER = rf'\G([^"\d-]*+(?:{_TEXT}[^"\d-]*+)*+)'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
# Only values are quoted. A number in the place of a key, or one run into other text, stays an error.
_AFTER_VALUE = r"(?=[ \t\r\n]*[,}\]])"


def quoted_numbers(payload: Column) -> Column:
    """The body with every number, at any depth, as a string of the same text."""
    return F.regexp_replace(payload, f"(?s){_BEFORE_NUMBER}{_NUMBER}{_AFTER_VALUE}", '$1"$2"')


def json_object(payload: Column) -> Column:
    """The body as a map of top-level keys to value text as written, or null if not one JSON object."""
    seal = F.xxhash64(payload).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), quoted_numbers(payload), F.lit(',{"end":"'), seal, F.lit('"}]')), _OBJECTS, _STRICT_JSON)
    whole = (F.size(parsed) == 2) & (F.try_element_at(F.get(parsed, F.lit(1)), F.lit("end")) == seal)
    return F.when(whole, F.get(parsed, F.lit(0)))


def _with_object(df: DataFrame, payload_col: str, keep: tuple[str, ...]) -> DataFrame:
    # The parsed object is a column of its own, so the body is parsed once.
    return df.select(*keep, json_object(F.col(payload_col)).alias("_obj"))


def _fields() -> list[Column]:
    return [F.try_element_at("_obj", F.lit(f)).alias(f) for f in TRIP_FIELDS]


def decode_payloads(
    df: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """One row per body: ``keep`` columns, ``is_corrupt`` and the ten trip fields as text."""
    keep = tuple(keep)
    parsed = _with_object(df, payload_col, keep)
    return parsed.select(*keep, F.col("_obj").isNull().alias("is_corrupt"), *_fields())


def decode_with_presence(df: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Like :func:`decode_payloads`, plus ``has_<field>`` flags telling an absent key from a null."""
    keep = tuple(keep)
    parsed = _with_object(df, payload_col, keep)
    return parsed.select(
        *keep,
        F.col("_obj").isNotNull().alias("is_object"),
        *_fields(),
        *[F.coalesce(F.map_contains_key("_obj", F.lit(f)), F.lit(False)).alias(f"has_{f}") for f in TRIP_FIELDS],
    )
