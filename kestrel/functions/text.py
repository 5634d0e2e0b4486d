"""Small text predicates and conversions shared by the line parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_integer(text: Column) -> Column:
    """Base-10 integer with an optional sign and no spaces, within bigint."""
    return F.coalesce(text.rlike(INTEGER) & text.try_cast("bigint").isNotNull(), F.lit(False))


def to_integer(text: Column) -> Column:
    """The integer value of ``text``, null unless ``is_integer``."""
    return F.when(is_integer(text), text.try_cast("bigint"))


def is_number(text: Column) -> Column:
    """A decimal number (optional sign, fraction and exponent), no spaces."""
    return F.coalesce(text.rlike(DECIMAL), F.lit(False))


def to_number(text: Column) -> Column:
    return F.when(is_number(text), text.try_cast("double"))


def valid_date(year: Column, month: Column, day: Column) -> Column:
    """The date of integer parts, null for impossible dates (pass column refs)."""
    return F.try_to_date(
        F.format_string("%04d-%02d-%02d", year.try_cast("int"), month.try_cast("int"),
                        day.try_cast("int")),
        "yyyy-MM-dd")


# A JSON number after any run of other text and whole strings, from where the last match ended.
_NUMBER = (r'\G((?:[^"\d-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9]\d*+)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=[\s,}\]])')
# Numbers that a JSON reader writes in another way: fractions, exponents and minus zero.
# A colon doesn't count after a digit, so times within strings are left out.
_REWRITTEN_NUMBER = r'[:,\[](?<!\d:)\s*-?(?:0\b|\d+[.eE])'


def numbers_as_written(json: Column) -> Column:
    """JSON text with its numbers in quotes, so that ``1.50`` reads as the text ``1.50``.

    Texts whose numbers read back unchanged anyway are left alone.
    """
    return F.when(json.rlike(_REWRITTEN_NUMBER),
                  F.regexp_replace(json, _NUMBER, '$1"$2"')).otherwise(json)


def closing_mark(text: Column) -> Column:
    """A JSON string that ``text`` can't hold by chance: its own hash.

    JSON readers stop where the first value ends. In an array of a text and its mark
    the mark comes second only if the text is one whole value.
    """
    return F.concat(F.lit('"'), F.xxhash64(text).cast("string"), F.lit('"'))


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing but white space after it."""
    mark = closing_mark(text)
    second = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]")
    return F.coalesce(F.concat(F.lit('"'), second, F.lit('"')) == mark, F.lit(False))
