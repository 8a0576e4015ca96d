"""Strict JSON helpers over Spark's VARIANT type.

A line counts as JSON only when the whole text, outer JSON white space aside,
is exactly one value: trailing text or a cut-off document is not JSON.
``try_parse_json`` alone stops after the first value, so the text is parsed
inside a one-element array, and texts that could end that array early are
confirmed with a second, differently closed wrapper.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPENS_OBJECT = r"^[ \t\r\n]*\{"
_OPENS_VALUE = r"^[ \t\r\n]*[\[{\"0-9tfn-]"
# A value followed by "]" would close the wrapping array early.
_EARLY_CLOSE = r"[}\]\"0-9el][ \t\r\n]*\]"

NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parse_listed(text: Column, objects_only: bool = True) -> Column:
    """``[text]`` parsed as a variant, only for texts that can open a JSON value.

    Keep this in a column of its own: the parse is the costly step, and the
    other helpers read the parsed array cheaply.
    """
    guard = text.rlike(_OPENS_OBJECT if objects_only else _OPENS_VALUE)
    return F.when(guard, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))


def single_value(text: Column, listed: Column) -> Column:
    """The one JSON value of ``text`` from its parsed ``[text]``; null when not exactly one."""
    first = F.try_variant_get(listed, "$[0]", "variant")
    no_second = F.try_variant_get(listed, "$[1]", "variant").isNull()
    confirmed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    ok = first.isNotNull() & no_second & (~text.rlike(_EARLY_CLOSE) | confirmed)
    return F.when(ok, first)


def kind(value: Column) -> Column:
    """Upper-case JSON kind of a variant: STRING, BIGINT, DECIMAL(..), OBJECT<..>, ARRAY<..>, VOID, ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(kind(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(kind(value).rlike(NUMBER_TYPES), F.lit(False))


def field(obj: Column, name: str) -> Column:
    """Variant value of a top-level key; JSON null stays a variant null, a missing key is SQL null."""
    return F.try_variant_get(obj, f"$['{name}']", "variant")


def has_key(obj: Column, name: str) -> Column:
    """True when the object holds the key, even with a null value."""
    return field(obj, name).isNotNull()


def string_field(obj: Column, name: str) -> Column:
    """Text of a key whose value is a JSON string; null otherwise."""
    value = field(obj, name)
    return F.when(is_string(value), value.cast("string"))


def text_field(obj: Column, name: str) -> Column:
    """Any non-null value as text: strings unquoted, other values in their JSON form."""
    value = field(obj, name)
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
            .when(is_string(value), value.cast("string"))
            .otherwise(F.to_json(value)))


NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_field(obj: Column, name: str) -> Column:
    """A JSON number, or a string holding one, as a double; null otherwise.

    A cast alone would also take ``NaN`` and the suffixes of Java literals.
    """
    value = field(obj, name)
    return F.when(is_number(value) | (is_string(value) & value.cast("string").rlike(NUMBER_TEXT)),
                  F.try_variant_get(value, "$", "double"))
