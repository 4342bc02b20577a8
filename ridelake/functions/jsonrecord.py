"""Lenient decoding of one JSON ride record per text value.

Records reach the lake from several writers, so a field may be a JSON number,
a numeric string, a bare ``NaN`` token, or garbage. The staging load takes
fields by name, ignores unknown fields and turns missing or unusable values
into NULL:

* integer fields: a JSON integer, a JSON number truncated toward zero, or a
  string holding an optionally signed integer (white space allowed);
* double fields: a JSON number or NaN/Infinity token, or a string holding a
  decimal number, NaN or Infinity (case-insensitive, white space allowed);
* text fields: the JSON string unchanged.

A text is read as the value of a field, with another field behind it: only a
text that is one whole JSON value lets the parser reach that second field, so
joined objects and trailing characters are noticed and white space is not.

Everything runs in the JVM with two ``from_json`` readings of the same text:
one reads every field as text (raw token text for numbers, unescaped content
for strings), the other reads numeric fields as doubles (non-NULL only for
number tokens and the special strings ``NaN``/``Infinity``). Together they tell
``2.7`` from ``"2.7"`` without a Python UDF.

Deciding whether a non-object value is still valid JSON (needed only to report
or skip rare bad values) uses ``json_kind``, a vectorized pandas UDF that a
caller applies to the few values the JVM readings could not classify.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schemas import RECORD_FIELDS

# Field behind the text; no record carries this name.
_END = "__end_of_ride_text"

# Parser options: strict JSON apart from NaN/Infinity tokens, which writers of
# this data emit for blank floats.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# String spellings the double reading accepts as special values; a field
# holding one of them was a JSON string, not a number token.
_SPECIAL_STRINGS = ["NaN", "Infinity", "-Infinity", "+Infinity", "INF", "+INF", "-INF"]

_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NAN_TEXT = r"(?i)^\s*[+-]?nan\s*$"
_POS_INF_TEXT = r"(?i)^\s*\+?inf(inity)?\s*$"
_NEG_INF_TEXT = r"(?i)^\s*-inf(inity)?\s*$"

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def _reading(text: Column, types: dict[str, T.DataType]) -> Column:
    """Struct of the record ``r`` read with the given field types and the mark behind it."""
    fields = types or {_END: T.StringType()}     # a record type needs a field
    record = T.StructType([T.StructField(n, t, True) for n, t in fields.items()])
    schema = T.StructType([T.StructField("r", record, True), T.StructField(_END, T.BooleanType(), True)])
    return F.from_json(F.concat(F.lit('{"r":'), text, F.lit(f',"{_END}":true}}')), schema, JSON_OPTIONS)


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def text_to_double(t: Column) -> Column:
    """Double from a JSON string's content, NULL unless it is a number, NaN or Infinity."""
    return (F.when(t.rlike(_DECIMAL_TEXT), _trim(t).try_cast("double"))
            .when(t.rlike(_NAN_TEXT), F.lit(float("nan")))
            .when(t.rlike(_POS_INF_TEXT), F.lit(float("inf")))
            .when(t.rlike(_NEG_INF_TEXT), F.lit(float("-inf"))))


def _double_field(raw: Column, num: Column) -> Column:
    return F.coalesce(num, text_to_double(raw))


def _int_field(raw: Column, num: Column) -> Column:
    from_number = F.when(
        ~F.isnan(num) & (num > _INT_MIN - 1) & (num < _INT_MAX + 1), num.cast("int"))
    from_text = F.when(raw.rlike(_INTEGER_TEXT), _trim(raw).try_cast("int"))
    return F.when(num.isNotNull(), from_number).otherwise(from_text)


def _is_number_token(raw: Column, num: Column) -> Column:
    return num.isNotNull() & ~raw.isin(_SPECIAL_STRINGS)


def _text_field(raw: Column, num: Column, strings_only: bool) -> Column:
    if strings_only:     # then read as a variant, which knows the type of the JSON value
        return F.when(F.schema_of_variant(raw) == "STRING", raw.cast("string"))
    # A NaN or Infinity token reads back quoted; keep the bare word.
    return F.when(_is_number_token(raw, num), F.regexp_replace(raw, r'^"(.*)"$', "$1")).otherwise(raw)


def decode_records(text: Column, fields=RECORD_FIELDS, strings_only: bool = False) -> Column:
    """Struct of typed record fields plus ``is_object``, the flag of a usable record.

    ``is_object`` is true when the text is a single JSON object; it is NULL for
    blank text and false for malformed text, arrays and scalars. With
    ``strings_only`` a text field holding anything but a JSON string decodes to NULL.
    """
    as_text = T.VariantType() if strings_only else T.StringType()
    whole = _reading(text, {n: as_text if isinstance(t, T.StringType) else T.StringType() for n, t in fields})
    raw = whole["r"]
    num = _reading(text, {n: T.DoubleType() for n, _ in fields})["r"]
    parts = []
    for name, dtype in fields:
        r, n = raw[name], num[name]
        if isinstance(dtype, T.IntegerType):
            value = _int_field(r, n)
        elif isinstance(dtype, T.DoubleType):
            value = _double_field(r, n)
        else:
            value = _text_field(r, n, strings_only)
        parts.append(value.alias(name))
    is_object = (F.when(is_blank(text) | text.isNull(), F.lit(None).cast("boolean"))
                 .otherwise(raw.isNotNull() & F.coalesce(whole[_END], F.lit(False))))
    return F.struct(*parts, is_object.alias("is_object"))


def field_types(text: Column) -> Column:
    """Array of (field, json_type) of a JSON object's own fields; NULL for any other text.

    Of a name that repeats within the object, the last value counts.
    """
    schema = T.StructType([T.StructField("r", T.MapType(T.StringType(), T.VariantType())),
                           T.StructField(_END, T.BooleanType())])
    whole = F.from_json(F.concat(F.lit('{"r":'), text, F.lit(f',"{_END}":true}}')), schema, JSON_OPTIONS)
    names = F.map_keys(whole["r"])

    def is_last(entry: Column, at: Column) -> Column:
        return ~F.array_contains(F.slice(names, at + 2, F.size(names)), entry["key"])

    def typed(entry: Column) -> Column:
        kind = F.coalesce(F.schema_of_variant(entry["value"]), F.lit("VOID"))
        return F.struct(entry["key"].alias("field"), F.when(kind == "VOID", "null").when(kind == "STRING", "string")
                        .when(kind == "BOOLEAN", "boolean").when(kind.startswith("ARRAY"), "array")
                        .when(kind.startswith("OBJECT"), "object").otherwise("number").alias("json_type"))

    return F.when(whole[_END], F.transform(F.filter(F.map_entries(whole["r"]), is_last), typed))


def is_blank(text: Column) -> Column:
    """Empty or white space only (Unicode white space included)."""
    return text.rlike(r"(?U)^\s*$")


def _kind(value: str | None) -> str | None:
    if value is None:
        return None
    try:
        parsed = json.loads(value)
    except (ValueError, RecursionError):
        return "not_json"
    return "object" if isinstance(parsed, dict) else "not_object"


@F.pandas_udf(T.StringType())
def json_kind(values: pd.Series) -> pd.Series:
    """'object', 'not_object' (valid JSON of another type) or 'not_json'; NULL for NULL.

    NaN and Infinity tokens count as valid. Apply it only to values the JVM
    readings did not already accept as objects: they are rare.
    """
    return values.map(_kind)
