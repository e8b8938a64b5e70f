"""Wire format of the message bus.

A message value is UTF-8 text holding one JSON *string literal*; the string is
one CSV line ending in LF (``"T1,C2,out,100.00,EUR,2023-07-01\\n"``).  These
helpers decode and encode that format with built-in Spark expressions only, so
they run inside whole-stage codegen on batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a double-quoted field (doubled quotes inside) that ends at a
# comma or the end of the line, or else any run of non-comma characters.
_FIELD = r'(?:"(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'
_FIELDS = ",(" + _FIELD + ")"
_JSON_STRING = r'(?s)^"(?:[^"\\]|\\.)*+"\s*\z'
_QUOTED = r'^"(?:[^"]|"")*"\z'

DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def message_text(value: Column) -> Column:
    """The raw message value as text (binary values are read as UTF-8)."""
    return value.cast("string")


def json_string_array(text: Column) -> Column:
    """The text parsed as the elements of a JSON array of strings (null if invalid)."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")


def unwrap_parsed(text: Column, arr: Column) -> Column:
    """The decoded string when ``text`` is exactly one JSON string literal, else null."""
    return F.when(text.rlike(_JSON_STRING), F.get(arr, 0))


def unwrap_message(text: Column) -> Column:
    """Decode a JSON string literal; null when the text is not exactly one.

    The text is wrapped in brackets and parsed as ``array<string>``, so JSON
    escapes (``\\n``, ``\\"``, ``\\u00e9``) are decoded by Spark's JSON parser.
    """
    return unwrap_parsed(text, json_string_array(text))


def strip_line_end(line: Column) -> Column:
    """Remove one trailing LF or CR LF."""
    return F.regexp_replace(line, r"\r?\n\z", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into its raw fields (quotes still in place).

    A comma is put in front, so that every field, also an empty first one, follows a comma.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), F.lit(1))


def unquote(raw: Column) -> Column:
    """Strip the quotes of a quoted CSV field and undouble inner quotes."""
    return F.when(
        raw.rlike(_QUOTED),
        F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"'),
    ).otherwise(raw)


def field_value(raw: Column) -> Column:
    """Unquote one raw CSV field; empty fields become null. No trimming."""
    return F.when(unquote(raw) != "", unquote(raw))


def field(fields: Column, i: int) -> Column:
    """The i-th (0-based) field of a field array, unquoted; null when absent."""
    return field_value(F.get(fields, i))


def field_values(fields: Column) -> Column:
    """All fields of a field array, unquoted (empty fields null)."""
    return F.transform(F.transform(fields, unquote), lambda v: F.when(v != "", v))


def is_decimal_text(s: Column) -> Column:
    return s.rlike(DECIMAL_PATTERN)


def is_integer_text(s: Column) -> Column:
    return s.rlike(INTEGER_PATTERN)


def parse_decimal(s: Column, precision: int, scale: int) -> Column:
    """Decimal from text; null when the text is not a plain decimal number."""
    return F.when(is_decimal_text(s), s.try_cast(f"decimal({precision},{scale})"))


def parse_int(s: Column) -> Column:
    return F.when(is_integer_text(s), s.try_cast("int"))


def parse_date(s: Column) -> Column:
    """A valid ``yyyy-MM-dd`` day, or null."""
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def csv_quote(s: Column) -> Column:
    """Quote a CSV field when it holds a comma, double quote, CR or LF."""
    needs = s.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def csv_line(*fields: Column) -> Column:
    """Join text fields into one CSV line ending in LF; nulls become empty."""
    parts = [F.coalesce(csv_quote(f), F.lit("")) for f in fields]
    return F.concat(F.concat_ws(",", *parts), F.lit("\n"))


def wrap_message(line: Column) -> Column:
    """Encode a line as UTF-8 bytes of a JSON string literal.

    Spark's JSON writer escapes double quote, backslash and control
    characters and leaves other characters as literal UTF-8; serialising a
    one-element array and dropping the brackets yields the string literal.
    Its short escapes of tab, backspace and form feed are written out by code.
    """
    js = F.to_json(F.array(line))
    for short, code in (("t", "0009"), ("b", "0008"), ("f", "000C")):
        # An escape begins at a backslash that is not itself escaped.
        js = F.regexp_replace(js, r"(?<!\\)((?:\\\\)*)\\" + short, r"$1\\u" + code)
    return F.encode(F.substring(js, F.lit(2), F.length(js) - 2), "UTF-8")


def plain_decimal_text(d: Column) -> Column:
    """Decimal as text without an exponent, trailing zeros or a then-trailing point."""
    # Casts may write small numbers with an exponent, but not when 1 is added.
    one_more = (F.abs(d) + 1).cast("string")
    fraction = F.concat(F.when(d < 0, "-0").otherwise("0"), F.substring(one_more, F.lit(2), F.length(one_more)))
    s = F.when(F.abs(d) < 1, fraction).otherwise(d.cast("string"))
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
