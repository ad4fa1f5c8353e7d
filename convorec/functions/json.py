"""JSON parsing helpers that keep JSON types and reject malformed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
STRICT = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, fields: tuple[str, ...]) -> Column:
    """Parse text as one JSON object into a struct of variant fields.

    Duplicate keys keep the last value. Malformed text and non-objects leave
    the raw text in `_corrupt_record`; empty text gives null.
    """
    schema = ", ".join(f"`{f}` variant" for f in fields) + f", `{CORRUPT}` string"
    return F.from_json(text, schema, {**STRICT, "mode": "PERMISSIVE"})


# A run of text without numbers outside strings, then a number. Matches follow each other without a gap.
_NUMBER = r'(?s)\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(text: Column) -> Column:
    """The JSON text with every number put in quotes, character for character."""
    return F.regexp_replace(text, _NUMBER, '$1"$2"')


def is_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def is_single_value(text: Column) -> Column:
    """True when text holds exactly one JSON value and nothing after it.

    Wrapped in brackets, one value parses as a one-element array; wrapped as a
    field, as an object. Text behind the value may close one of the two
    wrappers early, but never both, so it fails at least one of the tests.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"value string, `{CORRUPT}` string", STRICT)
    return F.coalesce((F.size(items) == 1) & field[CORRUPT].isNull(), F.lit(False))


def json_type(value: Column) -> Column:
    """Variant type name such as STRING, BIGINT, VOID (JSON null), OBJECT<...>."""
    return F.schema_of_variant(value)


def as_json_string(value: Column) -> Column:
    """The decoded string when the variant holds a JSON string, else null."""
    return F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))


def is_valid_json(text: Column) -> Column:
    """True for any well-formed JSON value; objects with duplicate keys count as valid."""
    return is_single_value(text)
