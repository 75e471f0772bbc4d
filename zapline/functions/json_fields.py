"""Reading fields out of the boxes' JSON-like log lines.

A line is read as one JSON object in a lenient dialect: keys may be
unquoted and numbers may carry leading zeros.  The line is parsed once into a
``variant`` value, which keeps each field's JSON type, so a field can be
checked (integer, string, null) and turned into text without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from .numeric import strip_leading_zeros

# Parser options for the lenient dialect the boxes send.
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowNumericLeadingZeros": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}



def trimmed(line: Column) -> Column:
    """The line without surrounding JSON white space (space, tab, CR, LF)."""
    return F.trim(line, F.lit(" \t\r\n"))


def parse_object(line: Column) -> Column:
    """The line as a variant when it is one JSON object, else NULL.

    The parser stops after the first complete value, so the line is read as the
    first element of an array with a closing 0: finding exactly two elements
    proves that the line holds one object and nothing after it.
    """
    text = trimmed(line)
    is_object = text.startswith("{") & text.endswith("}")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), ArrayType(VariantType()), JSON_OPTIONS)
    # The outer array names the parsed value once, so it is not parsed again to be counted.
    whole = F.get(F.filter(F.array(elements), lambda found: F.size(found) == 2), F.lit(0))
    return F.when(is_object, F.get(whole, F.lit(0)))


def field(parsed: Column, name: str) -> Column:
    """A field of the parsed object as a variant; SQL NULL when the key is absent."""
    return F.variant_get(parsed, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """JSON type of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def is_bigint(kind: Column) -> Column:
    return kind == F.lit("BIGINT")


def is_integer(kind: Column) -> Column:
    """Any JSON integer, also one too large for a bigint."""
    return is_bigint(kind) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")


def is_absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit("VOID"))


def as_text(value: Column) -> Column:
    """A field as text: strings unquoted, numbers as their digits, NULL for JSON null."""
    return F.variant_get(value, "$", "string")


def channel_text(value: Column, kind: Column) -> Column:
    """Normalised channel: digits without leading zeros, '' when absent, empty or null.

    NULL means the value is not a channel (not an integer, digit string, empty or null).
    """
    text = as_text(value)
    return (
        F.when(is_absent_or_null(kind), F.lit(""))
        .when(is_integer(kind), text)
        .when((kind == F.lit("STRING")) & text.rlike(r"^[0-9]*$"), strip_leading_zeros(text))
    )


def power_text(value: Column, kind: Column) -> Column:
    """Power as sent, '' when absent or null; NULL when it is not a string."""
    return F.when(is_absent_or_null(kind), F.lit("")).when(kind == F.lit("STRING"), as_text(value))
