"""Column expressions that read JSON text strictly, once per row.

Spark parses each value into a VARIANT with ``try_parse_json``, which stops after the first value.
The text is therefore wrapped as ``[<text>,<hash of the text>]``: only if the array's second item is
that hash, and there is no third, was the text one value with nothing after it. A ``]`` in the text
itself cannot end the array early, since its hash would then be missing. ``try_parse_json`` also fails on a key
repeated in any object. To tell such text from broken text, rows the VARIANT parse refuses are read
again by the JSON reader of ``from_json``, which accepts repeated keys; its lenient options (single
quotes, NaN) are switched off so that it accepts exactly the JSON grammar. Everything stays in the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: blank, tab, line feed, carriage return.
JSON_BLANKS = " \t\n\r"


# Lengths that a JSON string and a number may have. ``try_parse_json`` stops at 20 million characters
# and 1,000 digits, so what it refuses is read once more with these limits.
LENGTH_LIMITS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}


def wrapped_variant(value: str = "value") -> Column:
    """The parsed array of the value and its hash; null when the text is not JSON."""
    wrapped = F.expr(f"concat('[', {value}, ',', xxhash64({value}), ']')")
    return F.coalesce(F.try_parse_json(wrapped), F.from_json(wrapped, "variant", STRICT_JSON_OPTIONS))


def first_json_char(value: str = "value") -> Column:
    return F.expr(f"left(trim(LEADING '{JSON_BLANKS}' FROM {value}), 1)")


def single_json_value(wrapped: str, value: str = "value") -> Column:
    """True when ``value`` holds one JSON value and nothing else (given its wrapped parse)."""
    return F.expr(f"{wrapped} IS NOT NULL AND variant_get({wrapped}, '$[2]') IS NULL "
                  f"AND coalesce(try_variant_get({wrapped}, '$[1]', 'bigint') = xxhash64({value}), false)")


def variant_kind(v: str) -> Column:
    """JSON kind of a VARIANT: object, array, string, integer, number, boolean, null (missing too)."""
    schema = F.expr(f"schema_of_variant({v})")
    return (
        F.when(F.expr(f"{v} IS NULL OR is_variant_null({v})"), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BIGINT", F.lit("integer"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def string_field(v: str, path: str) -> Column:
    """Field as text when it is a JSON string, else null."""
    field = f"variant_get({v}, '{path}')"
    return F.when(F.expr(f"schema_of_variant({field}) = 'STRING'"),
                  F.expr(f"variant_get({field}, '$', 'string')"))


def integer_field(v: str, path: str) -> Column:
    """Field as BIGINT when it is a JSON integer that fits, else null."""
    field = f"variant_get({v}, '{path}')"
    return F.when(F.expr(f"schema_of_variant({field}) = 'BIGINT'"),
                  F.expr(f"variant_get({field}, '$', 'bigint')"))


def text_map_field(v: str, path: str) -> Column:
    """An object field as MAP<STRING,STRING>: strings unchanged, integers as digits, true/false,
    nested values as compact JSON, JSON null as null. Null when the field is not an object. See
    :func:`with_exact_texts` for what a VARIANT rounds or sorts."""
    return F.expr(f"try_variant_get({v}, '{path}', 'map<string,string>')")


def with_exact_texts(texts: str, field: str, value: str = "value") -> Column:
    """The text map of the object's ``field`` with nested values in the order of the text and long
    integers with all their digits.

    A VARIANT sorts the keys of nested objects and keeps integers of over 38 digits as rounded
    numbers. Rows that hold such values are read again from the text; all others are left alone."""
    def rewritten(text: Column) -> Column:
        return (text.startswith("{") | text.startswith("[") | text.isin("Infinity", "-Infinity")
                | (text.contains("E") & text.rlike("^-?[0-9.]+E[0-9]+$")))

    again = F.from_json(value, f"{field} map<string,string>", STRICT_JSON_OPTIONS)[field]
    exact = F.transform_values(texts, lambda key, text: F.when(rewritten(text), F.try_element_at(again, key)).otherwise(text))
    return F.when(F.exists(F.map_values(texts), rewritten), exact).otherwise(F.col(texts))


# JSON reader options that accept the JSON grammar and nothing more.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
    **LENGTH_LIMITS,
}


def json_with_repeated_keys(value: str = "value") -> Column:
    """True when ``value`` is one JSON value under the JSON grammar, repeated keys allowed
    (the reader of ``from_json`` keeps them). Used on text the VARIANT parse refused."""
    own = F.xxhash64(value).cast("string")
    items = F.from_json(F.concat(F.lit("["), F.col(value), F.lit(","), own, F.lit("]")), "array<string>",
                        STRICT_JSON_OPTIONS)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == own), F.lit(False))
