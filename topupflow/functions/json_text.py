"""Strict JSON parsing with Spark's built-in parser.

``from_json`` alone is lenient in two ways that matter for billing data: it ignores trailing content after
the first value, and it normalizes numbers read as strings (``50.00`` becomes ``50.0``). Cheap
checks rule out both cases for nearly all inputs, and only the remainder are parsed a second time.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_STRING_CONTENT = r'(?:[^"\\]+|\\.)*+'

# Parser output for -0 and for numbers that overflow. All other normalized numbers contain a decimal point.
_SPECIAL_NORMALIZED_NUMBERS = ("0", '"Infinity"', '"-Infinity"')

_STRING_TAG = "s"


def parse_first_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` from the first JSON value into a struct. Only reliable where ``is_single_object`` is true."""
    return F.from_json(
        text,
        StructType(
            [StructField(key, StringType()) for key in (*keys, _CORRUPT_RECORD_COLUMN)]
        ),
        _STRICT_JSON_OPTIONS,
    )


def is_single_object(text: Column, parsed: Column) -> Column:
    """Check that ``parsed``, from ``parse_first_object``, is a well-formed object followed only by whitespace.

    Fast path: the text's only closing brace is its last character. Otherwise the text is wrapped in an array
    with a sentinel that must parse as the second element. It is the text's hash, so trailing content cannot forge it.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.format_string('[%s,{"_mark":"%s"}]', text, sentinel),
        "array<struct<_mark: string>>",
        _STRICT_JSON_OPTIONS,
    )
    ends_at_first_closing_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    no_trailing_content = ends_at_first_closing_brace | (
        F.get(elements, 1)["_mark"] == sentinel
    )
    return (
        parsed.isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & no_trailing_content
    )


def preserve_number_literals(
    text: Column, parsed: Column, keys: Sequence[str]
) -> Column:
    """Reparse the text with its numbers quoted if any may have been normalized; otherwise return ``parsed``."""

    def may_be_normalized(key: str) -> Column:
        value = parsed[key]
        return (
            value.contains(".") | value.isin(*_SPECIAL_NORMALIZED_NUMBERS)
        ) & text.rlike(rf'"{key}"\s*+:\s*+[-\d]')

    quoted = F.regexp_replace(
        text, rf'("(?:{"|".join(keys)})"\s*+:\s*+)({_NUMBER})', '$1"$2"'
    )
    return F.when(
        reduce(or_, map(may_be_normalized, keys)), parse_first_object(quoted, keys)
    ).otherwise(parsed)


def may_contain(text: Column, word: str) -> Column:
    """Return false only if no JSON string contains the ASCII word, ignoring case. Much cheaper than parsing."""
    return F.lower(text).contains(word.lower()) | text.contains("\\u00")


def blank_string_values(text: Column) -> Column:
    """Replace plain string values with empty strings, preserving keys, types and whether the JSON is valid."""
    plain_value_pattern = r'(?>[^"\\\x00-\x1f]*)(?="(?!\s*+:))'
    return F.regexp_replace(
        text, rf'"(?:{plain_value_pattern}|({_STRING_CONTENT}))"?', '"$1"'
    )


def _infer_json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def extract_key_types(text: Column) -> Column:
    """Return an object's top-level keys in order, including duplicates, as structs of ``json_key`` and ``json_type``.

    Values are parsed as strings, so JSON strings are tagged first to distinguish ``"50"`` from ``50``.
    """
    tagged = F.regexp_replace(text, rf'"({_STRING_CONTENT}"?)', f'"{_STRING_TAG}$1')
    return F.transform(
        F.map_entries(F.from_json(tagged, "map<string, string>", _STRICT_JSON_OPTIONS)),
        lambda entry: F.struct(
            F.substr(entry.key, F.lit(len(_STRING_TAG) + 1)).alias("json_key"),
            _infer_json_type(entry.value).alias("json_type"),
        ),
    )
