"""Strict parsing of top-level JSON fields using only built-in expressions.

``from_json`` alone is too permissive for an audit: it ignores text after the first value, and with a declared
field type it cannot distinguish ``7`` from ``"7"``, or a type mismatch from a missing field.
"""

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_BLANK = r"^[ \t\r\n]*\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Tokens accepted by the fast path. Up to 18 digits always fit in 64 bits; longer integers need the full parser.
_SHORT_INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"
_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'
_SCALAR = rf"(?:{_UNESCAPED_STRING}|{_SHORT_INTEGER}(?:\.[0-9]++)?|true|false|null)"

# Before parsing, every string value and field name is prefixed with a marker. This keeps ``"7"`` distinct from ``7``
# when both are read as strings, and prevents field names from colliding with the sentinel. A very long name, which the
# parser would reject, is truncated to just the marker if it is well-formed.
_STRING_MARKER = "s"
_SENTINEL = "#seal"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_VALID_STRING_CHAR = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_VALUE = rf'({_STRING_CONTENT}"?+)(?![ \t\r\n]*+:)'
_LONG_NAME = rf'{_VALID_STRING_CHAR}{{4096,}}+(")'
_STRING = rf'(?s)"(?:{_VALUE}|{_LONG_NAME}|({_STRING_CONTENT}"))'

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "malformed",
}


class Field(NamedTuple):
    """A top-level field. Its ``kind`` is ``integer``, ``string``, ``other``, or ``none`` if it is missing or null."""

    kind: Column
    integer: Column
    string: Column

    def quoted_integer(self) -> Column:
        """Cast an optionally signed string of ASCII digits to bigint. Return null for other values or on overflow."""
        return when(self.string.rlike(_SIGNED_DIGITS), self.string.try_cast("bigint"))


def is_simple_json(text: Column, names: Sequence[str]) -> Column:
    """Check whether ``text`` is a compact, flat JSON object without escapes that has all named fields as integers.

    Nearly all records in a healthy feed qualify, and this check is much cheaper than strict parsing.
    """
    if not names or not all(re.fullmatch(r"[\w-]+", name) for name in names):
        raise ValueError(
            f"field names must consist of letters, digits, '_' and '-', got {list(names)}"
        )
    name_pattern = '"(?:' + "|".join(names) + ')"'
    member_pattern = f"(?:{name_pattern}: ?{_SHORT_INTEGER}|(?!{name_pattern}){_UNESCAPED_STRING}: ?{_SCALAR})"
    is_simple = text.isNotNull() & text.rlike(
        rf"^\{{{member_pattern}(?:, ?{member_pattern})*+\}}\z"
    )
    for name in names:
        is_simple &= text.contains(f'"{name}":')
    return is_simple


def with_json_fields(
    df: DataFrame, text_col: str, names: Sequence[str], build: Callable[..., Column]
) -> DataFrame:
    """Parse ``text_col`` into one ``Field`` per name and expand the struct ``build(shape, *fields)`` into new columns.

    ``shape`` is ``object``, ``empty`` or ``not_object``, and the fields are valid only for an object. Duplicate keys
    resolve to the last value. Simple JSON takes a fast path that splits on delimiters; only the rest is fully parsed.
    """
    parsed_json, parse_result, output_struct = _build_parse_steps(
        text_col, tuple(names), build
    )
    # The single-row inline is a generator, so it blocks predicate pushdown. Otherwise each filter would reparse the JSON.
    return (
        df.withColumn("_sealed", parsed_json)
        .withColumn("_described", parse_result)
        .select(*df.columns, inline(array(output_struct)))
    )


@lru_cache(maxsize=16)
def _build_parse_steps(
    text_col: str, names: tuple[str, ...], build: Callable[..., Column]
) -> tuple[Column, ...]:
    text = col(text_col)
    parsed_json = col("_sealed")
    parse_result = col("_described")
    simple_fields = [_extract_simple_field(text, name) for name in names]
    parsed_fields = [
        Field(*[parse_result["fields"][name][attr] for attr in Field._fields])
        for name in names
    ]
    return (
        when(~is_simple_json(text, names), _parse_with_sentinel(text, names)),
        when(
            text.isNull() | parsed_json.isNotNull(),
            _build_parse_result(text, parsed_json, names),
        ),
        when(parse_result.isNull(), build(lit("object"), *simple_fields)).otherwise(
            build(parse_result["shape"], *parsed_fields)
        ),
    )


def _extract_simple_field(text: Column, name: str) -> Field:
    after_key = substring_index(text, f'"{name}":', -1)
    digits = substring_index(substring_index(after_key, ",", 1), "}", 1)
    return Field(lit("integer"), digits.try_cast("bigint"), lit(None).cast("string"))


def _parse_with_sentinel(text: Column, names: Sequence[str]) -> Column:
    """Parse ``text`` as the first element of an array, followed by a sentinel.

    The sentinel is the second element only if ``text`` contains exactly one JSON value.
    """
    item_schema = StructType(
        [StructField(_STRING_MARKER + name, StringType()) for name in names]
    ).add(_SENTINEL, StringType())
    schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("malformed", StringType()),
        ]
    )
    marked_text = regexp_replace(text, _STRING, f'"{_STRING_MARKER}$1$2$3')
    return from_json(
        concat(lit('{"items":['), marked_text, lit(f',{{"{_SENTINEL}":"set"}}]}}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _build_parse_result(
    text: Column, parsed_json: Column, names: Sequence[str]
) -> Column:
    document, sentinel = (get(parsed_json["items"], i) for i in range(2))
    is_single_object = (
        parsed_json["malformed"].isNull()
        & document.isNotNull()
        & sentinel[_SENTINEL].isNotNull()
    )
    shape = (
        when(is_single_object, "object")
        .when(text.isNull() | text.rlike(_BLANK), "empty")
        .otherwise("not_object")
    )
    fields = struct(
        *[
            _classify_field(document[_STRING_MARKER + name]).alias(name)
            for name in names
        ]
    )
    return struct(shape.alias("shape"), fields.alias("fields"))


def _classify_field(value: Column) -> Column:
    null_integer = lit(None).cast("bigint")
    null_string = lit(None).cast("string")
    int_value = value.try_cast("bigint")

    def make_field(
        kind: str, integer: Column = null_integer, string: Column = null_string
    ) -> Column:
        return struct(
            lit(kind).alias("kind"), integer.alias("integer"), string.alias("string")
        )

    return (
        when(value.isNull(), make_field("none"))
        .when(
            value.startswith(_STRING_MARKER),
            make_field("string", string=substr(value, lit(len(_STRING_MARKER) + 1))),
        )
        .when(
            value.rlike(_SIGNED_DIGITS) & int_value.isNotNull(),
            make_field("integer", integer=int_value),
        )
        .otherwise(make_field("other"))
    )
