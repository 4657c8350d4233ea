"""Strict JSON payload parsing that runs once per row and never fails the job on malformed input."""

import secrets
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lakeworks.functions.parsing import parse_as
from lakeworks.operators.columns import let_bind, compute_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}
# Randomly generated so that a payload cannot spoof it.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
_COLON_PATTERN = r"[ \t\r\n]*+:[ \t\r\n]*+"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_objects(
    df: DataFrame, text: Column, schema: StructType | MapType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and ``payload``, the JSON in ``text`` parsed with ``schema``.

    ``schema`` is a map of strings, or a struct of strings, numbers and arrays of such structs.
    ``payload`` is null unless the entire text is a single valid JSON object. Numbers may be quoted.
    A field that does not match its type becomes null without affecting other fields.
    """
    if schema == _to_string_schema(schema):
        payload = _parse_string_object(text, schema)
    else:
        payload = coalesce(
            _parse_native_numbers(text, schema),
            _parse_numbers_via_strings(text, schema),
        )
    return compute_once(df, "payload", payload).select(*keep, "payload")


def might_contain(text: Column, *substrings: str) -> Column:
    """Cheaply check, before parsing, whether JSON text might contain any of ``substrings``.

    There are no false negatives: a substring either appears verbatim or is written with escape
    sequences, which require a backslash.
    """
    return reduce(or_, [text.contains(substring) for substring in (*substrings, "\\")])


def _parse_strict(text: Column, schema: DataType) -> Column:
    """Parse text that is exactly one JSON value matching ``schema``; return null otherwise.

    Spark stops parsing after the first value, so the text is wrapped in an envelope object and
    followed by a sentinel key. Any trailing content makes the envelope malformed, adds an entry to
    it or cuts off the sentinel.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"":'), text, lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    entries_type = MapType(StringType(), schema)
    envelope_schema = (
        StructType().add(_SENTINEL_KEY, entries_type).add("_damage", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed[_SENTINEL_KEY]) == lit(["", _SENTINEL_KEY])
        return when(
            parsed["_damage"].isNull() & has_expected_keys,
            map_values(parsed[_SENTINEL_KEY])[0],
        )

    return let_bind(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def _parse_string_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse an object whose leaf fields are strings, reparsing if an array mismatches its type."""
    fields = schema.fields if isinstance(schema, StructType) else []
    element_types = {
        f.name: f.dataType.elementType
        for f in fields
        if isinstance(f.dataType, ArrayType)
    }
    if not element_types:
        return _parse_strict(text, schema)

    def parse_array(name: str) -> Column:
        elements = _parse_strict(text, StructType().add(name, ArrayType(StringType())))[
            name
        ]
        return transform(
            elements, lambda element: _parse_string_object(element, element_types[name])
        )

    def with_parsed_arrays(flat_struct: Column) -> Column:
        return reduce(
            lambda acc, name: acc.withField(name, parse_array(name)),
            element_types,
            flat_struct,
        )

    flat_schema = StructType(
        [StructField(field.name, StringType()) for field in fields]
    )
    return coalesce(
        _parse_strict(text, schema),
        let_bind(_parse_strict(text, flat_schema), with_parsed_arrays),
    )


def _parse_native_numbers(text: Column, schema: StructType) -> Column:
    """Parse an object whose numbers are unquoted and fit their types (the fast path), else null.

    Spark strips commas from quoted decimals and expands exponents of any size. Text containing
    either is skipped, as is text in which a Unicode escape could hide a decimal field's name.
    """
    unsafe_conditions = [
        text.rlike(rf'"{name}"{_COLON_PATTERN}(?:"|[-.\d]++[eE])')
        for name in _decimal_fields(schema)
    ]
    return when(
        ~reduce(or_, unsafe_conditions, text.contains("\\u00")),
        _parse_strict(text, schema),
    )


def _parse_numbers_via_strings(text: Column, schema: StructType) -> Column:
    """Parse an object's numeric fields as strings, then cast each one individually."""
    for name in _decimal_fields(schema):
        # Quote decimals first: Spark stringifies unquoted numbers via a double, losing precision.
        text = regexp_replace(
            text, rf'"{name}"{_COLON_PATTERN}({_JSON_NUMBER_PATTERN})', f'"{name}":"$1"'
        )
    return let_bind(
        _parse_string_object(text, _to_string_schema(schema)),
        lambda value: _cast_to_schema(value, schema),
    )


def _decimal_fields(schema: DataType) -> Iterator[str]:
    if isinstance(schema, ArrayType):
        yield from _decimal_fields(schema.elementType)
    elif isinstance(schema, StructType):
        for field in schema:
            if isinstance(field.dataType, DecimalType):
                yield field.name
            yield from _decimal_fields(field.dataType)


def _to_string_schema(schema: DataType) -> DataType:
    """Return ``schema`` with every numeric type replaced by ``StringType``."""
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _to_string_schema(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_to_string_schema(schema.elementType))
    return StringType() if isinstance(schema, NumericType) else schema


def _cast_to_schema(value: Column, schema: DataType) -> Column:
    """Cast a value of type ``_to_string_schema(schema)`` to ``schema``."""
    if isinstance(schema, StructType):
        for field in schema:
            if field.dataType != StringType():
                value = value.withField(
                    field.name, _cast_to_schema(value[field.name], field.dataType)
                )
        return value
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda element: _cast_to_schema(element, schema.elementType)
        )
    return parse_as(value, schema) if isinstance(schema, NumericType) else value
