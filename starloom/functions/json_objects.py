"""Strict parsing of schemaless JSON objects.

By default, ``from_json`` accepts single quotes and trailing text, and cannot distinguish 5 from
"5". These functions reject such malformed input and preserve value types. Each top-level field is
returned as an *encoded value*: a string to decode with :func:`json_value_type` and
:func:`json_scalar_text`. Missing fields and JSON nulls both yield null. For duplicate keys, the
last value is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starloom.functions.binding import let

# Field names for the wrapper object used in parsing, chosen not to collide with message fields.
_ENVELOPE = "_envelope_5be1c0de"
_CORRUPT = "_corrupt_5be1c0de"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_TEXT_MAP = MapType(StringType(), StringType())

# Matches a string (with the preceding colon if it is a field value) or a numeric field value.
_STRING_OR_NUMBER = (
    r'(?s)(?:(:)[ \t\r\n]*+)?"((?:[^"\\]++|\\.)*+)"?'
    r"|(:)[ \t\r\n]*+(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)


def parse_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse fields into a struct of encoded values; null unless the text is one JSON object."""
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return _parse_object(_encode_value_types(text), schema)


def parse_all_fields(text: Column) -> Column:
    """Parse all fields into a map of encoded values; null unless the text is one JSON object."""
    return _deduplicate_map_keys(_parse_object(_encode_value_types(text), _TEXT_MAP))


def parse_text_map(text: Column) -> Column:
    """Parse one JSON object into a string map with nested values as JSON; null for other input."""
    return _deduplicate_map_keys(_parse_object(text, _TEXT_MAP))


def parse_nested_fields(encoded: Column, field_names: Sequence[str]) -> Column:
    """Parse a nested object's fields into a struct of encoded values; null for non-objects."""
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return from_json(when(encoded.startswith("{"), encoded), schema)


def parse_nested_fields_ignore_case(
    encoded: Column, field_names: Sequence[str]
) -> Column:
    """Like :func:`parse_nested_fields`, but ignore key case. ``field_names`` must be lowercase."""

    def select_fields(fields: Column) -> Column:
        def get_last_value(name: str) -> Column:
            matches = F.filter(fields, lambda field: field["key"] == name)
            return try_element_at(matches, lit(-1))["value"].alias(name)

        return struct(*map(get_last_value, field_names))

    entries = map_entries(from_json(when(encoded.startswith("{"), encoded), _TEXT_MAP))
    return let(
        transform(entries, lambda entry: entry.withField("key", lower(entry["key"]))),
        select_fields,
    )


def json_value_type(encoded: Column) -> Column:
    """Return an encoded value's JSON type: string, number, boolean, null, array or object."""
    return (
        when(encoded.isNull(), "null")
        .when(encoded.startswith(":"), "string")
        .when(encoded.startswith("["), "array")
        .when(encoded.startswith("{"), "object")
        .when(encoded.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_string_value(encoded: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return when(encoded.startswith(":"), substr(encoded, lit(2)))


def json_scalar_text(encoded: Column) -> Column:
    """Return the content of a string, or the original literal text of a number or boolean."""
    return regexp_replace(encoded, r"\A:", "")


def _encode_value_types(text: Column) -> Column:
    """Prefix string field values with a colon and quote numbers. Invalid JSON stays invalid."""
    return regexp_replace(text, _STRING_OR_NUMBER, '$1$3"$1$2$4"')


def _parse_object(text: Column, data_type: DataType) -> Column:
    """Parse the text as the first element of a two-element array to reject trailing content."""
    wrapped = concat(
        lit(f'{{"{_ENVELOPE}":['), text, lit(f',{{}}],"{_ENVELOPE}_end":""}}')
    )
    schema = (
        StructType()
        .add(_ENVELOPE, ArrayType(data_type))
        .add(f"{_ENVELOPE}_end", StringType())
        .add(_CORRUPT, StringType())
    )

    def unwrap(parsed: Column) -> Column:
        is_complete = parsed[_CORRUPT].isNull() & parsed[f"{_ENVELOPE}_end"].isNotNull()
        return when(
            is_complete & (size(parsed[_ENVELOPE]) == 2), get(parsed[_ENVELOPE], 0)
        )

    return let(from_json(wrapped, schema, _STRICT), unwrap)


def _deduplicate_map_keys(fields: Column) -> Column:
    """Keep the last value for each key, since ``from_json`` leaves duplicate keys in maps."""

    def deduplicate(parsed: Column) -> Column:
        keys = reverse(map_keys(parsed))
        values = reverse(map_values(parsed))
        distinct_keys = array_distinct(keys)
        last_values = transform(
            distinct_keys, lambda key: get(values, array_position(keys, key) - 1)
        )
        has_duplicates = size(distinct_keys) < size(parsed)
        return when(
            has_duplicates, map_from_arrays(distinct_keys, last_values)
        ).otherwise(parsed)

    return let(fields, deduplicate)
