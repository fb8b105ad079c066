"""Functions for parsing and validating JSON strings.

Spark's JSON parsers stop after the first value, so they would accept two concatenated records and
silently drop the second. To detect this, these parsers wrap the input in an array between two
sentinels containing its hash, then require the parsed array to have exactly those three elements.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.arguments import ColumnLike, as_column
from marketlake.functions.names import quote_name

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
JSON_WHITESPACE = " \t\r\n"
_SENTINEL_KEY = "__seal"
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'


def parse_document(text: ColumnLike) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one complete JSON value.

    Objects with duplicate keys also return null unless ``spark.sql.variant.allowDuplicateKeys`` is enabled.
    """
    text = as_column(text)

    def extract_payload(parsed: Column) -> Column:
        elements = F.try_variant_get(parsed, "$", "array<variant>")
        is_valid = _has_intact_sentinels(
            elements,
            lambda element: F.try_variant_get(element, f"$.{_SENTINEL_KEY}", "string")
            == _sentinel_hash(text),
        )
        return F.when(is_valid, F.try_variant_get(parsed, "$[1]", "variant"))

    return _bind_once(F.try_parse_json(_wrap_with_sentinels(text)), extract_payload)


def object_fields(text: ColumnLike, field_types: Mapping[str, str]) -> Column:
    """Extract JSON fields into a struct, given a mapping of case-sensitive keys to SQL types.

    Returns null unless ``text`` is exactly one JSON object and every requested value can be read as its type.
    Any value can be read as ``string``. Other keys are skipped, which makes this several times cheaper
    than :func:`parse_document`.
    """
    text = as_column(text)
    fields_ddl = ", ".join(
        f"{quote_name(key)}: {data_type}"
        for key, data_type in {**field_types, _SENTINEL_KEY: "string"}.items()
    )
    wrapped = F.concat(F.lit('{"parts":'), _wrap_with_sentinels(text), F.lit("}"))

    def extract_payload(parsed: Column) -> Column:
        is_valid = parsed["damage"].isNull() & _has_intact_sentinels(
            parsed["parts"],
            lambda element: element[_SENTINEL_KEY] == _sentinel_hash(text),
        )
        return F.when(is_valid, F.get(parsed["parts"], 1))

    return _bind_once(
        F.from_json(
            wrapped, f"parts array<struct<{fields_ddl}>>, damage string", PARSER_OPTIONS
        ),
        extract_payload,
    )


def is_document(text: ColumnLike) -> Column:
    """Check whether ``text`` is exactly one complete JSON value. Duplicate keys are allowed."""
    text = as_column(text)

    def is_valid(elements: Column) -> Column:
        return F.coalesce(
            _has_intact_sentinels(
                elements, lambda element: element == _sentinel_object(text)
            ),
            F.lit(False),
        )

    return _bind_once(_parse_string_array(_wrap_with_sentinels(text)), is_valid)


def is_json_array(text: ColumnLike) -> Column:
    """Check whether ``text`` is exactly one complete JSON array, which may be empty."""
    return is_document(text) & F.ltrim(
        as_column(text), F.lit(JSON_WHITESPACE)
    ).startswith("[")


def array_elements(text: ColumnLike) -> Column:
    """Split a JSON array into single-line JSON strings. Returns null unless ``text`` is exactly one complete array."""
    text = as_column(text)
    # Parsing as array<string> strips the quotes from string elements. To identify those elements,
    # parse a copy with every string blanked out: only they come back empty.
    masked_elements = _parse_string_array(F.regexp_replace(text, _STRING_TOKEN, '""'))

    def serialize_element(element: Column, masked_element: Column) -> Column:
        quoted = F.regexp_extract(F.to_json(F.array(element)), r"(?s)^\[(.*)\]$", 1)
        return (
            F.when(element.isNull(), "null")
            .when(masked_element == "", quoted)
            .otherwise(element)
        )

    return F.when(
        is_json_array(text),
        F.zip_with(_parse_string_array(text), masked_elements, serialize_element),
    )


def get_field_text(text: ColumnLike, key: str) -> Column:
    """Return the value of ``key`` in a JSON object as a string, or null if it is missing."""
    return object_fields(text, {key: "string"})[key]


def has_key(text: ColumnLike, key: str) -> Column:
    """Check whether ``text`` is a JSON object containing ``key`` (case-sensitive), even if its value is JSON null."""
    text = as_column(text)
    return _bind_once(
        object_fields(text, {key: "string"}),
        lambda fields: has_parsed_key(text, fields, key),
    )


def has_parsed_key(text: Column, fields: Column, key: str) -> Column:
    """Like :func:`has_key`, but reuse an :func:`object_fields` result whose schema includes ``key``."""
    # The struct can't distinguish JSON null from a missing key, so list the object's keys only in those two cases.
    key_exists = fields.isNotNull() & F.array_contains(F.json_object_keys(text), key)
    return fields[key].isNotNull() | F.coalesce(key_exists, F.lit(False))


def _parse_string_array(json_array: Column) -> Column:
    return F.from_json(json_array, "array<string>", PARSER_OPTIONS)


def _sentinel_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _sentinel_object(text: Column) -> Column:
    return F.concat(F.lit(f'{{"{_SENTINEL_KEY}":"'), _sentinel_hash(text), F.lit('"}'))


def _wrap_with_sentinels(text: Column) -> Column:
    return F.concat(
        F.lit("["),
        _sentinel_object(text),
        F.lit(","),
        text,
        F.lit(","),
        _sentinel_object(text),
        F.lit("]"),
    )


def _has_intact_sentinels(
    elements: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    return (
        (F.array_size(elements) == 3)
        & is_sentinel(F.get(elements, 0))
        & is_sentinel(F.get(elements, 2))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)
