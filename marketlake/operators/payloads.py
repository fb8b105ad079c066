"""Flatten schemaless JSON payloads, stored as strings or variants, into typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from marketlake.functions.arguments import evaluate_once
from marketlake.functions.json_values import has_key, object_fields
from marketlake.functions.names import named, quote_name, quote_sql_string

PAYLOAD = "raw_payload"
BAD_KEYS = "bad_keys"

# Types that the JSON parser reads directly. All others are parsed as strings and then cast.
_PARSED_TYPES = ("string", "double", "bigint")

# Spark's casts alone are too permissive: they accept "7d" and "NaN" as numbers and "2025" as a timestamp.
_NUMBER_PATTERN = quote_sql_string(r"^\s*[-+]?[0-9.]+([eE][-+]?[0-9]+)?\s*$")
_CASTS = {
    "double": f"IF({{text}} RLIKE {_NUMBER_PATTERN}, try_cast({{text}} AS double), NULL)",
    "bigint": "try_cast(try_cast({text} AS decimal(20, 0)) AS bigint)",
    "timestamp_ntz": "IF(length({text}) >= 10, try_cast({text} AS timestamp_ntz), NULL)",
}
_DEFAULT_CAST = "try_cast({text} AS {data_type})"


@dataclass(frozen=True)
class JsonField:
    """Mapping from a case-sensitive JSON key to an output column and its SQL type."""

    key: str
    column: str
    data_type: str


def payload_text(df: DataFrame, payload_column: str = PAYLOAD) -> Column:
    """Return the payload column as a JSON string."""
    is_variant = isinstance(
        df.select(named(payload_column)).schema[0].dataType, VariantType
    )
    return F.to_json(named(payload_column)) if is_variant else named(payload_column)


def require_json_key(
    df: DataFrame, key: str = "id", payload_column: str = PAYLOAD
) -> DataFrame:
    """Keep rows whose payload is a JSON object containing ``key``, even if its value is JSON null."""
    return df.filter(has_key(payload_text(df, payload_column), key))


def flatten_payload(
    df: DataFrame,
    fields: Sequence[JsonField],
    payload_column: str = PAYLOAD,
    strict: bool = True,
    required_key: str | None = None,
) -> DataFrame:
    """Extract one typed column per field and prepend them to the columns of ``df``.

    Missing keys and JSON nulls become null, numeric strings are cast, fractional values in integer
    fields are rounded, and time zone suffixes are dropped without adjusting the time. A value that can't
    be cast fails the job. With ``strict=False`` it becomes null instead, and a trailing ``bad_keys``
    column lists the affected keys, sorted and comma-separated.

    ``required_key`` first filters rows like :func:`require_json_key`, but reuses the parsed payload.
    """
    parse_types = {
        field.key: field.data_type if field.data_type in _PARSED_TYPES else "string"
        for field in fields
    }
    if len(parse_types) < len(fields):
        raise ValueError("each field needs a key of its own")
    if required_key:
        parse_types.setdefault(required_key, "string")

    # Nearly all payloads use plain JSON numbers and need only one typed parse. The rest
    # fall back to a second parse that reads every value as a string.
    payload_json = F.col("_payload")
    string_fields = F.when(
        F.col("_typed").isNull(),
        object_fields(payload_json, dict.fromkeys(parse_types, "string")),
    )
    parsed_df = (
        df.withColumn("_payload", payload_text(df, payload_column))
        .withColumn("_typed", evaluate_once(object_fields(payload_json, parse_types)))
        .withColumn("_texts", evaluate_once(string_fields))
    )
    if required_key:
        has_value = (
            F.col("_typed")[required_key].isNotNull()
            | F.col("_texts")[required_key].isNotNull()
        )
        parsed_df = parsed_df.filter(has_value | has_key(payload_json, required_key))

    # Wrap the casts in a lambda to keep them out of whole-stage codegen, where they would
    # make the generated method too large for the JVM to compile.
    values_sql = ", ".join(
        f"{_field_value_sql(field, strict)} AS {quote_name(field.column)}"
        for field in fields
    )
    flattened_df = parsed_df.selectExpr(
        f"inline(transform(array(0), unused -> struct({values_sql})))", "*"
    )
    if not strict:
        bad_keys_sql = ", ".join(
            map(_bad_key_sql, sorted(fields, key=lambda field: field.key))
        )
        flattened_df = flattened_df.withColumn(
            BAD_KEYS, F.expr(f"concat_ws(',', {bad_keys_sql})")
        )
    return flattened_df.drop("_payload", "_typed", "_texts")


def _cast_input_sql(field: JsonField) -> str:
    """Build SQL for the field's string value, which is null if the typed parse already produced the final value."""
    key = quote_name(field.key)
    return (
        f"_texts.{key}"
        if field.data_type in _PARSED_TYPES
        else f"coalesce(_typed.{key}, _texts.{key})"
    )


def _field_value_sql(field: JsonField, strict: bool) -> str:
    input_sql = _cast_input_sql(field)
    coalesce_args = (
        [f"_typed.{quote_name(field.key)}"] if field.data_type in _PARSED_TYPES else []
    )
    coalesce_args.append(
        _CASTS.get(field.data_type, _DEFAULT_CAST).format(
            text=input_sql, data_type=field.data_type
        )
    )
    if strict and field.data_type != "string":
        error_prefix = quote_sql_string(
            f"payload key {field.key} does not convert to {field.data_type}: "
        )
        coalesce_args.append(
            f"IF({input_sql} IS NULL, NULL, raise_error({error_prefix} || {input_sql}))"
        )
    return f"coalesce({', '.join(coalesce_args)})"


def _bad_key_sql(field: JsonField) -> str:
    cast_failed = (
        f"{quote_name(field.column)} IS NULL AND {_cast_input_sql(field)} IS NOT NULL"
    )
    return f"IF({cast_failed}, {quote_sql_string(field.key)}, NULL)"
