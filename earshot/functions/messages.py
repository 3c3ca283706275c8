"""Strict parsing of a single string field from JSON message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, md5, schema_of_variant
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

# Disable non-standard JSON extensions that Spark's parser accepts by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(payload: Column) -> Column:
    """Return whether ``payload`` is exactly one valid JSON object; false for null.

    Spark stops parsing after the first value and ignores trailing text. To detect it, the payload is wrapped
    in an array and followed by a sentinel holding its own hash, which the payload cannot forge. The sentinel
    is parsed as the second and last element only if the payload is a single JSON value.
    """
    sentinel = md5(payload)
    wrapped_payload = concat(lit("["), payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped_payload,
        ArrayType(StructType().add("seal", StringType())),
        _STRICT_JSON_OPTIONS,
    )
    return get(parsed, 0).isNotNull() & get(parsed, 1)["seal"].eqNullSafe(sentinel)


def get_json_field_text(payload: Column, field_name: str) -> Column:
    """Extract a top-level field, decoding strings and returning other types as JSON text.

    Returns null if the field is missing or null.
    """
    return from_json(
        payload, StructType().add(field_name, StringType()), _STRICT_JSON_OPTIONS
    )[field_name]


def is_json_string_field(payload: Column, field_name: str) -> Column:
    """Return whether a top-level field is a JSON string, distinguishing ``"61"`` from ``61``."""
    value = from_json(
        payload, StructType().add(field_name, VariantType()), _STRICT_JSON_OPTIONS
    )[field_name]
    return schema_of_variant(value).eqNullSafe("STRING")
