"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)


def wrap_in_json_array(text: Column) -> Column:
    """Parse the text as the first element of a JSON array, for :func:`extract_json_field_strict`.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the text in an
    array forces it to continue up to a sentinel that the text cannot contain: its own MD5 digest.
    """
    return try_parse_json(concat(lit("["), text, lit(',"'), md5(text), lit('"]')))


def extract_json_field_strict(
    text: Column, wrapped: Column, name: str, sql_type: str
) -> Column:
    """Extract a field of the given SQL type if ``text`` is exactly one JSON object, else null."""
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == md5(text)
    field = try_variant_get(wrapped, f"$[0].{name}", "variant")
    return when(
        is_single_value & (schema_of_variant(field) == sql_type), field.cast(sql_type)
    )
