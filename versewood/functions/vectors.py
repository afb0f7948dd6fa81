"""Helpers for arrays and for reading sparse MLlib vectors without converting them to dense."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    from_json,
    lit,
    unwrap_udt,
)


def sparse_indices(vector_col: str) -> Column:
    """Return the stored indices of a sparse vector, in ascending order."""
    return unwrap_udt(vector_col)["indices"]


def sparse_entries(vector_col: str) -> Column:
    """Return a sparse vector's entries, including stored zeros, as ``(bucket, value)`` structs."""
    values = unwrap_udt(vector_col)["values"]
    return arrays_zip(sparse_indices(vector_col).alias("bucket"), values.alias("value"))


def array_literal(values: list, array_type: str) -> Column:
    """Build a single literal from a long list. ``F.lit`` would create an expression per element."""
    return from_json(lit(json.dumps(values)), array_type)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")
