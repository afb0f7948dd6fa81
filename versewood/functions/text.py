"""Column expressions for missing values and text length."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, nullif, when

from versewood.errors import NO_LYRICS


def is_present(col_name: str) -> Column:
    """Check that the value is not null or empty. Whitespace and strings such as 'NA' pass."""
    return col(col_name).isNotNull() & (col(col_name).cast("string") != "")


def null_to_empty(col_name: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def empty_to_null(value: Column) -> Column:
    """Replace the empty string with null."""
    return nullif(value, lit(""))


def char_count(col_name: str) -> Column:
    """Return the length in code points, or 0 for null."""
    return length(null_to_empty(col_name))


def request_error(col_name: str) -> Column:
    """Return the error message for a request without text, or null if it can be scored."""
    return when(~is_present(col_name), NO_LYRICS)
