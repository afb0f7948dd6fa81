"""Parse CSV files (RFC 4180) stored in a string column.

Spark's CSV reader needs files and ``from_csv`` needs a single record with a known schema, so
neither can parse a column of whole files that each have their own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

# An escaped (doubled) quote matches as two adjacent quoted segments. All quantifiers are
# possessive, so matching takes linear time and constant stack depth for any field length.
_QUOTED = r'"[^"]*+"'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED})++'
_UNCLOSED_QUOTE = r'"(?:[^\n]++|\n(?!\z))*+'
_RECORD_FOR_VALIDATION = rf'(?:[^"\n]++|{_QUOTED}|{_UNCLOSED_QUOTE})++'
_FIELD_AND_COMMA = rf'((?:[^",]++|{_QUOTED})*+),'
_FIELD = rf'(?:(?:{_QUOTED})++|[^",]*+)'
_VALID_QUOTING = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIRST_LINE = r"\A\x{FEFF}?+([^\r\n]*+)"


def split_records(csv_text: Column) -> Column:
    """Split CSV text into raw records, header first, dropping line endings and blank lines."""
    return regexp_extract_all(csv_text, lit(_RECORD), 0)


def split_records_for_validation(csv_text: Column) -> Column:
    """Split CSV text on unquoted LFs, dropping any byte order mark (BOM) and empty lines.

    Unlike :func:`split_records`, this preserves malformed input: CRs are kept, and an unclosed
    quote consumes all remaining lines.
    """
    without_bom = when(csv_text.startswith("\ufeff"), substr(csv_text, lit(2)))
    return regexp_extract_all(
        without_bom.otherwise(csv_text), lit(_RECORD_FOR_VALIDATION), 0
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)


def has_valid_quoting(record: Column) -> Column:
    """Check that every quote encloses a whole field or is escaped inside a quoted field."""
    return record.rlike(_VALID_QUOTING)


def strip_trailing_cr(record: Column) -> Column:
    """Strip the trailing CR left by splitting a CRLF-terminated record on LF."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header(csv_text: Column) -> Column:
    """Parse column names from the first line, skipping any BOM. A null or empty line gives []."""
    line = regexp_extract(csv_text, _FIRST_LINE, 1)
    empty_header = array().cast("array<string>")
    return when(line != "", transform(split_raw_fields(line), unquote)).otherwise(
        empty_header
    )


def has_unclosed_quote(csv_text: Column) -> Column:
    """Check for an odd number of quotes, which indicates a truncated file."""
    quote_count = octet_length(csv_text) - octet_length(replace(csv_text, lit('"')))
    return quote_count % 2 == 1
