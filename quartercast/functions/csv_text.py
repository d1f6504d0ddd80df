"""Parse individual CSV lines into fields and typed values.

Spark's ``from_csv`` requires the same column order for all rows and silently repairs malformed quoting. Input files
have differing headers and malformed lines must be quarantined, so lines are validated and split with regexes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampType,
)

# An RFC 4180 field. Possessive quantifiers keep matching linear on lines of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_STRICT_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_LENIENT_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?(?: ?[AP]M)?(?:Z| UTC|[+-]\d\d(?::?\d\d)?)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def has_valid_quoting(line: Column) -> Column:
    """Return true if quotes only enclose whole fields and embedded quotes are escaped by doubling."""
    return ~line.contains('"') | _is_full_match(
        line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into fields, preserving their quotes."""
    extracted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape embedded ones. Return null for an empty field."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_header_names(header_line: Column | str) -> Column:
    """Split a header line into lowercase column names."""
    return F.split(F.lower(header_line), ",")


def is_integer(text: Column) -> Column:
    """Return true for digits with an optional sign."""
    return _is_full_match(text, _INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    """Return true for a decimal number with an optional sign and exponent and no thousands separators."""
    return _is_full_match(text, _DECIMAL_PATTERN)


def to_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for invalid input."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def to_date_ignoring_time(text: Column) -> Column:
    """Parse a date like ``to_date``, ignoring an optional time component."""
    return F.when(
        _is_full_match(text, f"{_DATE_PATTERN}(?:[ T]{_LENIENT_TIME_PATTERN})?"),
        text.substr(1, 10).try_cast("date"),
    )


def to_utc_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp as UTC, returning null for invalid input."""
    return F.when(
        _is_full_match(text, f"{_DATE_PATTERN} {_STRICT_TIME_PATTERN}"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def to_type(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null for invalid input. Whitespace around numbers is not trimmed."""
    match data_type:
        case IntegralType():
            return F.when(is_integer(text), text.try_cast(data_type))
        case FractionalType():
            return F.when(is_decimal(text), text.try_cast(data_type))
        case DateType():
            return to_date_ignoring_time(text)
        case TimestampType():
            return to_utc_timestamp(text)
    return text.try_cast(data_type)
