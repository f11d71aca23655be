"""Parse string columns into typed values. Malformed input yields null, regardless of ANSI mode.

Each parser validates the format first, because a plain cast also accepts strings such as ``1d`` or ``inf``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PATTERN = (
    r"(?i)^ *(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|-?infinity) *\z"
)
_INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"
_DURATION_PATTERN = r"^\d\d?:[0-5]\d:[0-5]\d\z"
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def parse_double(text: Column) -> Column:
    """Parse a double in decimal or scientific notation. Also accepts NaN and Infinity, case-insensitively."""
    return F.when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse an integer of type ``type_name``, returning null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(type_name))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def format_compact_date(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(date.cast("string"), F.lit("-"), F.lit(""))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with optional fractional seconds, as a TIMESTAMP_NTZ."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_duration(text: Column) -> Column:
    """Parse a GTFS time (``H:MM:SS`` or ``HH:MM:SS``) into seconds. Values may exceed 24 hours."""
    hours, minutes, seconds = (
        part.try_cast("int")
        for part in (
            F.substring_index(text, ":", 1),
            text.substr(-5, 2),
            text.substr(-2, 2),
        )
    )
    return F.when(text.rlike(_DURATION_PATTERN), hours * 3600 + minutes * 60 + seconds)


def parse_as(text: Column, type_name: str) -> Column:
    """Parse ``text`` as a string, double, int, bigint or compact date."""
    match type_name:
        case "string":
            return text
        case "double":
            return parse_double(text)
        case "int" | "bigint":
            return parse_integer(text, type_name)
        case "date":
            return parse_compact_date(text)
    raise ValueError(f"no reader for type {type_name}")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes.

    ``from_csv`` requires a schema up front, but here each file has its own header.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
