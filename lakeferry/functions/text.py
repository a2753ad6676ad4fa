"""Strict conversions between strings and typed values.

Spark's casts are lenient: they trim whitespace and accept exponents, time zones and partial dates. These
functions validate the format first, and return null for invalid input instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    try_validate_utf8,
    unix_micros,
    when,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_US_DATETIME_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) (0?[1-9]|1[0-2]):([0-9]{2}) [AP]M"
)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def to_integer(text: Column, signed: bool = True) -> Column:
    """Parse ASCII digits as a 32-bit integer, allowing a leading sign if `signed` is true."""
    return when(
        _is_full_match(text, "[+-]?[0-9]+" if signed else "[0-9]+"),
        text.try_cast("int"),
    )


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a plain decimal (no symbols or exponent) that fits `decimal_type` after rounding half up."""
    return when(
        _is_full_match(text, r"[+-]?[0-9]+(\.[0-9]+)?"), text.try_cast(decimal_type)
    )


def parse_timestamp(text: Column, separator: str = "T") -> Column:
    """Parse a valid timestamp such as 2024-02-29T08:09:00, with up to six fractional digits."""
    return when(
        _is_full_match(text, _DATE_PATTERN + separator + _TIME_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def month_first_to_time(text: Column) -> Column:
    """A real time as spreadsheets write it, like '1/31/2023 8:09 AM'."""
    base_timestamp = regexp_replace(
        text, _US_DATETIME_PATTERN, "$3-$1-$2 $4:$5:00"
    ).try_cast("timestamp_ntz")
    am_pm_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast("int")
    return when(
        _is_full_match(text, _US_DATETIME_PATTERN),
        base_timestamp + am_pm_offset * expr("INTERVAL 12 HOURS"),
    )


def to_type(text: Column, spark_type: str, time_separator: str = "T") -> Column:
    """Convert a string to one of the Spark types supported by contracts."""
    if spark_type == "int":
        return to_integer(text)
    if spark_type == "timestamp_ntz":
        return parse_timestamp(text, time_separator)
    if spark_type.startswith("decimal"):
        return to_decimal(text, spark_type)
    return text.cast(spark_type)


def to_iso_string(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits only if the fraction is nonzero."""
    return replace(
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000")
    )


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    return unix_micros(col(timestamp_col).cast("timestamp"))


def try_decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any byte sequence is invalid."""
    return try_validate_utf8(payload.cast("string"))


def decode_utf8_or_hex(payload: Column) -> Column:
    """Decode bytes as UTF-8, falling back to lowercase hex if they are invalid."""
    return coalesce(try_decode_utf8(payload), lower(F.hex(payload)))
