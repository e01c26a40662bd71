"""Strict date parsing and date arithmetic. Input that does not match the format exactly yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_DATE = rf"\A{_ISO_DAY}\z"
_ISO_TIMESTAMP = rf"\A({_ISO_DAY})T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}Z\z"
_DAY_FIRST_DATE = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_SECONDS_PER_DAY = 86_400

MAX_LOOK_BACK_DAYS = 365


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return F.try_to_date(F.regexp_extract(text, _ISO_DATE, 0))


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a date in dd/MM/yyyy format."""
    return F.try_to_date(F.regexp_substr(text, F.lit(_DAY_FIRST_DATE)), "dd/MM/yyyy")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp of the form 2024-05-03T21:00:00.000Z."""
    return F.try_to_timestamp(F.regexp_extract(text, _ISO_TIMESTAMP, 0))


def parse_timestamp_day(text: Column | str) -> Column:
    """Parse the UTC date from an ISO 8601 timestamp of the form 2024-05-03T21:00:00.000Z."""
    return F.try_to_date(F.regexp_extract(text, _ISO_TIMESTAMP, 1))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY))


def format_date(date: Column | str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return F.date_format(date, "yyyy-MM-dd")


def format_month(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def clamp_to_max_lookback(start_date: Column, timestamp: Column | str) -> Column:
    """Clamp `start_date` to at most 365 days before `timestamp`. A null start date uses the full lookback window."""
    return F.greatest(
        start_date, F.date_sub(to_utc_date(timestamp), MAX_LOOK_BACK_DAYS)
    )
