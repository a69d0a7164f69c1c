"""Strict date and timestamp parsers. Spark's own casts also accept strings such as ``2024`` or ``10:30``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
ISO_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR


def parse_date_sql(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date; null if invalid."""
    return f"CASE WHEN {text} RLIKE r'^{ISO_DATE_PATTERN}\\z' THEN try_cast({text} AS date) END"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp, assuming UTC unless it has an offset; null if invalid."""
    with_seconds = f"overlay({text} PLACING ':00' FROM 17 FOR 0)"
    return f"""CASE WHEN {text} RLIKE r'^{ISO_DATE_PATTERN}(?:{ISO_TIME_PATTERN})?\\z'
        THEN coalesce(try_cast({text} AS timestamp), try_cast({with_seconds} AS timestamp)) END"""


def parse_day(text: str) -> Column:
    """Return ``parse_date_sql`` as a column."""
    return expr(parse_date_sql(text))


def parse_instant(text: str) -> Column:
    """Return ``parse_timestamp_sql`` as a column."""
    return expr(parse_timestamp_sql(text))


def day_of_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a UTC date; null if out of range."""
    return expr(
        f"date_from_unix_date(try_cast(floor({millis} / {MILLIS_PER_DAY}) AS int))"
    )


def hour_of_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the UTC hour; null if out of range."""
    return expr(
        f"timestamp_micros(try_multiply(floor({millis} / {MILLIS_PER_HOUR}), {MILLIS_PER_HOUR * 1000}))"
    )
