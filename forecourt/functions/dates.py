"""Date and duration expressions. Timestamps are naive and independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    date_format,
    expr,
    greatest,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    rint,
    trunc,
    try_element_at,
    try_to_date,
    when,
)

from forecourt.functions.numbers import try_cast_number
from forecourt.functions.text import WHITESPACE_PATTERN, matches, strip

# Seconds per unit in a listing's relative age. Months are not supported.
AGE_UNIT_SECONDS = {
    "min": 60,
    "hr": 3_600,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}

# Date label format in the fuel archive, e.g. "Effective From: March 06, 2025".
LABEL_PREFIX = "Effective From:"
LABEL_DATE_FORMAT = "MMMM dd, yyyy"

_AGE_PATTERN = rf"(\d(?<!\d\d)\d*+(?:\.\d*+)?){WHITESPACE_PATTERN}((?i:{'|'.join(AGE_UNIT_SECONDS)}))"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
_LABEL_PATTERN = (
    rf"(?i)\A(?:{LABEL_PREFIX}{WHITESPACE_PATTERN})?([a-z]+ \d\d?, (?!0000)\d{{4}})\z"
)
SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000

# In microseconds: exceeds the valid date range, but is small enough to subtract without overflow.
_AGE_OVERFLOW_LIMIT = 1e18


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(timestamp.cast("date"), "week")


def has_relative_age(last_updated: Column) -> Column:
    """Return whether the text contains a number followed by a supported time unit."""
    return last_updated.rlike(_AGE_PATTERN)


def parse_posted_at(last_updated: Column, seen_at: Column) -> Column:
    """Subtract a relative age such as "Updated 3 days ago" from ``seen_at``.

    Text without a number and a supported unit is treated as age zero. Results before year 1 are null.
    """
    # ``least`` skips nulls, so a number too long to parse is also capped at the limit.
    amount = least(
        try_cast_number(regexp_extract(last_updated, _AGE_PATTERN, 1)),
        lit(_AGE_OVERFLOW_LIMIT),
    )
    unit = lower(regexp_extract(last_updated, _AGE_PATTERN, 2))
    seconds_by_unit = create_map(
        *(lit(item) for pair in AGE_UNIT_SECONDS.items() for item in pair)
    )
    micros = rint(
        amount * (try_element_at(seconds_by_unit, unit) * float(_MICROS_PER_SECOND))
    )
    age_micros = least(coalesce(micros, lit(0.0)), lit(_AGE_OVERFLOW_LIMIT)).cast(
        "bigint"
    )
    microsecond = expr("INTERVAL 1 MICROSECOND")
    posted_at = seen_at - microsecond * age_micros
    sentinel = timestamp_ntz_literal(datetime.min) - microsecond
    return nullif(greatest(posted_at, sentinel), sentinel)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, regardless of the session time zone."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``, rounded half to even to 2 decimal places."""
    micros = (seconds_between(start, end) * _MICROS_PER_SECOND).cast("bigint")
    return rint(micros / (864 * _MICROS_PER_SECOND)).cast("bigint") / 100


def parse_timestamp(text: Column) -> Column:
    """Parse "2024-11-03", optionally followed by " 12:00:00.123456". Other formats return null."""
    trimmed = strip(text)
    return when(matches(trimmed, _TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def format_date_label(timestamp: Column) -> Column:
    """Format the date of ``timestamp`` as a fuel archive label."""
    return concat(
        lit(f"{LABEL_PREFIX} "), date_format(timestamp.cast("date"), LABEL_DATE_FORMAT)
    )


def parse_date_label(label: Column) -> Column:
    """Parse the date in a fuel archive label. Case is ignored and the prefix is optional."""
    return try_to_date(regexp_extract(strip(label), _LABEL_PATTERN, 1), "MMMM d, yyyy")
