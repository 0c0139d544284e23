"""Numeric parsing and rounding. Unparseable text returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bround,
    call_function,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    when,
)

from forecourt.functions.text import WHITESPACE_PATTERN, matches

_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities. Uses a range check to allow predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(number), number)


def extract_number(text: Column, keep: str = "0-9.") -> Column:
    """Remove all characters outside the regex class ``keep`` and parse the rest as a double.

    Units are discarded, so "PKR 28.5 lacs" becomes 28.5. The price floor excludes such values
    from analyses.
    """
    return try_cast_number(regexp_replace(text, f"[^{keep}]+", ""))


def parse_decimal(text: Column, signed: bool = True) -> Column:
    """Parse trimmed text as a decimal number. "1,234", "1e3", "12d" and "nan" return null."""
    sign = "[+-]?" if signed else ""
    pattern = rf"\A{WHITESPACE_PATTERN}({sign}{_DECIMAL_PATTERN}){WHITESPACE_PATTERN}\z"
    return try_cast_number(regexp_extract(text, pattern, 1))


def parse_integer(
    text: Column, data_type: str = "bigint", quantifier: str = "+"
) -> Column:
    """Parse trimmed ASCII digits with an optional ".0". The regex ``quantifier`` sets the digit count."""
    pattern = (
        rf"\A{WHITESPACE_PATTERN}([0-9]{quantifier})(?:\.0)?{WHITESPACE_PATTERN}\z"
    )
    return try_cast_number(regexp_extract(text, pattern, 1), data_type)


def try_cast_number(text: Column, data_type: str = "double") -> Column:
    """Cast regex-extracted text to ``data_type``, returning null if it is out of range.

    Empty strings are converted to null first, because failed casts are slow.
    """
    number = _null_if(text, "").try_cast(data_type)
    return _null_if(number, math.inf, -math.inf) if data_type == "double" else number


def parse_listing_id(text: Column) -> Column:
    """Parse a listing id of 1 to 18 ASCII digits as a bigint. Anything else returns null."""
    return when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def format_decimal(number: Column) -> Column:
    """Format a double without scientific notation, since ``extract_number`` parses 1.2E7 as 1.27."""
    text = number.cast("string")
    fixed_point = call_function("format_number", number, lit("0.0" + "#" * 339))
    return when(text.contains("E"), fixed_point).otherwise(text)


def round_even(number: Column, decimals: int) -> Column:
    """Round half to even, first rounding to 6 decimals so summation order can't affect ties."""
    return bround(bround(number, 6), decimals)


def round_for_comparison(number: Column) -> Column:
    """Round to 9 decimal places for ranking and threshold comparisons."""
    return rint(number * 1e9) / 1e9


def snap_to_zero(number: Column, tolerance: float = 1e-9) -> Column:
    """Set values within ``tolerance`` of zero to zero, removing floating-point cancellation error."""
    return when(F.abs(number) < tolerance, 0.0).otherwise(number)


def _null_if(value: Column, *null_values: str | float) -> Column:
    """Like ``nullif``, but references ``value`` once so pushed-down filters don't rerun a regex."""
    remaining = array(value)
    for null_value in null_values:
        remaining = array_remove(remaining, null_value)
    return get(remaining, 0)
