"""DuckDB counterparts of the column expressions, shared by the ``*_sql`` modules."""

# The stored listings, with NaN and the infinities as null.
LISTINGS = """(
    SELECT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(mileage) THEN mileage END AS mileage,
        CASE WHEN isfinite(engine) THEN engine END AS engine,
        CASE WHEN isfinite(time_to_sell) THEN time_to_sell END AS time_to_sell,
        CASE WHEN isfinite(cost_basis) THEN cost_basis END AS cost_basis)
    FROM used_cars)"""

MONTH = "date_trunc('month', date_posted)::DATE"
WEEK = "date_trunc('week', date_posted)::DATE"

_WHITESPACE_CLASS = r"[\t-\r\x{85}\pZ]"
AGE_PATTERN = rf"(?i)([0-9]+(?:\.[0-9]*)?){_WHITESPACE_CLASS}*(day|hr|hour|min|week)"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def strip(text: str) -> str:
    """The text without outer Unicode white space."""
    return f"regexp_replace({text}, '^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$', '', 'g')"


def normalize_city_name(city: str) -> str:
    """The one spelling of a city, but for the few letters whose title case isn't upper case."""
    runs = (
        f"regexp_extract_all({strip(city)}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')"
    )
    spelled = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {runs}], '')"
    )
    return f"CASE WHEN {city} IS NULL THEN 'Unknown' ELSE coalesce({spelled}, '') END"


def finite_or_null(number: str) -> str:
    """The number, with NaN and the infinities as null."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def extract_number(text: str) -> str:
    """The number made of the text's digits and points."""
    return finite_or_null(
        f"TRY_CAST(regexp_replace({text}, '[^0-9.]', '', 'g') AS DOUBLE)"
    )


def parse_decimal(text: str) -> str:
    """The trimmed text as a decimal number with an optional sign."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
    return finite_or_null(
        f"TRY_CAST(regexp_extract({strip(text)}, '{pattern}') AS DOUBLE)"
    )


def model_year(text: str) -> str:
    """Trimmed digits with an optional ".0", as an integer."""
    return rf"TRY_CAST(regexp_extract({strip(text)}, '^([0-9]+)(\.0)?$', 1) AS INT)"


def parse_timestamp(text: str) -> str:
    """A date, or a date and time, as the master file holds it."""
    pattern = r"^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?$"
    return f"TRY_CAST(regexp_extract({strip(text)}, '{pattern}') AS TIMESTAMP)"


def posted_at(seen_at: str) -> str:
    """``seen_at`` minus the age in ``last_updated``."""
    micros = f"""coalesce(
        TRY_CAST(regexp_extract(last_updated, '{AGE_PATTERN}', 1) AS DOUBLE)
        * CASE lower(regexp_extract(last_updated, '{AGE_PATTERN}', 2))
            WHEN 'min' THEN 60e6 WHEN 'day' THEN 86400e6 WHEN 'week' THEN 604800e6 ELSE 3600e6
        END, 0)"""
    return f"""CASE WHEN {micros} <= epoch_us({seen_at}) - epoch_us(TIMESTAMP '0001-01-01')
        THEN {seen_at} - to_microseconds(round({micros})::BIGINT) END"""


def days_until(time: str) -> str:
    """Days from ``date_posted`` to ``time``, with 2 decimals."""
    return f"round_even((epoch_us({time}) - epoch_us(date_posted)) / 864e6, 0) / 100"


def impute_sell_time(most_days: int) -> str:
    """A known time to sell, or whole days drawn from the listing's id."""
    state = (
        "((48271 * listing_id::HUGEINT + 42) % 2147483647 + 2147483647) % 2147483647"
    )
    return f"coalesce(time_to_sell, ({state} % {most_days + 1})::DOUBLE)"


def round_even(number: str, decimals: int) -> str:
    """Round to 6 decimals, and then halves to even."""
    return f"round_even(round(({number}) * 1e6) / 1e{6 - decimals}, 0) / 1e{decimals}"


def snap_to_zero(number: str, tolerance: str = "1e-9") -> str:
    """Zero for a number that is nearer to it than ``tolerance``."""
    return f"CASE WHEN abs({number}) < {tolerance} THEN 0 ELSE {number} END"
