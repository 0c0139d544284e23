"""Trimming and normalisation of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    initcap,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# Zero or more Unicode whitespace characters, including tabs, line breaks and non-breaking spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
UNKNOWN_CITY = "Unknown"

_CASED_LETTER_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column) -> Column:
    """Trim all Unicode whitespace; Spark's built-in ``trim`` removes only ASCII spaces."""
    return regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def null_as_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def remove_phrases(text: Column, *phrases: str) -> Column:
    """Remove every occurrence of each phrase from the text."""
    for phrase in phrases:
        text = replace(text, lit(phrase))
    return text


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters, so "d.k. o'varn" becomes "D.K. O'Varn".

    ``initcap`` alone treats only spaces as word boundaries.
    """
    tokens = regexp_extract_all(
        text, lit(f"[{_CASED_LETTER_CLASS}]+|[^{_CASED_LETTER_CLASS}]+"), 0
    )
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def city_name(city: Column) -> Column:
    """Normalise a city name by trimming and title-casing it. Null becomes "Unknown".

    Most names are already normalised and take a fast path that returns them unchanged.
    """
    return (
        when(city.isNull(), UNKNOWN_CITY)
        .when(matches(city, "[A-Z][a-z]*+(?:[ .'-]++[A-Z][a-z]*+)*+"), city)
        .otherwise(title_case(strip(city)))
    )
