"""Column expressions for arrays of byte spans.

A span is a struct with a zero-based ``start`` and an exclusive ``end``. Arrays must be in ascending
order of both fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    struct,
    substring,
    zip_with,
)

from forecourt.llm.corpus import let


def make_span(start: Column, end: Column) -> Column:
    """Build a span struct from its start and end offsets."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into maximal spans."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: make_span(first["start"], last["end"]),
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans`` from the binary column ``data``."""

    def extract_gaps(content: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(content)),
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    # Spark copies a binary column on every read, so read it once rather than once per gap.
    # array_join only accepts strings; the casts neither validate nor modify the bytes.
    return array_join(let(data, extract_gaps), "").cast("binary")
