"""Find, format and redact text spans using built-in Spark functions.

A span is a struct of ``kind``, ``start`` and ``end``. Positions are zero-based code point offsets, end-exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from triplemill.llm.columns import let


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches, which must be non-empty."""

    def build_match(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def add_positions(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return when(
            size(values) > 0,
            zip_with(values, _prefix_scan(lengths, operator.add), build_match),
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_positions)


def drop_contained_spans(spans: Column, kind: str) -> Column:
    """Drop spans of the given kind that are contained in an earlier span. ``spans`` must be sorted by start."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: (span.kind != kind)
            | (i == 0)
            | (span.end > get(max_ends, i - 1)),
        )

    def drop_contained(sorted_spans: Column) -> Column:
        filtered = let(
            _prefix_scan(sorted_spans.end, greatest),
            lambda max_ends: filter_spans(sorted_spans, max_ends),
        )
        return when(size(sorted_spans) > 1, filtered).otherwise(sorted_spans)

    return let(spans, drop_contained)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span with a placeholder. Overlapping spans share one placeholder, and null text stays null."""

    def replace_spans(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_fragment(span: Column, index: Column) -> Column:
            start = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span.start >= start,
                concat(slice_text(start, span.start), lit(placeholder)),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(sorted_spans, build_fragment), ""), suffix)

    def redact_sorted(sorted_spans: Column) -> Column:
        # Slice a character array, because substring would rescan the text from the start on every call.
        return let(
            sorted_spans,
            _prefix_scan(sorted_spans.end, greatest),
            split(text, ""),
            replace_spans,
        )

    bounds = transform(
        spans, lambda span: struct(span.start.alias("start"), span.end.alias("end"))
    )
    return when(size(spans) > 0, let(sort_array(bounds), redact_sorted)).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of a non-empty array of non-negative integers (Hillis-Steele scan)."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, scan_step
        ),
    )
