"""Text column expressions that use only built-in functions and scale near-linearly with length."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sign,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Slicer = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan by stride doubling. ``combine`` must be associative."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(steps, items, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, exclusive ``end`` and ``value``.

    Offsets are zero-based and measured in code points. The pattern must not match the empty string.
    """

    def to_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return zip_with(
            values,
            prefix_scan(lengths, lambda a, b: a + b),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda vals: let(split(text, pattern), lambda gaps: to_spans(vals, gaps)),
    )


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` slices the text by code point offsets.

    ``substring`` scans a string from the beginning on every call. Slicing a fixed-width encoding
    instead takes time proportional only to the length of the slice.
    """

    def make_slicer(encoded: Column) -> Slicer:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(encoded, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(BOM_UTF32_BE), byte_slice), "UTF-32")

        return slice_text

    return let(encode(text, "UTF-32"), lambda encoded: body(make_slicer(encoded)))


def apply_edits(text: Column, edits: Column) -> Column:
    """Replace the text between each edit's ``start`` and ``end`` with its ``replacement``.

    Edits need not be sorted. Overlapping edits are merged and use the earliest one's replacement.
    """

    def splice(slicer: Slicer, spans: Column, max_ends: Column) -> Column:
        def build_segment(edit: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            unchanged = slicer(prev_end, edit["start"])
            return when(
                edit["start"] >= prev_end, concat(unchanged, edit["replacement"])
            )

        suffix = slicer(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, build_segment), suffix)

    def apply(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], greatest)
        return let(
            max_ends,
            lambda ends: with_slicer(text, lambda slicer: splice(slicer, spans, ends)),
        )

    sorted_edits = array_sort(
        edits, lambda a, b: sign(a["start"] - b["start"]).cast("int")
    )
    return let(
        sorted_edits, lambda spans: when(size(spans) > 0, apply(spans)).otherwise(text)
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))
