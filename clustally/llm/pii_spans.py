"""Regex-based PII detectors and column expressions for text spans.

A span is a struct of ``start`` and ``end`` code point offsets (end exclusive), ``kind`` and
``value``. Spans sort by start, then by ``precedence``. Each also stores its starting ``byte``
offset, since slicing a long text by byte is much cheaper than by code point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    exists,
    forall,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from clustally.llm.columns import exclusive_scan, evaluate_once

SPANS_TYPE = "array<struct<start int, precedence int, end int, byte int, kind string, value string>>"


def _always_valid(_: Column) -> Column:
    return lit(True)


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost, non-overlapping matches of a Java ``pattern`` that pass ``is_valid``.

    Every match must contain the substring ``hint``, so texts without it can be skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = _always_valid
    hint: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    reversed_digits = split(reverse(_extract_digits(value)), "")
    addends = transform(
        reversed_digits,
        lambda digit, index: when(index % 2 == 0, digit)
        .otherwise(translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    checksum = aggregate(addends, lit(0), lambda acc, addend: acc + addend)
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers don't affect what matches. They prevent quadratic
# runtime and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, hint="+"),
)


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def detect_all_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all ``detectors``, sorted by start and then by detector order."""
    span_arrays = (
        detect_spans(text, detector, precedence)
        for precedence, detector in enumerate(detectors)
    )
    return sort_array(concat(empty_spans(), *span_arrays))


def detect_spans(text: Column, detector: Detector, precedence: int) -> Column:
    """Return one detector's spans, with offsets from prefix sums of the match and gap lengths."""
    pattern = lit(detector.pattern)
    is_valid = detector.is_valid
    matches = regexp_extract_all(text, pattern, 0)
    segments = zip_with(
        split(text, pattern),
        matches,
        lambda gap, value: struct(gap.alias("gap"), value.alias("value")),
    )

    def build_valid_spans(segments: Column) -> Column:
        spans = zip_with(segments, _cumulative_offsets(segments), build_span)
        return F.filter(
            spans, lambda span: span["value"].isNotNull() & is_valid(span["value"])
        )

    def build_span(segment: Column, offsets: Column) -> Column:
        gap, value = segment["gap"], segment["value"]
        start = offsets[0] + length(gap)
        fields = {
            "start": start,
            "precedence": lit(precedence),
            "end": start + length(value),
            "byte": offsets[1] + octet_length(gap),
            "kind": lit(detector.kind),
            "value": value,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    has_match = text.contains(detector.hint) & exists(matches, is_valid)
    return when(has_match, evaluate_once(segments, build_valid_spans)).otherwise(
        empty_spans()
    )


def replace_spans(
    content: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted ``spans`` in UTF-8 ``content`` and return the result as a string.

    Overlapping spans are merged and use the first span's replacement.
    """
    return evaluate_once(
        content, lambda content: _apply_replacements(content, spans, replacement)
    )


def _apply_replacements(
    content: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    def slice_text(start_byte: Column, end_byte: Column) -> Column:
        return substring(content, start_byte + 1, end_byte - start_byte).cast("string")

    def build_segment(span: Column, prev_end: Column) -> Column:
        text = concat(slice_text(prev_end, span["byte"]), replacement(span))
        return when(span["byte"] >= prev_end, text)

    ends = transform(spans, lambda span: span["byte"] + octet_length(span["value"]))
    segments = zip_with(
        spans, exclusive_scan(ends, lambda a, b: greatest(a, b)), build_segment
    )
    suffix = slice_text(coalesce(array_max(ends), lit(0)), octet_length(content))
    return concat(array_join(segments, ""), suffix)


def _cumulative_offsets(segments: Column) -> Column:
    """Return each segment's start offset in code points and in bytes."""

    def get_lengths(length_fn: Callable[[Column], Column]) -> Column:
        return transform(
            segments, lambda s: length_fn(concat_ws("", s["gap"], s["value"]))
        )

    length_arrays = array(get_lengths(length), get_lengths(octet_length))
    sums = transform(
        length_arrays, lambda lengths: exclusive_scan(lengths, lambda a, b: a + b)
    )
    return evaluate_once(
        sums, lambda sums: zip_with(sums[0], sums[1], lambda a, b: array(a, b))
    )
