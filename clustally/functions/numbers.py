"""Strict numeric parsing, finiteness checks and rounding."""

from __future__ import annotations

import math

# Spark casts also accept "4.0f", "0x1p2" and "NaN". Restricting input to these characters limits
# them to plain numbers with an optional sign, exponent and surrounding ASCII whitespace.
DECIMAL_CHARACTERS = r"0-9.eE+\-\t-\r "
INTEGER_CHARACTERS = r"0-9+\-\t-\r "

INFINITY = "double('inf')"

# Scores are compared at this precision, so that floating-point noise cannot break a tie.
SCORE_DECIMALS = 9


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def is_finite(number: str) -> str:
    """Check that ``number`` is finite. NaN also fails because Spark orders it above infinity."""
    return f"abs({number}) < {INFINITY}"


def rounded_score(number: str) -> str:
    """Round ``number`` to the score comparison precision, rounding half away from zero."""
    return f"round({number}, {SCORE_DECIMALS})"


def contains_only(text: str, char_class: str) -> str:
    """Check that ``text`` contains only characters from the given regex character class."""
    return rf"{text} RLIKE r'^[{char_class}]*+\z'"


def parse_decimal(text: str) -> str:
    """Parse ``text`` as a double, returning infinity on overflow and null if it is invalid."""
    return f"IF({contains_only(text, DECIMAL_CHARACTERS)}, try_cast({text} AS DOUBLE), NULL)"


def parse_integer(text: str) -> str:
    """Parse ``text`` as a 64-bit integer, returning null if it is invalid."""
    return f"IF({contains_only(text, INTEGER_CHARACTERS)}, try_cast({text} AS BIGINT), NULL)"


def exact_mean(number: str) -> str:
    """Aggregate with ``avg``, avoiding its rounding error when all values are equal."""
    return f"IF(min({number}) = max({number}), min({number}), avg({number}))"


def exact_variance(number: str) -> str:
    """Aggregate with ``var_pop``, returning exactly 0 when all values are equal.

    ``var_pop`` is numerically stable for values far from zero.
    """
    return f"IF(min({number}) = max({number}), 0D, var_pop({number}))"
