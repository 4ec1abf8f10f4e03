"""Argument validation that fails fast, before any Spark work starts."""

from __future__ import annotations

from numbers import Integral, Real


def require_integers(minimum: int, **arguments: object) -> None:
    """Raise ``ValueError`` unless every keyword argument is an integer of at least ``minimum``."""
    for name, value in arguments.items():
        if (
            isinstance(value, bool)
            or not isinstance(value, Integral)
            or value < minimum
        ):
            raise ValueError(
                f"{name} must be an integer of at least {minimum}, not {value!r}"
            )


def require_optional_integers(minimum: int, **arguments: object) -> None:
    """Like :func:`require_integers`, but allow ``None``."""
    require_integers(
        minimum, **{name: v for name, v in arguments.items() if v is not None}
    )


def require_positive(**arguments: object) -> None:
    """Raise ``ValueError`` unless every keyword argument is a positive number."""
    for name, value in arguments.items():
        if isinstance(value, bool) or not isinstance(value, Real) or not value > 0:
            raise ValueError(f"{name} must be a positive number, not {value!r}")
