"""Arithmetic on ``array<double>`` vectors.

Spark interprets lambda functions but compiles indexed arithmetic. Where the dimension is known
and modest, the expressions are therefore written out coordinate by coordinate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from clustally.functions.numbers import INFINITY, double

# Longer sums make the generated Java methods too large for the JIT compiler.
MAX_UNROLLED_DIMS = 16
INVALID_POINT_MESSAGE = (
    "points must have one length and finite coordinates; see usable_points"
)

# An array expression, or the coordinates of a constant vector.
Vector = str | Sequence[float]


def is_valid_point(point: str, dims: int | None = None) -> str:
    """Check that an array has only finite values: exactly ``dims``, or at least one if omitted."""
    size_check = f"size({point}) > 0" if dims is None else f"size({point}) = {dims:d}"
    # array_max detects NaN and +inf. array_contains detects -inf and returns null on null elements.
    finite_check = (
        f"array_max({point}) < {INFINITY} AND NOT array_contains({point}, -{INFINITY})"
    )
    return f"coalesce({size_check} AND {finite_check}, false)"


def validate_point(point: str, dims: int) -> str:
    """Return ``point`` if it is null or exactly ``dims`` finite numbers, else fail the query."""
    # x * 0 equals 0 only for finite x. This generates less code than `is_valid_point`.
    is_finite = f"{dot(point, [0.0] * dims, dims)} = 0"
    is_valid = f"{point} IS NULL OR size({point}) = {dims:d} AND {is_finite}"
    return f"IF({is_valid}, {point}, raise_error('{INVALID_POINT_MESSAGE}'))"


def dot(left: str, right: Vector, dims: int | None = None) -> str:
    """Compute the dot product of two vectors."""
    return _sum_over_dims(lambda x, y: f"{x} * {y}", left, right, dims)


def sq_norm(point: str, dims: int | None = None) -> str:
    """Compute the squared Euclidean norm of a vector."""
    if _can_unroll(dims):
        return dot(point, point, dims)
    return f"aggregate({point}, 0D, (_total, _x) -> _total + _x * _x)"


def sq_distance(left: str, right: Vector, dims: int | None = None) -> str:
    """Compute squared Euclidean distance from differences to stay accurate far from the origin."""
    return _sum_over_dims(lambda x, y: f"({x} - {y}) * ({x} - {y})", left, right, dims)


def argmin(array: str) -> str:
    """Return the 0-based index of the first minimum element, ignoring nulls."""
    return f"(int(array_position({array}, array_min({array}))) - 1)"


def set_null_at(array: str, index: str) -> str:
    """Set the element at 0-based ``index`` to null. A negative index leaves the array unchanged."""
    before = f"slice({array}, 1, {index})"
    after = f"slice({array}, {index} + 2, size({array}))"
    return f"IF({index} < 0, {array}, concat({before}, array(NULL), {after}))"


def collect_vector(dim: str, value: str) -> str:
    """Aggregate a group with one row per dimension into a vector."""
    return f"sort_array(collect_list(struct({dim} AS dim, {value} AS value))).value"


def silhouette_score(a: str, b: str) -> str:
    """Compute ``(b - a) / max(a, b)``, returning 0 if both are 0 and null if ``b`` is null."""
    return f"IF({a} = {b}, 0D, ({b} - {a}) / greatest({a}, {b}))"


def _can_unroll(dims: int | None) -> bool:
    return dims is not None and 0 < dims <= MAX_UNROLLED_DIMS


def _sum_over_dims(
    term: Callable[[str, str], str], left: str, right: Vector, dims: int | None
) -> str:
    if _can_unroll(dims):
        terms = (term(_coordinate(left, i), _coordinate(right, i)) for i in range(dims))
        return f"({' + '.join(terms)})"
    array = (
        right if isinstance(right, str) else f"array({', '.join(map(double, right))})"
    )
    terms = f"zip_with({left}, {array}, (_x, _y) -> {term('_x', '_y')})"
    return f"aggregate({terms}, 0D, (_total, _term) -> _total + _term)"


def _coordinate(vector: Vector, index: int) -> str:
    return (
        f"get({vector}, {index})" if isinstance(vector, str) else double(vector[index])
    )
