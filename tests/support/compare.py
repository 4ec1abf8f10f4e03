"""Order-insensitive comparison of rows, with a tolerance for floating-point values."""

import math
from itertools import zip_longest


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert the rows match in any order, counting duplicates. A row can be any sequence."""
    for actual_row, expected_row in zip_longest(
        _sort_rows(actual), _sort_rows(expected)
    ):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def _sort_rows(rows):
    def sort_key(row):
        exact_key = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_key, [_rounded_sort_key(value) for value in row]

    return sorted(map(list, rows), key=sort_key)


def _rounded_sort_key(value):
    if isinstance(value, list):
        return repr([_rounded_sort_key(item) for item in value])
    return repr(round(value, 6) + 0.0) if isinstance(value, float) else ""


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10)
    return type(actual) is type(expected) and actual == expected
