"""Tests for row-level SQL expressions and NumPy helpers."""

import hashlib
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clustally.arguments import require_integers, require_positive
from clustally.functions import dates, draws, matrices, numbers, vectors
from tests.support import brute
from tests.support.tables import INF, NAN


def evaluate(spark, expression, data_type, values):
    """Evaluate a SQL expression with ``values`` as column ``x``, preserving input order."""
    df = spark.createDataFrame(enumerate(values), f"position int, x {data_type}")
    return [row[1] for row in sorted(df.selectExpr("position", expression).collect())]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    valid = {"4": 4.0, " 4.0\t": 4.0, "+4e0": 4.0, "-.5": -0.5, "4.": 4.0, "1e999": INF}
    invalid = [
        "",
        ".",
        "4.0f",
        "4d",
        "NaN",
        "Infinity",
        "0x1p2",
        "1_0",
        "٤",
        "4 4",
        "4\u0085",
    ]
    parsed = evaluate(spark, numbers.parse_decimal("x"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_accepts_only_plain_64_bit_integers(spark):
    texts = [" +007 ", str(-(2**63)), str(2**63), "1.0", "1e3", "", None]
    assert evaluate(spark, numbers.parse_integer("x"), "string", texts) == [
        7,
        -(2**63),
        *[None] * 5,
    ]


def test_double_literals_round_trip_exactly(spark):
    values = [0.1, -1e-310, 1.7976931348623157e308, 1e16, -INF]
    assert (
        list(spark.range(1).selectExpr(*map(numbers.double, values)).first()) == values
    )


def test_is_valid_point_requires_finite_values_and_matching_dimension(spark):
    invalid_points = [
        None,
        [],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
        [None, None],
    ]
    points = [[1.0, -2.0], [1.0], *invalid_points]
    valid_2d = evaluate(spark, vectors.is_valid_point("x", 2), "array<double>", points)
    valid_any_dims = evaluate(
        spark, vectors.is_valid_point("x"), "array<double>", points
    )
    assert valid_2d == [True] + [False] * 8
    assert valid_any_dims == [True] * 2 + [False] * 7


@pytest.mark.parametrize("dims", [3, None])
def test_vector_arithmetic_with_and_without_known_dimension(spark, dims):
    other = [1.0, 0.0, -2.0]
    expressions = [
        vectors.dot("x", other, dims),
        vectors.sq_norm("x", dims),
        vectors.sq_distance("x", other, dims),
    ]
    results = evaluate(
        spark,
        f"array({', '.join(expressions)})",
        "array<double>",
        [[1.0, 2.0, 3.0], None],
    )
    assert results == [[-5.0, 14.0, 29.0], [None] * 3]


def test_dates_are_utc_regardless_of_session_time_zone(spark):
    epoch_seconds = [0, 86_399, 4_102_444_799, 4_102_444_800, -1, 2**63 - 1, None]
    expected = [date(1970, 1, 1), date(1970, 1, 1), date(2099, 12, 31), *[None] * 4]
    assert evaluate(spark, dates.utc_date("x"), "bigint", epoch_seconds) == expected
    # This hour falls in a DST gap in the session time zone.
    hour = datetime(2024, 3, 10, 2)
    expression = dates.hour_start(dates.utc_timestamp("x"))
    assert evaluate(spark, expression, "bigint", [1_710_037_800]) == [hour]


def test_draws_are_uniform_and_portable_draws_match_md5(spark):
    ids = range(-1000, 1000)
    uniform = evaluate(spark, draws.uniform_draw("x", 1), "bigint", ids)
    assert np.sort(uniform) == pytest.approx(np.linspace(0, 1, len(ids)), abs=0.04)
    expected = [
        int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids
    ]
    assert evaluate(spark, draws.portable_draw("x", 7), "bigint", ids) == expected


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    dims=st.integers(1, 9),
    k=st.integers(1, 40),
    offset=st.sampled_from([0.0, 1e7, -1e12]),
    stray=st.sampled_from([0.0, 1e9]),
)
def test_nearest_centers_is_exact_with_ties_offsets_and_outliers(
    seed, dims, k, offset, stray
):
    rng = np.random.default_rng(seed)
    points, centers = (offset + rng.integers(0, 4, (n, dims)) for n in (3000, k))
    centers[-1] += stray
    for actual, expected in zip(
        matrices.nearest_centers(points, centers), brute.assign(points, centers)
    ):
        assert actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    "points", [[[1.0], None], [[1.0, 2.0, 3.0], [4.0]], [[NAN]], [[1.0, None]]]
)
def test_to_matrix_rejects_invalid_points(points):
    with pytest.raises(ValueError):
        matrices.to_matrix(pa.array(points))


def test_hash_to_uniform_depends_only_on_point_and_salt():
    grid = np.indices((60, 60), dtype=float).reshape(2, -1).T
    actual = matrices.hash_to_uniform(grid, 5)
    assert np.array_equal(actual[::-1], matrices.hash_to_uniform(grid[::-1], 5))
    assert np.sort(actual) == pytest.approx(np.linspace(0, 1, len(grid)), abs=0.04)
    assert abs(np.corrcoef(actual, matrices.hash_to_uniform(grid, 6))[0, 1]) < 0.06


@pytest.mark.parametrize("value", [0, -1, "3", None, True, NAN])
def test_validation_errors_include_argument_name(value):
    with pytest.raises(ValueError, match="top"):
        require_integers(1, top=value)
    with pytest.raises(ValueError, match="size"):
        require_positive(size=value)
