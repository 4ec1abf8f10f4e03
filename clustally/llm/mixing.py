"""Sample a corpus to target token proportions using iterative proportional fitting (raking).

Token counts are aggregated by cell: one combination of source, language, topic or any other
dimension being balanced. Each cell's sampling rate is rescaled, one dimension at a time, until the
expected sample matches the target proportions in every dimension. Documents are then sampled at
their cell's rate. Iteration runs only on the cell table, and only built-in functions are used.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from clustally.arguments import require_integers, require_positive
from clustally.functions.draws import uniform_draw
from clustally.functions.names import quote_columns
from clustally.llm.columns import unique_column_name
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import (
    materialize_for_join,
    skew_join,
    skew_join_stored,
)
from clustally.workspace import materialize

# Weights by value, or an exponent on token counts: 1 preserves proportions, 0 makes them uniform.
Target = Mapping[object, float] | float

TOLERANCE = 1e-4
MAX_SWEEPS = 100
# Up to this many cells are fitted in a single task, which avoids shuffles.
MAX_TASK_CELLS = 1_000_000
_SWEEPS_PER_CHECK = 5
_EXPECTED_TOKENS = "sum(n_tokens * least(rate, 1D))"


def with_tokens_and_topic(
    docs: DataFrame, n_topics: int = 8, keyword_bytes: int = 8
) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns to a corpus that lacks them.

    Tokens are whitespace-delimited words. The topic is the bucketed MinHash of the words of at
    least ``keyword_bytes`` bytes, so texts with more vocabulary overlap are more likely to share a
    topic. A text with no such word gets topic 0, and a null text has no tokens.
    """
    require_integers(1, n_topics=n_topics, keyword_bytes=keyword_bytes)
    words_col = unique_column_name(docs, "words")
    hashes = transform(
        words_col,
        lambda word: when(octet_length(word) >= keyword_bytes, xxhash64(word)),
    )
    min_hash = coalesce(array_min(hashes), lit(0))
    return (
        docs.withColumn(
            words_col, expr(r"regexp_extract_all(coalesce(text, ''), '\\S+', 0)")
        )
        .withColumn("n_tokens", size(words_col).cast("bigint"))
        .withColumn("topic", pmod(min_hash, n_topics).cast("int"))
        .drop(words_col)
    )


def fit_sampling_probabilities(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return ``n_tokens`` and the fitted ``probability`` for each ``cell`` that has tokens.

    ``targets`` maps columns of ``docs`` to a :data:`Target`, and ``cell`` is a struct of these
    columns. The token budget is ``fraction`` of the total ``n_tokens``. Null is treated as a regular
    value. Weights need not sum to 1. Values without a weight are excluded from the sample, and the
    weights of values missing from the corpus are redistributed to the others.

    Probabilities are capped at 1. If the cap or conflicting targets keep the error above
    ``tolerance`` (a fraction of the budget), iteration stops once it no longer improves, and a
    warning reports the remaining error.
    """
    require_positive(fraction=fraction, tolerance=tolerance)
    require_integers(1, max_sweeps=max_sweeps, n_targets=len(targets))
    cells = materialize(
        docs.groupBy(struct(*quote_columns(targets)).alias("cell"))
        .agg(expr("sum(greatest(n_tokens, 0))").alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    n_cells, total_tokens = cells.selectExpr("count(*)", "sum(n_tokens)").first()
    if n_cells == 0:
        return cells.withColumn("probability", lit(0.0))

    budget = fraction * total_tokens
    dimensions = range(len(targets))
    keys = [
        xxhash64(col("cell")[column]).alias(f"key_{d}")
        for d, column in enumerate(targets)
    ]
    state = cells.select("*", *keys, lit(float(fraction)).alias("rate"))
    for d, (column, target) in enumerate(targets.items()):
        token_targets = _token_targets(cells, column, target, budget).toDF(
            f"key_{d}", f"goal_{d}"
        )
        state = skew_join_stored(state, materialize(token_targets), [f"key_{d}"])

    with_margin = _margin_by_window if n_cells <= MAX_TASK_CELLS else _margin_by_join
    error = math.inf
    for sweep in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        state = state.repartition(math.ceil(n_cells / MAX_TASK_CELLS)).withColumn(
            "gap", lit(0.0)
        )
        for _, d in product(
            range(min(_SWEEPS_PER_CHECK, max_sweeps - sweep)), dimensions
        ):
            scaled_rate = expr(f"rate * coalesce(try_divide(goal_{d}, margin), 0)")
            state = (
                with_margin(state, f"key_{d}")
                .withColumn("rate", scaled_rate)
                .drop("margin")
            )
        for d in dimensions:
            max_error = expr(f"greatest(gap, abs(margin - goal_{d}))")
            state = (
                with_margin(state, f"key_{d}")
                .withColumn("gap", max_error)
                .drop("margin")
            )
        state = materialize(state)
        prev_error, (error,) = error, state.agg(F.max("gap") / budget).first()
        if error <= tolerance or abs(prev_error - error) <= tolerance / 10:
            break
    if error > tolerance:
        warnings.warn(f"a target is missed by {error:.2%} of the sample", stacklevel=2)
    return state.selectExpr("cell", "n_tokens", "least(rate, 1D) AS probability")


def mark_mix_sample(
    docs: DataFrame, targets: Mapping[str, Target], fraction: float, seed: int = 0
) -> DataFrame:
    """Add ``probability`` from :func:`fit_sampling_probabilities` and a ``drawn`` sample flag.

    Sampling uses a hash of the seed, ``doc_id`` and ``text``, so it is deterministic across
    partitionings and task retries, and duplicate rows are sampled together. Rows with null or
    non-positive ``n_tokens`` have probability 0. Existing ``probability`` and ``drawn`` columns are
    overwritten, and all others are preserved. Empty input returns no rows.
    """
    return _with_probability(docs, targets, fraction).withColumn(
        "drawn", _is_sampled(seed)
    )


def sample_mix(
    docs: DataFrame, targets: Mapping[str, Target], fraction: float, seed: int = 0
) -> DataFrame:
    """Return the rows selected by :func:`mark_mix_sample`, each with its ``probability``."""
    return _with_probability(docs, targets, fraction).filter(_is_sampled(seed))


def _is_sampled(seed: int) -> Column:
    return expr(f"{uniform_draw('doc_id, text', seed)} < probability")


def _with_probability(
    docs: DataFrame, targets: Mapping[str, Target], fraction: float
) -> DataFrame:
    fitted_col = unique_column_name(docs, "raked")
    cells = materialize_for_join(
        fit_sampling_probabilities(docs, targets, fraction).select(
            struct("*").alias(fitted_col)
        )
    )
    join_conditions = (
        col(quoted_column).eqNullSafe(col(fitted_col)["cell"][column])
        for column, quoted_column in zip(targets, quote_columns(targets))
    )
    probability = when(col("n_tokens") > 0, col(fitted_col)["probability"]).otherwise(
        0.0
    )
    joined = docs.join(cells, reduce(and_, join_conditions), "left")
    return joined.withColumn("probability", probability).drop(fitted_col)


def _margin_by_window(cells: DataFrame, key: str) -> DataFrame:
    """Add ``margin``, the expected token count summed over all cells with the same ``key``."""
    return cells.withColumn(
        "margin", expr(f"{_EXPECTED_TOKENS} OVER (PARTITION BY {key})")
    )


def _margin_by_join(cells: DataFrame, key: str) -> DataFrame:
    """Add ``margin`` using a skew join, so the cells of a key need not share a partition."""
    cells = materialize(cells)
    margins = summarize(cells, key, margin=_EXPECTED_TOKENS, n_cells="count(*)")
    return skew_join(cells, margins, [key], weight="n_cells").drop("n_cells")


def _token_targets(
    cells: DataFrame, column: str, target: Target, budget: float
) -> DataFrame:
    """Return the hash and target token count for each value of ``column``."""
    if isinstance(target, Mapping):
        if not all(0 <= weight < math.inf for weight in target.values()):
            raise ValueError(f"the weights of {column} must be finite and not negative")
        weight_cases = (
            when(col("value").eqNullSafe(v), float(w)) for v, w in target.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = F.pow("n_tokens", float(target))
    margins = cells.groupBy(col("cell")[column].alias("value"))
    margins = margins.agg(F.sum("n_tokens").alias("n_tokens"))
    (total_weight,) = margins.agg(F.sum(weight)).first()
    tokens_per_weight = budget / total_weight if total_weight else 0.0
    return margins.select(xxhash64("value"), weight * tokens_per_weight)
