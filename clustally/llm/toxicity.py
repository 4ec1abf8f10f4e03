"""Score documents for toxicity with a weighted finite-state grammar of abusive clauses.

Words are mapped to classes, and the composed transducers weigh every clause that holds an insult
or a violent verb. A logistic curve turns a document's clause weights into a score. Labeled
documents, if there are any, teach the grammar more insults and adjust that curve. Scoring is one
pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, log1p, xxhash64

from clustally.arguments import require_integers
from clustally.llm import toxicity_grammar as rules
from clustally.llm.arrays import run_start_mask, slices_by_size
from clustally.llm.columns import unique_column_name
from clustally.llm.toxicity_lexicon import (
    CHUNK_BYTES,
    learn_insults,
    match_terms,
    tokenize,
)
from clustally.llm.transducers import ArcTable
from clustally.workspace import materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 30_000
# Without labels: the intercept, then the weights of the features of `_features`.
PRIOR_COEFFICIENTS = (-4.0, 1.0, 1.0, 2.5, 0.0)
# Densities are taken as if each document had this many more words, which calms short ones.
_SMOOTHING_WORDS = 50
_NEWTON_STEPS = 50

_MATCHES_SCHEMA = (
    "n_words long, n_clauses long, total double, strongest double, n_softened long"
)


@dataclass(frozen=True)
class ToxicityModel:
    """``insults`` are words, or stems that end in ``*``, beside the grammar's own."""

    insults: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn from the ``docs`` that ``labels`` (``doc_id``, ``toxic`` as 0 or 1) covers.

    At most ``max_examples`` of them are used, chosen by a hash of the id. Null ids and labels are
    left out, and an id with several labels takes the greatest. Without examples of both kinds, the
    model is the grammar as it stands.
    """
    require_integers(1, max_examples=max_examples)
    chosen = (
        labels.filter("toxic IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(chosen), "doc_id")
    examples = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = materialize(examples.withColumn("number", xxhash64("doc_id")))

    insults = tuple(learn_insults(examples))
    matched = examples.withColumn("matches", _match_clauses(col("text"), insults))
    rows = np.array(
        sorted(matched.select("toxic", *_build_features(col("matches"))).collect()),
        float,
    )
    if len(rows) == 0 or np.ptp(rows[:, 0]) == 0:
        return ToxicityModel()
    return ToxicityModel(insults, _fit_logistic_regression(rows[:, 1:], rows[:, 0]))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """For each row, ``doc_id``, a ``score`` from 0 to 1, ``toxic`` and ``n_clauses`` matched.

    The score depends on the whole text and on nothing else; a null or empty text gets that of a
    text without matches. A score equal to the ``threshold`` is toxic. Repeated rows and null ids
    come back as they are, other columns are ignored, and an empty table gives no rows.
    """
    matched = docs.select(
        "doc_id", _match_clauses(col("text"), model.insults).alias("matches")
    )
    score = _score(col("matches"), model)
    return matched.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("toxic"),
        "matches.n_clauses",
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows that :func:`score_toxicity` does not find toxic, with all their columns."""
    name = unique_column_name(docs, "matches")
    matched = docs.withColumn(name, _match_clauses(col("text"), model.insults))
    return matched.filter(_score(col(name), model) < threshold).drop(name)


def _build_features(matches: Column) -> list[Column]:
    per_hundred_words = 100 / (matches["n_words"] + _SMOOTHING_WORDS)
    return [
        lit(1.0),
        log1p(matches["strongest"]),
        log1p(matches["total"]),
        log1p(matches["total"] * per_hundred_words),
        log1p(matches["n_softened"] * per_hundred_words),
    ]


def _score(matches: Column, model: ToxicityModel) -> Column:
    logit = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _build_features(matches))
    )
    return 1 / (1 + exp(-logit))


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray
) -> tuple[float, ...]:
    """Logistic regression, with a unit normal prior around the coefficients of the bare grammar."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = np.zeros(len(prior))
    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (scores - toxic) + coefficients - prior
        curvature = (features.T * scores * (1 - scores)) @ features + np.eye(len(prior))
        step = np.linalg.solve(curvature, gradient)
        coefficients -= step / max(np.linalg.norm(step), 1)
    return tuple(coefficients.tolist())


def _match_clauses(text: Column, insults: Sequence[str]) -> Column:
    grammar = rules.build_grammar()
    terms = list(insults)
    classes = {
        word: kind for kind, words in rules.CLASS_WORDS.items() for word in words
    }

    @arrow_udf(_MATCHES_SCHEMA)
    def match_clauses(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(texts, CHUNK_BYTES)
        return pa.concat_arrays(
            [_match_batch(texts[rows], classes, terms, grammar) for rows in chunks]
        )

    # Otherwise each use of the result could get an evaluation of its own.
    return match_clauses.asNondeterministic()(text)


def _match_batch(
    texts: pa.Array, classes: dict[str, int], insults: list[str], grammar: ArcTable
) -> pa.StructArray:
    words, spellings = tokenize(texts)
    listed = pc.index_in(spellings, pa.array(classes.keys(), pa.string()))
    kinds = (
        pa.array(classes.values(), pa.int8())
        .take(listed)
        .fill_null(rules.PLAIN)
        .to_numpy()
    )
    learned = np.max(match_terms(spellings, insults), axis=0) >= 0
    learned &= np.isin(kinds, [rules.PLAIN, rules.SLIGHT])
    symbols = np.where(learned, np.int8(rules.INSULT), kinds)[words.codes]
    owners = words.owners

    # Only clauses with an insult, a slight or a violent verb can match. Each is run from a break.
    opens = run_start_mask(owners) | (symbols == rules.BREAK)
    clauses = np.cumsum(opens)
    can_match = np.zeros(len(symbols) + 1, bool)
    can_match[
        clauses[np.isin(symbols, [rules.INSULT, rules.SLIGHT, rules.VIOLENCE])]
    ] = True
    read = np.flatnonzero(can_match[clauses])
    first = np.flatnonzero(opens[read])
    written, weights = grammar.run(np.insert(symbols[read], first, rules.BREAK))

    starts = first + np.arange(len(first))
    clause_owners = owners[read[first]]
    is_match = (written == rules.ABUSE) | (written == rules.SOFTENED)
    clause_weights = np.add.reduceat(weights * is_match, starts)
    softened = np.add.reduceat(written == rules.SOFTENED, starts)

    def per_text(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(texts), values.dtype)
        combine.at(totals, clause_owners, values)
        return totals

    is_mark = (symbols == rules.BREAK) | (symbols == rules.QUOTE)
    figures = {
        "n_words": words.counts - np.bincount(owners[is_mark], minlength=len(texts)),
        "n_clauses": per_text(np.add, (clause_weights > 0).astype(np.int64)),
        "total": per_text(np.add, clause_weights),
        "strongest": per_text(np.maximum, clause_weights),
        "n_softened": per_text(np.add, softened),
    }
    return pa.record_batch(figures).to_struct_array()
