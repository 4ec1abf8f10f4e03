"""Detect licenses by matching known sentences.

Each text is split into sentences, which are normalized and mapped to the ids of the license
patterns they match. The id sequence is then matched against ordered rules. All processing runs
per row in the JVM, with no shuffle.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from clustally.llm.columns import evaluate_once
from clustally.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    LEGAL_TERMS_PATTERN,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "unknown"
_PROSE = "prose"
# Don't split on a single line break, since notices are line-wrapped, or on the dot in "v. 2.0".
_SENTENCE_END = r"\.(?<!\bv\.)\s|\n[^\p{L}\n]*+\n"
_PUNCTUATION = r"(?:[^\p{L}0-9.]|(?<![0-9])\.|\.(?![0-9]))++"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category`` and the matched ``sentences`` for each row.

    ``licenses`` holds sorted names, using SPDX identifiers where the text is specific enough.
    ``category`` is the most restrictive of their categories. If no license matches, it is
    ``unknown`` when the text contains legal wording and ``none`` otherwise, including for null or
    empty text. ``sentences`` holds the sentence ids in text order.

    Duplicate rows and null ids are preserved. Texts are never truncated, and other columns are
    ignored. Empty input returns no rows.
    """
    lowercased = docs.select("doc_id", lower("text").alias("text"))
    sentences = when(_has_license_keyword(col("text")), split("text", _SENTENCE_END))
    ids = coalesce(flatten(transform(sentences, _sentence_ids)), array())
    with_sentence_ids = lowercased.select("doc_id", ids.alias("ids"))
    matched = with_sentence_ids.select(
        "doc_id",
        array_remove("ids", _PROSE).alias("sentences"),
        _matching_rules(col("ids")).alias("rules"),
    )
    most_restrictive = get(_json_literal(CATEGORIES), array_max("rules.tightness"))
    fallback_category = when(size("sentences") > 0, UNKNOWN).otherwise("none")
    return matched.select(
        "doc_id",
        sort_array(array_distinct("rules.license")).alias("licenses"),
        coalesce(most_restrictive, fallback_category).alias("category"),
        "sentences",
    )


def _has_license_keyword(text: Column) -> Column:
    return exists(
        _json_literal(LICENSE_KEYWORDS), lambda keyword: text.contains(keyword)
    )


def _sentence_ids(sentence: Column) -> Column:
    """Map a sentence to its ids, or an empty array if it has no letters (e.g. a list marker)."""
    canonical = replace(sentence, lit("licenc"), lit("licens"))
    canonical = replace(canonical, lit("©"), lit(" copyright "))
    normalized = trim(regexp_replace(canonical, _PUNCTUATION, " "))
    return (
        when(
            _has_license_keyword(sentence),
            evaluate_once(normalized, _matching_pattern_ids),
        )
        .when(sentence.rlike(r"\p{L}"), array(lit(_PROSE)))
        .otherwise(array())
    )


def _matching_pattern_ids(sentence: Column) -> Column:
    """Return the ids of the patterns found in a normalized sentence, ordered by match position."""
    names = _json_literal(list(SENTENCE_PATTERNS))
    positions = array(
        *(
            regexp_instr(sentence, lit(pattern))
            for pattern in SENTENCE_PATTERNS.values()
        )
    )
    fallback_id = when(sentence.rlike(LEGAL_TERMS_PATTERN), UNKNOWN).otherwise(_PROSE)

    def sort_ids_by_position(positions: Column) -> Column:
        starts = sort_array(array_distinct(array_remove(positions, 0)))
        ids = transform(
            starts, lambda pos: get(names, array_position(positions, pos) - 1)
        )
        return when(array_max(positions) > 0, ids).otherwise(array(fallback_id))

    return evaluate_once(positions, sort_ids_by_position)


def _matching_rules(ids: Column) -> Column:
    """Return the rules that match ``ids``. Rules apply in order and consume the ids they match."""
    rule_records = [
        {
            "license": rule.license,
            "tightness": CATEGORIES.index(rule.category),
            "pattern": _sequence_pattern(f"{PREAMBLE} {rule.sentences}"),
        }
        for rule in RULES
    ]
    rules = _json_literal(
        rule_records, "array<struct<license: string, tightness: int, pattern: string>>"
    )
    empty_rules = F.slice(rules, 1, 0)

    def apply_rule(acc: Column, rule: Column) -> Column:
        rest = regexp_replace(acc["rest"], rule["pattern"], lit(f"<{_PROSE}>"))
        updated = struct(
            rest.alias("rest"), array_append(acc["rules"], rule).alias("rules")
        )
        return when(regexp_like(acc["rest"], rule["pattern"]), updated).otherwise(acc)

    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    initial = struct(sequence.alias("rest"), empty_rules.alias("rules"))
    matched = aggregate(rules, initial, apply_rule, lambda acc: acc["rules"])
    return when(exists(ids, lambda x: x != _PROSE), matched).otherwise(empty_rules)


def _json_literal(values: list | tuple, data_type: str = "array<string>") -> Column:
    return from_json(lit(json.dumps(values)), data_type)


def _sequence_pattern(sentences: str) -> str:
    return "".join(
        f"(?:<{re.escape(name.removesuffix('?'))}>){'?' * name.endswith('?')}"
        for name in sentences.split()
    )
