"""Information-theoretic PII redaction using only built-in functions.

Masking an address is not enough if a term that always co-occurs with it, such as a surname, allows
re-identification elsewhere. The protected entities are the values found by the detectors. With p as
the fraction of documents in the corpus, an entity c has information content IC(c) = -log p(c), of
which a term t discloses PMI(c, t) = log(p(c, t) / (p(c) p(t))). The ratio PMI / IC is the term's
disclosure, which is 1 if the term alone identifies the entity. This follows Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization" (2016).

A term and an entity co-occur if they are at most ``reach`` bytes apart, so the number of pairs is
linear rather than quadratic in the number of mentions. All counts cover the full corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    format_string,
    inline,
    lit,
    lower,
    map_contains_key,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from clustally.arguments import require_integers, require_positive
from clustally.llm.columns import evaluate_once
from clustally.llm.pii_spans import (
    DETECTORS,
    Detector,
    detect_spans,
    detect_all_spans,
    empty_spans,
    replace_spans,
)
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import (
    materialize_for_join,
    skew_join,
    skew_join_stored,
)
from clustally.workspace import materialize

TERM = "term"
REMOVED = "[REMOVED]"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_TERM_CHARACTERS}]++"
# Skip truncated terms by requiring a character on each side that isn't a partial UTF-8 sequence.
_COMPLETE_TERM_PATTERN = (
    rf"(?<=[^{_TERM_CHARACTERS}\uFFFD]){_TERM_PATTERN}(?=[^\uFFFD])"
)


def first_letters(term: Column) -> Column:
    """Return the first three characters followed by an asterisk (the default generalization)."""
    return concat(substring(term, 1, 3), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which entities to protect and how much disclosure to allow.

    A term with a disclosure of at least ``max_disclosure`` is replaced by ``generalize(term)``, or
    removed if the generalization is null or also reaches the threshold. A term-entity pair must
    appear in at least ``min_contexts`` distinct contexts, which filters out chance co-occurrences
    and duplicate texts.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    min_contexts: int = 2
    reach: int = 100
    generalize: Callable[[Column], Column] = first_letters

    def __post_init__(self) -> None:
        require_positive(max_disclosure=self.max_disclosure)
        require_integers(1, min_contexts=self.min_contexts, reach=self.reach)


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``doc_id``, the redacted ``text`` and the replaced ``spans`` for each row.

    A span has ``kind``, ``start`` and ``end`` (code point offsets in the input, end exclusive).
    Spans are sorted by start, then by detector order. Detected PII is replaced with a placeholder
    such as ``[EMAIL]``. Sensitive terms outside those spans are redacted in every document and have
    the kind ``term``.

    Null text stays null and has no spans. Each row counts as a document, and duplicate rows and
    null ids are preserved. Texts are never truncated, and other columns are ignored. Empty input
    returns no rows.
    """
    docs = docs.select("doc_id", "text")
    keyed_docs = docs.withColumn("row_hash", xxhash64("doc_id", "text"))
    pii_spans = detect_all_spans(col("text"), policy.detectors)
    replacements = _replacements_by_row(
        keyed_docs, _find_sensitive_terms(docs, pii_spans, policy)
    )
    annotated = keyed_docs.join(replacements, "row_hash", "left").withColumn(
        "detected", pii_spans
    )

    def is_sensitive(word: Column) -> Column:
        return map_contains_key("replacements", lower(word))

    def is_uncovered(span: Column) -> Column:
        start, end = span["start"], span["end"]
        return forall(
            "detected", lambda other: (start < other["start"]) | (other["end"] < end)
        )

    def get_replacement(span: Column) -> Column:
        term_mask = when(
            span["kind"] == TERM, col("replacements")[lower(span["value"])]
        )
        return term_mask.otherwise(format_string("[%s]", upper(span["kind"])))

    term_spans = detect_spans(
        col("text"), Detector(TERM, _TERM_PATTERN, is_sensitive), len(policy.detectors)
    )
    term_spans = when(col("replacements").isNull(), empty_spans()).otherwise(
        F.filter(term_spans, is_uncovered)
    )
    return annotated.withColumn(
        "spans", sort_array(concat("detected", term_spans))
    ).select(
        "doc_id",
        replace_spans(col("text").cast("binary"), col("spans"), get_replacement).alias(
            "text"
        ),
        expr("transform(spans, s -> struct(s.kind, s.start, s.end))").alias("spans"),
    )


def find_sensitive_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each sensitive ``term``, lowercased, with its ``disclosure`` and ``replacement``.

    ``n_docs`` is the term's document frequency. An entity present in every document has zero
    information content, so no term can disclose it.
    """
    return _find_sensitive_terms(
        docs, detect_all_spans(col("text"), policy.detectors), policy
    )


def _find_sensitive_terms(
    docs: DataFrame, pii_spans: Column, policy: RedactionPolicy
) -> DataFrame:
    n_rows = docs.count()
    mentions = materialize(_entity_mentions(docs, pii_spans, policy.reach))
    entity_counts = summarize(mentions, "entity", n_entity="count(DISTINCT row)")

    # Generalizations are scored like terms; `is_general` distinguishes the two forms.
    context_terms = mentions.select(
        "row", "entity", "context", explode("terms").alias("term")
    )
    pairs = summarize(
        _term_forms(context_terms, policy),
        "entity",
        "is_general",
        "form",
        n_both="count(DISTINCT row)",
        n_contexts="count(DISTINCT context)",
    ).filter(f"n_contexts >= {policy.min_contexts}")
    pairs = materialize(skew_join(pairs, entity_counts, ["entity"], weight="n_entity"))

    vocabulary = materialize(summarize(_explode_terms(docs), "term", n_docs="count(*)"))
    # A generalization's most frequent term gives a conservative lower bound on its document count.
    frequencies = summarize(
        _term_forms(vocabulary, policy), "is_general", "form", n_form="max(n_docs)"
    )
    p_entity_given_form = "least(n_both / n_form, 1)"
    risks = summarize(
        skew_join(pairs, frequencies, ["is_general", "form"]).filter(
            "n_form IS NOT NULL"
        ),
        "is_general",
        "form",
        disclosure=f"max(1 + try_divide(ln({p_entity_given_form}), ln({n_rows} / n_entity)))",
    )
    risks = materialize(risks.filter(col("disclosure") >= policy.max_disclosure))

    sensitive_terms = risks.filter("NOT is_general").selectExpr(
        "form AS term", "disclosure"
    )
    generalization = coalesce(policy.generalize(col("term")), lit(REMOVED))
    unsafe_forms = risks.filter("is_general").selectExpr(
        "form AS general", "true AS is_unsafe"
    )
    return (
        vocabulary.join(materialize_for_join(sensitive_terms), "term")
        .withColumn("general", generalization)
        .join(materialize_for_join(unsafe_forms), "general", "left")
        .selectExpr(
            "term",
            "n_docs",
            "disclosure",
            f"IF(is_unsafe, '{REMOVED}', general) AS replacement",
        )
    )


def _extract_terms(text: Column, pattern: str = _TERM_PATTERN) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(pattern), 0))


def _explode_terms(docs: DataFrame) -> DataFrame:
    return docs.withColumn("term", explode(_extract_terms(col("text")))).drop("text")


def _term_forms(terms: DataFrame, policy: RedactionPolicy) -> DataFrame:
    exploded = posexplode(array("term", policy.generalize(col("term"))))
    forms = terms.select("*", exploded.alias("is_general", "form")).filter(
        "form IS NOT NULL"
    )
    return forms.withColumn("is_general", col("is_general").cast("boolean"))


def _entity_mentions(docs: DataFrame, pii_spans: Column, reach: int) -> DataFrame:
    """Return each ``entity`` mention with its ``row`` id, context ``terms`` and their hash."""

    def build_mention(padded: Column, span: Column) -> Column:
        before = substring(padded, span["byte"] + 1, reach)
        after = substring(
            padded, span["byte"] + octet_length(span["value"]) + reach + 1, reach
        )
        context = concat(before, lit(b" "), after).cast("string")
        entity = xxhash64(span["kind"], lower(span["value"]))
        return struct(
            entity.alias("entity"),
            _extract_terms(context, _COMPLETE_TERM_PATTERN).alias("terms"),
        )

    padding = lit(b" " * reach)
    mentions = evaluate_once(
        concat(padding, col("text").cast("binary"), padding),
        lambda padded: transform(pii_spans, lambda span: build_mention(padded, span)),
    )
    with_row_ids = docs.select(monotonically_increasing_id().alias("row"), "text")
    return with_row_ids.select("row", inline(mentions)).withColumn(
        "context", xxhash64("terms")
    )


def _replacements_by_row(
    keyed_docs: DataFrame, sensitive_terms: DataFrame
) -> DataFrame:
    """Build a ``replacements`` map for each ``row_hash`` whose text contains sensitive terms."""
    sensitive_terms = materialize(
        sensitive_terms.select("term", "n_docs", "replacement")
    )
    doc_terms = _explode_terms(keyed_docs.select("row_hash", "text"))
    matches = skew_join_stored(doc_terms, sensitive_terms, ["term"], "n_docs").filter(
        "replacement IS NOT NULL"
    )
    map_expr = "map_from_entries(collect_set(struct(term, replacement)))"
    return materialize_for_join(summarize(matches, "row_hash", replacements=map_expr))
