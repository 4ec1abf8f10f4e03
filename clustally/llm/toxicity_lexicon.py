"""Learn additional insult terms for the toxicity grammar from labeled documents.

A term is either a whole word or a stem ending in ``*``, which matches any word with that prefix.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, expr

from clustally.llm.arrays import distinct_pairs, slices_by_size
from clustally.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from clustally.operators.relational.grouping import summarize
from clustally.workspace import materialize

CHUNK_BYTES = 4 << 20
STEM_LENGTHS = range(4, 10)
MAX_TERM_LENGTH = 40
# Maximum number of terms considered during greedy selection.
MAX_CANDIDATES = 20_000
# Candidate thresholds: log-likelihood ratio, toxic document count and toxic fraction of uses.
MIN_EVIDENCE = 9.0
MIN_DOCUMENTS = 3
MIN_PRECISION = 0.75
# Stronger evidence (e.g. many forms of one stem) relaxes the document and precision thresholds.
STRONG_EVIDENCE = 15.0
STRONG_DOCUMENTS = 2
STRONG_PRECISION = 0.5
# Those terms must still reach this odds ratio, which matters when the toxic base rate is high.
STRONG_ODDS_RATIO = 7.0
# A document's weight is multiplied by this factor each time a selected term covers it.
UNCOVERED_WEIGHT = 0.5
# Minimum marginal gain, in weighted documents, required to select a term.
MIN_COVERAGE_GAIN = 0.75

_CLAUSE_DELIMITERS = b'.!?;\n"'
_SEPARATORS = NON_ALPHANUMERIC.replace(b"'", b"")
# ASCII replacements for typographic punctuation.
_PUNCTUATION_TO_ASCII = {"[“”„«»]": '"', "[‘’]": "'", "[¡¿…–—\u00a0]": " "}


def tokenize(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return the word and clause delimiter tokens of ``texts``, and the normalized vocabulary."""
    for pattern, replacement in _PUNCTUATION_TO_ASCII.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    tokens = split_words(texts, _SEPARATORS, _CLAUSE_DELIMITERS)
    return tokens, pc.ascii_trim(pc.utf8_lower(tokens.vocabulary), "'")


def match_terms(vocabulary: pa.Array, terms: list[str]) -> list[np.ndarray]:
    """Map each word to a term index or -1: one array for exact matches and one per stem length."""
    term_array = pa.array(terms, pa.string())
    matches = [pc.index_in(vocabulary, term_array)]
    for length in sorted({len(term) - 1 for term in terms if term.endswith("*")}):
        matches.append(
            pc.index_in(
                pc.utf8_replace_slice(vocabulary, length, 1 << 30, "*"), term_array
            )
        )
    return [match.fill_null(-1).to_numpy() for match in matches]


def learn_insults(examples: DataFrame) -> list[str]:
    """Select the terms that best predict toxicity in ``examples`` (``number, text, toxic``).

    Candidates are terms that are much more frequent in toxic documents. They are selected greedily,
    and each selection downweights the documents containing that term. This excludes rare words
    that merely co-occur with an insult, for example in many duplicates of one toxic text.
    """
    candidates = _candidate_terms(examples)
    terms = [candidate.term for candidate in candidates]

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, tokens, vocabulary in _tokenize_batches(batches):
            for matches in match_terms(vocabulary, terms):
                term_ids = matches[tokens.codes]
                term_ids, row_indices = distinct_pairs(
                    term_ids[term_ids >= 0], tokens.owners[term_ids >= 0]
                )
                yield pa.record_batch(
                    {"term": term_ids, "number": chunk["number"].take(row_indices)}
                )

    postings = examples.filter("toxic").mapInArrow(
        emit_postings, "term bigint, number bigint"
    )
    inverted_index = summarize(
        postings, "term", numbers="collect_set(number)"
    ).toArrow()
    doc_ids = inverted_index["numbers"].combine_chunks()
    _, doc_indices = np.unique(doc_ids.flatten().to_numpy(), return_inverse=True)
    posting_lists = np.split(
        doc_indices, np.cumsum(doc_ids.value_lengths().to_numpy())[:-1]
    )
    docs_by_term = {
        terms[term_id]: docs
        for term_id, docs in zip(inverted_index["term"].to_pylist(), posting_lists)
        if len(docs) >= candidates[term_id].min_documents
    }
    precision = {candidate.term: candidate.share for candidate in candidates}
    return _greedy_cover(docs_by_term, precision, np.ones(len(doc_indices)))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, pa.Array]]:
    for batch in batches:
        for rows in slices_by_size(batch["text"], CHUNK_BYTES):
            yield batch[rows], *tokenize(batch["text"][rows])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's total and toxic document frequencies per chunk."""
    for chunk, tokens, vocabulary in _tokenize_batches(batches):
        word_ids, row_indices = distinct_pairs(tokens.codes, tokens.owners)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[row_indices]
        yield pa.record_batch(
            {
                "word": vocabulary,
                "n": np.bincount(word_ids, minlength=len(vocabulary)),
                "n_toxic": np.bincount(word_ids[is_toxic], minlength=len(vocabulary)),
            }
        )


def _candidate_terms(examples: DataFrame) -> list[Row]:
    """Return each candidate ``term``, its precision (``share``) and required ``min_documents``."""
    aggregations = {"n": "sum(n)", "n_toxic": "sum(n_toxic)"}
    frequencies = examples.mapInArrow(
        _count_document_frequencies, "word string, n bigint, n_toxic bigint"
    )
    words = frequencies.filter(f"length(word) BETWEEN 2 AND {MAX_TERM_LENGTH}")
    words = materialize(summarize(words, "word", **aggregations))
    (base_rate,) = words.selectExpr("try_divide(sum(n_toxic), sum(n))").first()
    if base_rate in (None, 0, 1):
        return []

    stems = (
        f"IF(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in STEM_LENGTHS
    )
    terms = words.selectExpr("*", f"explode(array(word, {', '.join(stems)})) AS term")
    log_likelihood_ratio = f"n_toxic * ln(share / {base_rate}D) + (n - n_toxic) * ln((1 - share) / {1 - base_rate}D)"
    min_odds = STRONG_ODDS_RATIO * base_rate / (1 - base_rate)
    strong_precision = max(STRONG_PRECISION, min_odds / (1 + min_odds))
    min_documents = f"""CASE
        WHEN evidence >= {STRONG_EVIDENCE} AND share >= {strong_precision} THEN {STRONG_DOCUMENTS}
        WHEN evidence >= {MIN_EVIDENCE} AND share >= {MIN_PRECISION} THEN {MIN_DOCUMENTS}
    END"""
    candidates = (
        summarize(terms.filter("term IS NOT NULL"), "term", **aggregations)
        .withColumn("share", expr("n_toxic / (n + 1)"))
        .withColumn("evidence", expr(log_likelihood_ratio))
        .withColumn("min_documents", expr(min_documents))
        .filter(f"share >= {base_rate} AND min_documents IS NOT NULL")
        .orderBy(desc("evidence"), "term")
        .limit(MAX_CANDIDATES)
    )
    return candidates.select("term", "share", "min_documents").collect()


def _greedy_cover(
    docs_by_term: dict[str, np.ndarray],
    precision: dict[str, float],
    doc_weights: np.ndarray,
) -> list[str]:
    """Select terms by greedy weighted cover. Ties prefer whole words, then the longest stem."""
    heap = [(-math.inf, term.endswith("*"), -len(term), term) for term in docs_by_term]
    heapq.heapify(heap)
    selected = []
    while heap:
        _, *tie_breakers, term = heapq.heappop(heap)
        doc_indices = docs_by_term[term]
        # Avoid double counting documents where a selected term may match the same word.
        for other in selected:
            if _stem_matches(term, other) or _stem_matches(other, term):
                doc_indices = np.setdiff1d(
                    doc_indices, docs_by_term[other], assume_unique=True
                )
        gain = math.fsum(doc_weights[doc_indices]) * precision[term] ** 2
        entry = (-gain, *tie_breakers, term)
        if gain < MIN_COVERAGE_GAIN:
            continue
        if heap and entry > heap[0]:
            heapq.heappush(heap, entry)
        else:
            selected.append(term)
            doc_weights[doc_indices] *= UNCOVERED_WEIGHT
    return selected


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])
