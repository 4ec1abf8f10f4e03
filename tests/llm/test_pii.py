"""Tests for PII redaction against reference regular expressions. All PII is synthetic."""

import hashlib
import math
import random
import re

from pyspark.sql.functions import col, when
from pytest import approx

from clustally.llm import queries
from clustally.llm.pii import RedactionPolicy, find_sensitive_terms, sanitize
from clustally.llm.pii_spans import DETECTORS, Detector, detect_all_spans
from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tests.support.compare import assert_same_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BACKGROUND_TEXTS = [
    f"please write to the office or call {prose(i, 8, 20)}" for i in range(60)
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detected(docs_df):
    rows = docs_df.select(detect_all_spans(col("text"), DETECTORS)).collect()
    return [[(span.kind, span.start, span.end) for span in spans] for (spans,) in rows]


def test_query_reports_all_detected_spans_without_python_udfs(sample, capsys):
    texts = dict(sample.sql("SELECT doc_id, text FROM documents"))
    result_df = queries.pii_redaction(sample.spark, sample.folder)
    for row in result_df.collect():
        spans = plain_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert re.findall(r"\b(?!term)[a-z]+:\d+:\d+", row.spans) == serialized_spans
    assert not texts
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_detectors_match_reference_patterns_on_fuzzed_text(documents):
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        "_",
        ".",
        "-",
        " ",
        "+",
        "+1 (",
        ")",
        "1",
        "25",
        "256",
    ]
    fragments += [
        "0.0.",
        "10.0.0.007",
        "4111 1111-1111 1111",
        "000000",
        "é",
        "𝒳",
        "\n",
        "٣",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    expected = list(map(plain_spans, texts))
    assert detected(documents(texts)) == expected
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)


def test_long_repetitive_input_does_not_hang_or_overflow(documents):
    prefixes = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 200_000,
        "+1" + " " * 200_000,
        "b." * 200_000,
    ]
    spans = detected(documents([f"{prefix}, me@example.com" for prefix in prefixes]))
    assert spans == [
        [("email", len(prefix) + 2, len(prefix) + 16)] for prefix in prefixes
    ]


def test_redacts_every_email_in_long_list(documents):
    text = " ".join(f"é{i} member{i}@example.com" for i in range(5000))
    (row,) = sanitize(documents([text])).collect()
    assert row.text == " ".join(f"é{i} [EMAIL]" for i in range(5000))


def test_redacts_identifying_terms_across_documents(documents, either_join):
    texts = [
        "Zé Quillfeather: write to quillfeather@example.com",
        "call Quillfeather or Offenbrink at QUILLFEATHER@example.com",
        "quillfeather@example.com is the office of Quillfeather, Offenbrink",
        "𝒳 please call QUILLFEATHER",
        "+1 10.20.30.40 55 is the office",
    ]
    rows = sanitize(documents(texts + BACKGROUND_TEXTS)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "Zé [REMOVED]: write to [EMAIL]",
        "call [REMOVED] or off* at [EMAIL]",
        "[EMAIL] is the office of [REMOVED], off*",
        "𝒳 please call [REMOVED]",
        "[PHONE] is the office",
        *BACKGROUND_TEXTS,
    ]
    assert rows[0].spans == [("term", 3, 15), ("email", 26, 50)]
    assert rows[3].spans == [("term", 14, 26)]
    assert rows[4].spans == [("phone", 0, 17), ("ip", 3, 14)]


def test_disclosure_equals_pmi_divided_by_information_content(documents):
    texts = [
        "gloomitis needs zorbamol",
        "zorbamol eases Gloomitis",
        "zorbamol is sold out",
    ]
    texts += [f"distant {' ' * 100}gloomitis {word}" for word in ("please", "office")]
    texts += ["copied note on sniffles"] * 5 + BACKGROUND_TEXTS
    policy = RedactionPolicy(
        [Detector("illness", "(?i)gloomitis|sniffles")],
        max_disclosure=0.8,
        generalize=lambda term: when(term.isin("zorbamol", "office"), "thing"),
    )
    n_docs = len(texts)
    disclosure = math.log((2 / n_docs) / (4 / n_docs * 3 / n_docs)) / -math.log(
        4 / n_docs
    )
    sensitive_terms = find_sensitive_terms(documents(texts), policy).collect()
    assert sensitive_terms == [("zorbamol", 3, approx(disclosure), "thing")]


def test_handles_edge_case_documents_and_empty_input(odd_documents, documents):
    expected = [(doc_id, text, []) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_same_rows(sanitize(odd_documents).collect(), expected)
    assert sanitize(documents([])).collect() == []


def test_entity_in_every_document_has_no_sensitive_terms(documents):
    docs_df = documents(["ask Quill at q@example.com", "Quill has q@example.com"])
    assert find_sensitive_terms(docs_df).collect() == []
