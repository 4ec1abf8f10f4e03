"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from clustally.llm import (
    chat,
    decontamination,
    exact_dedup,
    jaccard,
    language,
    licenses,
    mixing,
    pii,
    toxicity,
    warc,
)
from clustally.llm.pii_spans import DETECTORS
from clustally.sources.tables import read_table
from clustally.workspace import new_scratch_path

# Hold out a quarter of the documents from training for model evaluation.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
# Weighting by the square root of token counts upweights small groups without making the mix uniform.
MIX_TARGETS = {"source": 0.5, "lang": 0.5, "topic": 0.5}
MIX_FRACTION = 0.5
MIX_SEED = 42


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and their most restrictive category."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    overlaps = decontamination.find_contaminated_spans(
        _documents(spark, data_dir), benchmark, window=10
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(spans, s -> concat_ws(':', s.start, s.end)), ',') AS removal_spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_near_duplicates(docs, shingle_words=4, threshold=0.85)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by best compression, and flag low-margin predictions."""
    train_docs = read_table(spark, data_dir, "documents").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    dictionaries = language.fit_dictionaries(train_docs)
    return language.identify_language(
        _documents(spark, data_dir), dictionaries
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "best_lang AS lang_pred",
        "score",
        "margin",
        f"lang = '{language.UNDETERMINED}' AS rejected",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the repairs needed to make its roles valid."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def pii_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that disclose it."""
    sanitized = pii.sanitize(_documents(spark, data_dir))
    pii_spans = F.filter("spans", lambda span: span["kind"] != pii.TERM)

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return sanitized.select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(pii.TERM),
        sha2(coalesce("text", lit("")), 256).alias("sanitized_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through compressed WARC files in the shared scratch directory."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    groups = exact_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return groups.withColumnRenamed("content_sha256", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fitted probability and whether it is in a balanced 50% sample."""
    docs = mixing.with_tokens_and_topic(_documents(spark, data_dir))
    return mixing.mark_mix_sample(docs, MIX_TARGETS, MIX_FRACTION, MIX_SEED).select(
        "doc_id", *MIX_TARGETS, "n_tokens", "probability", "drawn"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a clause grammar model fitted on the training labels."""
    model = toxicity_model(read_table(spark, data_dir, "documents"), data_dir)
    return toxicity.score_toxicity(
        _documents(spark, data_dir), model, threshold=0.3
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "CAST(toxic AS INT) AS predicted",
        "n_clauses",
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(f"NOT {HOLDOUT_CONDITION}"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", heavy=True)
