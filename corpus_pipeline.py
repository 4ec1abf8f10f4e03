"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Its output is written to Parquet and read back
as input to the next stage. Every stage processes texts without truncation, passes through unused
columns regardless of their names, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clustally.llm import decontamination, exact_dedup, jaccard, mixing, toxicity
from clustally.llm.queries import MIX_FRACTION, MIX_SEED, MIX_TARGETS, toxicity_model
from clustally.session import build_session
from clustally.sources.tables import read_table
from clustally.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at least 0.3 under the clause grammar fitted to their labels.

    Null and empty texts are scored as texts with no match. Duplicate rows are kept or dropped
    together.
    """
    return toxicity.drop_toxic(docs, toxicity_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest ID (nulls last).

    Null text is treated as empty. Fully identical rows are deduplicated too.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Null and
    blank texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop documents with no other content.

    Null and empty texts are left unchanged. Duplicate rows are treated identically.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.remove_contaminated_spans(
        docs, benchmark_df, length_column="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced across sources, languages and topics.

    Sets the ``n_tokens``, ``topic`` and ``probability`` columns. A null source or language forms
    its own group, and null and blank texts are never sampled. Duplicate rows are kept or dropped
    together.
    """
    return mixing.sample_mix(
        mixing.with_tokens_and_topic(docs), MIX_TARGETS, MIX_FRACTION, MIX_SEED
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Stage outputs remain in the session's shared directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument("data_dir", help="the folder of tables")
    parser.add_argument("output", help="new folder for the mixed documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
