"""Topic clustering using k-means with cosine distance on TF-IDF document vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from clustally.arguments import require_integers
from clustally.functions.text import split_words
from clustally.workspace import cached, materialize

# Training has converged once no centroid moves by more than this cosine distance.
TOLERANCE = 1e-3
MIN_PARTITIONS, DOCS_PER_PARTITION = 8, 100_000


def cluster_documents(
    docs: DataFrame, k: int, seed: int, max_iter: int = 20, n_features: int = 1 << 13
) -> DataFrame:
    """Return ``doc_id, n_words, topic_id`` per document; the topic is null if it has no words.

    All non-empty words are hashed into ``n_features`` sparse dimensions, so the model's size does
    not depend on the vocabulary and words are never shuffled. Words with colliding hashes share a
    weight, so increase ``n_features`` to distinguish rare words in a large vocabulary.
    """
    require_integers(2, k=k, n_features=n_features)
    require_integers(0, seed=seed, max_iter=max_iter)
    has_words = "coalesce(trim(text) != '', false)"
    tokenized = docs.filter(has_words).selectExpr(
        "doc_id", f"{split_words('text', drop_empty=True)} AS words"
    )
    empty_docs = docs.filter(f"NOT {has_words}").selectExpr(
        "doc_id", "0L AS n_words", "CAST(NULL AS INT) AS topic_id"
    )
    hashing_tf = HashingTF(numFeatures=n_features, inputCol="words", outputCol="counts")
    term_freqs = hashing_tf.transform(tokenized)
    n_docs = tokenized.count()
    if n_docs == 0:
        return empty_docs

    # MLlib samples initial centroids per partition, so partitioning and row order must depend
    # only on the data for results to be reproducible.
    n_partitions = max(MIN_PARTITIONS, math.ceil(n_docs / DOCS_PER_PARTITION))
    partitioned = term_freqs.repartition(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    with cached(materialize(partitioned.select("counts"))) as training:
        idf = _fit_idf_weights(training)
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=TOLERANCE, distanceMeasure="cosine"
        ).fit(idf.transform(training))
    topics = model.transform(idf.transform(term_freqs)).selectExpr(
        "doc_id", "CAST(size(words) AS BIGINT) AS n_words", "prediction AS topic_id"
    )
    return topics.unionByName(empty_docs)


def _fit_idf_weights(training: DataFrame) -> ElementwiseProduct:
    """Fit IDF weights ``ln((N + 1) / D)``, for N documents and document frequency D.

    MLlib's IDF is not used because it can be 0, and cosine distance is undefined for zero vectors.
    """
    metrics = Summarizer.metrics("count", "numNonZeros").summary(training["counts"])
    n_docs, doc_freqs = training.select(metrics).first()[0]
    weights = np.log((n_docs + 1) / np.maximum(doc_freqs.toArray(), 1))
    return ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="features"
    )
