"""Compression-based language identification.

Each language gets a Zstandard dictionary of raw text in that language. A text is compressed with
every dictionary and assigned the language with the smallest output, in one pass without a shuffle.
Case, digits and punctuation carry little signal, so they are stripped from dictionaries and inputs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, when

from clustally.arguments import require_integers
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.ordering import top_n_per_group
from clustally.workspace import collect_at_most, create_local_df

UNDETERMINED = "und"
DICTIONARY_CHARACTERS = 1 << 17
# The number of languages is capped because all dictionaries are broadcast.
MAX_LANGUAGES = 256
# Minimum relative gap in compressed size between the best and second-best language.
MIN_MARGIN = 0.02

# A dictionary is built from chunks of many documents, so that no single document dominates it.
_PIECE_CHARACTERS = 256
_LETTER = r"\p{L}"
_ONLY_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
# Lower compression levels miss short words; higher ones skip them as not worth matching and are slow.
_LEVEL = 6
# Log-likelihood (natural log) that a language gains for each byte saved.
_EVIDENCE_PER_BYTE = 0.7

_GUESS = "best_lang string, margin double, score double"


def fit_dictionaries(
    docs: DataFrame, characters: int = DICTIONARY_CHARACTERS
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` of ``docs`` by sampling up to ``characters`` of its ``text``.

    Rows with a null ``lang`` and texts without letters are ignored, and text chunks are
    deduplicated. Sampling is hash-based, so it does not depend on the partitioning.
    """
    require_integers(_PIECE_CHARACTERS, characters=characters)
    n_chunks = characters // _PIECE_CHARACTERS
    labeled_df = docs.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    doc_counts = collect_at_most(labeled_df.groupBy("lang").count(), MAX_LANGUAGES)
    if doc_counts is None:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    # For each language, sample two to four documents per required chunk.
    strides = [(lang, max(count // (2 * n_chunks), 1)) for lang, count in doc_counts]
    strides = create_local_df(docs.sparkSession, strides, "lang string, stride bigint")
    chunks_df = (
        labeled_df.join(broadcast(strides), "lang")
        .filter("pmod(xxhash64(doc_id, text), stride) = 0")
        .selectExpr(
            "lang",
            f"explode(regexp_extract_all(text, '(?s).{{1,{_PIECE_CHARACTERS}}}', 0)) AS piece",
        )
        .distinct()
    )
    sampled_df = top_n_per_group(
        chunks_df, "lang", ["xxhash64(piece)", "piece"], n_chunks
    )
    contents = summarize(
        sampled_df, "lang", text="array_join(sort_array(collect_list(piece)), ' ')"
    )
    contents = contents.toArrow()
    return dict(zip(contents["lang"].to_pylist(), _normalize_texts(contents["text"])))


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``best_lang``, ``margin``, ``score`` and the accepted ``lang`` per row.

    ``margin`` is the fraction by which the best compressed size is smaller than the second best,
    and ``score`` is the confidence in ``best_lang``, from 0 to 1. ``lang`` is ``und`` if the margin
    is below ``min_margin``. Ties have margin 0 and resolve to the first language by name. With only
    one language, the margin is 1.

    A text that is null or has no letters is ``und`` with score 0, as is every text if there are no
    dictionaries. Duplicate rows and null ids are preserved. Texts are compressed in full regardless
    of length, and other columns are ignored. An empty input returns no rows.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @arrow_udf(_GUESS)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for texts in batches:
            yield _predict_languages(texts, compressors)

    predictions_df = docs.select(
        "doc_id", predict.asNondeterministic()("text").alias("guess")
    )
    accepted_lang = when(col("margin") >= min_margin, col("best_lang")).otherwise(
        UNDETERMINED
    )
    return predictions_df.select("doc_id", "guess.*").withColumn("lang", accepted_lang)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(_LEVEL, dictionary, write_content_size=False)


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as lower-cased words, space-padded on both sides so even short words match."""
    for text in pc.utf8_lower(texts).cast(pa.large_binary()):
        yield b" %b " % b"  ".join(text.as_py().translate(_ONLY_LETTERS).split())


def _predict_languages(
    texts: pa.Array, compressors: dict[str, zstandard.ZstdCompressor]
) -> pa.StructArray:
    best_langs = np.full(len(texts), UNDETERMINED, object)
    margins, scores = np.zeros((2, len(texts)))
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, _LETTER)).to_numpy()
    if compressors and len(rows):
        encoders = [compressor.compress for compressor in compressors.values()]
        normalized = _normalize_texts(texts.take(rows))
        sizes = np.array(
            [[len(encode(text)) for encode in encoders] for text in normalized], float
        )
        best_size, second_size = np.sort(
            np.column_stack([sizes, np.full(len(rows), np.inf)])
        ).T[:2]
        best_langs[rows] = np.array(list(compressors), object)[sizes.argmin(axis=1)]
        margins[rows] = 1 - best_size / second_size
        scores[rows] = 1 / np.exp(
            _EVIDENCE_PER_BYTE * (best_size[:, None] - sizes)
        ).sum(axis=1)
    predictions = {
        "best_lang": pa.array(best_langs, pa.string()),
        "margin": margins,
        "score": scores,
    }
    return pa.record_batch(predictions).to_struct_array()
