"""Read and write web pages as dictionary-compressed WARC archives.

Each archive starts with a skippable frame containing a Zstandard dictionary trained on a sample of
the records. Each record is compressed as a separate frame, so it can be read independently while
still benefiting from the markup shared across pages.

Tasks stream archives through Arrow's file systems, so a folder may be a mounted path or on HDFS, S3
or GCS. It must be accessible from all executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from clustally.arguments import require_integers
from clustally.llm.warc_records import (
    PageRef,
    dictionary_frame,
    format_record,
    parse_archive,
)
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import skew_join_stored
from clustally.sources.filesystem import FileSystem
from clustally.workspace import materialize

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 1 << 30
DICTIONARY_BYTES = 110 << 10
# Dictionary training limits: maximum number of records and payload bytes per record.
SAMPLE_RECORDS, SAMPLE_BYTES = 2000, 16 << 10
COMPRESSION_LEVEL = 3

_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_ARCHIVE_SCHEMA = pa.schema(
    {"name": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first row by id (nulls last), then URL, is written
    as a response, as are its exact duplicates. The rest become revisit records that refer to it.
    A missing URL is written as ``about:blank``. An archive rolls over after the record that brings
    it to ``archive_bytes``, so pages are never split or truncated. Other columns are ignored.

    Returns each archive's ``name``, ``n_records`` and ``n_bytes``; empty input produces none.
    Archives are committed only once all are complete, so a failed or duplicate task leaves at most
    a hidden staging file. No dictionary is used if there are too few records to train one.
    """
    require_integers(0, min_revisit_bytes=min_revisit_bytes)
    require_integers(1, archive_bytes=archive_bytes)
    fs = FileSystem(pages.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    folder = fs.make_folder(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )
    dictionary = _train_dictionary(pages, date)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_staged_archives(
            _compress_records(batches, date, dictionary),
            dictionary,
            folder,
            archive_bytes,
        )

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _commit_archives(batches, folder)

    schema = from_arrow_schema(_ARCHIVE_SCHEMA)
    staged = materialize(
        _with_originals(pages, min_revisit_bytes).mapInArrow(write, schema)
    )
    return materialize(staged.mapInArrow(commit, schema))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from all archives in ``folder``, verifying payload digests.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to`` (a revisit's
    original page id), ``payload_bytes``, ``payload_digest`` and, for responses, ``payload``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(uri)
            with fs.open_input_file(path) as archive:
                for records in batched(parse_archive(archive), _RECORDS_PER_BATCH):
                    yield pa.record_batch(
                        list(map(list, zip(*records))), schema=_RECORD_SCHEMA
                    )

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return archives.select("path").mapInArrow(parse, from_arrow_schema(_RECORD_SCHEMA))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each duplicate page's ``original``, found by shuffling digests rather than payloads."""
    # SHA-1 has known collisions, so use SHA-256 as the deduplication key.
    hashed = pages.selectExpr(
        "*", "sha2(payload, 256) AS content", "struct(page_id, url) AS page"
    )
    digest_groups = summarize(
        hashed.where(f"length(payload) >= {min_revisit_bytes}"),
        "content",
        first="min(struct(page_id IS NULL, page)).page",
        n="count(*)",
    )
    joined = skew_join_stored(
        hashed, materialize(digest_groups.where("n > 1")), ["content"], weight="n"
    )
    return joined.selectExpr(
        *pages.columns, "IF(page <=> first, NULL, first) AS original"
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    stride = max(pages.count() // SAMPLE_RECORDS, 1)
    sample = (
        pages.where(f"pmod(xxhash64(page_id, url), {stride}) = 0")
        .withColumn("payload", substring("payload", 1, SAMPLE_BYTES))
        .orderBy(xxhash64("page_id", "url"))
        .limit(SAMPLE_RECORDS)
    )
    records = [
        format_record(PageRef(*page), payload, date)
        for *page, payload in sample.collect()
    ]
    try:
        # Set the segment (k) and dmer (d) sizes explicitly to skip the slow parameter search.
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compress_records(
    batches: Iterator[pa.RecordBatch], date: str, dictionary: bytes
) -> Iterator[bytes]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_checksum=True
    )
    for batch in batches:
        for page_id, url, payload, original in zip(*batch.to_pydict().values()):
            record = format_record(
                PageRef(page_id, url), payload, date, original and PageRef(**original)
            )
            yield compressor.compress(record)


def _write_staged_archives(
    frames: Iterator[bytes], dictionary: bytes, folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for first_frame in frames:
        name, n_records = f"{uuid.uuid4().hex}{SUFFIX}", 0
        with fs.open_output_stream(
            _staging_path(path, name), None, buffer_size=1 << 20
        ) as archive:
            n_bytes = archive.write(dictionary_frame(dictionary))
            for frame in chain([first_frame], frames):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(frame)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch([[name], [n_records], [n_bytes]], schema=_ARCHIVE_SCHEMA)


def _commit_archives(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not fs.get_file_info(f"{path}/{name}").is_file:
                fs.move(_staging_path(path, name), f"{path}/{name}")
        yield batch


def _staging_path(path: str, name: str) -> str:
    return f"{path}/_{name}.draft"


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
