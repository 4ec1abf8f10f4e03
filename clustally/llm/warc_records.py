"""Serialize and parse WARC 1.1 records and Zstandard archives with an embedded dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# A skippable frame starts with a magic number and its size. This magic number marks the dictionary.
_FRAME_HEADER = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


class PageRef(NamedTuple):
    """The id and URL that identify a page in an archive."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return quote(self.url or _NO_URL, safe=string.punctuation)

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic record id, so a revisit can derive the id of its original."""
        name = f"{self.uri} {self.page_id} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class WarcRecord(NamedTuple):
    """A response or revisit record. The size and digest always describe the full payload."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as is conventional in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page: PageRef, payload: bytes, date: str, original: PageRef | None = None
) -> bytes:
    """Serialize a response record, or a revisit without the payload if ``original`` is given."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def dictionary_frame(dictionary: bytes) -> bytes:
    """Return the archive's leading skippable frame, or empty bytes if there is no dictionary."""
    content = zstandard.compress(dictionary)
    header = struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(content))
    return header + content if dictionary else b""


def parse_archive(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Yield response and revisit records from a seekable archive, raising on corrupt data."""
    dictionary = None
    magic, size = struct.unpack(
        _FRAME_HEADER, archive.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic == _DICTIONARY_MAGIC:
        content = archive.read(size)
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    else:
        archive.seek(0)

    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )
    stream = io.BufferedReader(reader)
    while version := stream.readline():
        fields = _parse_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError(
                f"record {fields.get('warc-record-id')} is cut or malformed"
            )
        if fields["warc-type"] in ("response", "revisit"):
            yield _build_record(fields, io.BytesIO(block))


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _build_record(fields: dict[str, str], block: BinaryIO) -> WarcRecord:
    block.readline()
    http_headers = _parse_fields(block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    size = _parse_optional_int(http_headers.get("content-length"))
    if fields["warc-type"] == "response":
        payload = block.read()
        size = len(payload)
        if algorithm == "sha1" and digest != payload_digest(payload):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return WarcRecord(
        _parse_optional_int(fields.get("page-id")),
        fields["warc-target-uri"],
        fields["warc-type"],
        fields["warc-record-id"],
        _parse_optional_int(fields.get("refers-to-page-id")),
        size,
        digest or None,
        payload,
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
