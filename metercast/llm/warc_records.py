"""Serialization and parsing of individual WARC 1.1 records and CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Mapping
from typing import Any, NamedTuple
from urllib.parse import quote

from metercast.llm.zip_directory import DamagedArchive

HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. For non-HTTP records, the payload is the entire block."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_header_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a WARC header or an index line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that it can be read independently."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        b"".join(
            ["\r\n".join(lines).encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]
        ),
        1,
        GZIP_FORMAT,
    )


def parse_record(content: bytes) -> Record:
    """Parse a single gzipped or uncompressed record."""
    try:
        uncompressed = (
            zlib.decompress(content, GZIP_FORMAT)
            if content.startswith(GZIP_MAGIC)
            else content
        )
    except zlib.error as error:
        raise DamagedArchive(f"The record cannot be decompressed: {error}") from error
    raw_headers, _, body = uncompressed.partition(HEADER_TERMINATOR)
    headers = _parse_headers(raw_headers)
    length = headers.get("content-length", "")
    if (
        not raw_headers.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise DamagedArchive("The range holds no whole WARC record")
    block = body[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, {}, block)
    raw_http_headers, _, payload = block.partition(HEADER_TERMINATOR)
    return Record(headers, _parse_headers(raw_http_headers), payload)


def format_index_line(uri: str, date: str, fields: Mapping[str, Any]) -> str:
    """Format a CDXJ line that sorts by SURT-style key (reversed host labels, then path), then by timestamp."""
    host, path = re.match(r"(?:\w+://)?([^/?#]*)([^#]*)", uri.lower()).groups()
    key = f"{','.join(reversed(host.split('.')))}){path or '/'}"
    return f"{key} {re.sub('[^0-9]', '', date)} {json.dumps({'url': uri, **fields})}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Return the archive filename, record offset and record length from a CDXJ line."""
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        return str(fields["filename"]), int(fields["offset"]), int(fields["length"])
    except (LookupError, TypeError, ValueError) as error:
        raise DamagedArchive(f"Unreadable index line {line[:100]!r}") from error


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}
