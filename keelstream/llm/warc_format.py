"""Encoding and decoding of WARC 1.1 records (ISO 28500), one gzip member per record."""

import base64
import gzip
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_NOT_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]+")


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def target_uri(url: str | None) -> str:
    """Escape a URL for use in a header line. A missing URL becomes ``about:blank``."""
    return _NOT_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def http_head(payload_bytes: int) -> bytes:
    """Build the HTTP response header block for an HTML page."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode()
        + _HEADER_TERMINATOR
    )


def http_payload(block: bytes) -> bytes:
    """Return the body that follows the HTTP header block."""
    return block.partition(_HEADER_TERMINATOR)[2]


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress one record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        b"".join((header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR)),
        compression_level,
        mtime=0,
    )


def decode_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (with lowercase names) and block. Raise if the file is corrupt."""
    with gzip.GzipFile(fileobj=file, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record but found {version[:40]!r}")
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
                raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
            yield fields, block
