"""Build and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import gzip
import uuid
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Non-alphanumeric characters allowed in a URI.
URI_PUNCTUATION = "!#$%&'()*+,-./:;=?@[]_~"


def compute_digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from ``key_parts``, so that reruns produce the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode ``url`` so that it is safe to use in a header line."""
    return quote(url, safe=URI_PUNCTUATION) if url else "about:blank"


def build_http_header(payload_bytes: int) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def build_compressed_record(
    headers: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Build a gzipped record from the non-null ``headers``, adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        VERSION_LINE + header_text.encode() + BLANK_LINE + block + BLANK_LINE,
        level,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block from a decompressed stream. Raise ``ValueError`` on corruption."""
    while line := stream.readline():
        if line != VERSION_LINE:
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}."
            )
        headers = {}
        while field := stream.readline().rstrip(b"\r\n"):
            name, _, value = field.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(len(BLANK_LINE)) != BLANK_LINE
            or compute_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"The WARC record {headers['WARC-Record-ID']} is damaged.")
        yield headers, block
