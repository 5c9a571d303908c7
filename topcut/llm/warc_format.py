"""Serialization and parsing of WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from uuid import NAMESPACE_URL, uuid5

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
READ_BYTES = 1 << 20

HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t\r]*$")
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
LINE_END_PATTERN = re.compile(rb"\r?\n")


def make_record_id(*parts: object) -> str:
    """Build a deterministic record id from ``parts``, so ids are stable across task retries."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr(parts))}>"


def compute_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP/1.1 chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if end > len(body) or not (terminator := LINE_END_PATTERN.match(body, end)):
            break
        chunks.append(body[size_line.end() : end])
        offset = terminator.end()
    raise ValueError("broken chunked framing")


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    if not (separator := HEADER_END_PATTERN.search(block)):
        raise ValueError("HTTP headers without an end")
    body = block[separator.end() :]
    return (
        decode_chunked(body)
        if body and CHUNKED_ENCODING_PATTERN.search(block, 0, separator.start())
        else body
    )


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a single uncompressed WARC record."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * CRLF
    )


def serialize_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, with continuation records if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    yield serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(fields["WARC-Record-ID"], number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
        }
        if start + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = len(block)
        yield serialize_record(continuation, block[start : start + segment_bytes])


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate more than the file contains."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record is cut short")
    return b"".join(chunks)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (with lowercased names) and block, decompressing incrementally.

    Raises ``ValueError`` on reaching corrupt data, after yielding the preceding records.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                yield fields, _read_block(stream, int(fields.get("content-length", "")))
            elif line.strip():
                raise ValueError("no record starts where the last one ended")
    except (OSError, EOFError, zlib.error) as error:
        raise ValueError(str(error)) from error
