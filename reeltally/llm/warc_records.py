"""Encode and decode WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# The standard profile URI for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Extension fields that link records to their source rows.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
# Servers may end HTTP header lines with a bare line feed.
_HTTP_HEADER_PATTERN = re.compile(rb".*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_SHA1_DIGEST_PATTERN = re.compile("sha1:[A-Z2-7]{32}")
# Scan limits: compressed bytes read per chunk, and bytes buffered per record to parse its header.
_CHUNK_BYTES = 2**14
_MAX_HEADER_BYTES = 2**20


class Capture(NamedTuple):
    """The page captured by a record. The URI must not contain whitespace."""

    page_id: int | None
    uri: str


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and the payload stored in the record."""

    fields: dict[str, str]
    payload: bytes


def compute_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Encode a response record, or a revisit with only the HTTP header if ``original`` is given."""
    digest = compute_digest(payload)

    def make_record_id(page):
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page.uri} {page.page_id} {date} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original.page_id,
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialise_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _serialise_header("WARC/1.1", fields) + block + _BLANK_LINE, 4, mtime=0
    )


def decode(member: bytes) -> Record:
    """Parse a record, validating its length and its Base32 SHA-1 digest if it has one.

    The payload is the raw body for an HTTP message, and the whole content block otherwise.
    """
    record = gzip.decompress(member)
    fields, block_start = _parse_header(record, len(record))
    block = record[block_start : -len(_BLANK_LINE)]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = _HTTP_HEADER_PATTERN.match(block)[0] if is_http else b""
    payload = block[len(http_header) :]
    digest = fields.get("warc-payload-digest", "")
    # WARC writers disagree on whether the digest of a chunked body includes the chunk framing.
    is_verifiable = (
        fields["warc-type"] != "revisit"
        and b"transfer-encoding" not in http_header.lower()
    )
    if (
        is_verifiable
        and _SHA1_DIGEST_PATTERN.fullmatch(digest)
        and digest[5:] != compute_digest(payload)
    ):
        raise ValueError(
            f"the payload of {fields.get('warc-record-id')} does not match its digest"
        )
    return Record(fields, payload)


def scan_records(file: BinaryIO) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield each record's offset, length and header fields without buffering full payloads."""
    offset, pending = 0, b""
    while pending := pending or file.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        prefix = b""
        size = 0
        try:
            while not decompressor.eof and (
                pending := pending or file.read(_CHUNK_BYTES)
            ):
                decompressed, pending = (
                    decompressor.decompress(pending),
                    decompressor.unused_data,
                )
                prefix += decompressed[: _MAX_HEADER_BYTES - len(prefix)]
                size += len(decompressed)
            if not decompressor.eof:
                raise ValueError("the file ends inside it")
            fields, _ = _parse_header(prefix, size)
        except (zlib.error, ValueError) as error:
            raise ValueError(
                f"the record at byte {offset} is damaged: {error}"
            ) from error
        end = file.tell() - len(pending)
        yield offset, end - offset, fields
        offset = end


def _parse_header(prefix: bytes, size: int) -> tuple[dict[str, str], int]:
    """Return the header fields and content block offset of a record of ``size`` bytes."""
    block_start = prefix.find(_BLANK_LINE) + len(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", prefix[:block_start].decode(errors="replace"))
    version, *lines = unfolded.split("\r\n")
    field_parts = (line.partition(":") for line in lines if line)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    declared_size = (
        block_start + int(fields.get("content-length", -1)) + len(_BLANK_LINE)
    )
    if (
        not version.startswith("WARC/")
        or "warc-type" not in fields
        or declared_size != size
    ):
        raise ValueError("the bytes are not one whole WARC record")
    return fields, block_start


def _serialise_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE
