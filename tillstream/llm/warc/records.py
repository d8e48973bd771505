"""Serialises and parses WARC records. Headers are derived from record content, so the output is deterministic."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_HEADER = "X-Page-ID"
UNKNOWN_URL = "urn:unknown"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class Capture:
    """The fields that identify a page's record. ``digest`` is the SHA-1 of its payload."""

    page_id: int | None
    url: str | None
    digest: bytes

    def target(self) -> str:
        """Return the header-safe target URI, with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) if self.url else UNKNOWN_URL

    def record_id(self) -> str:
        """Return a deterministic record id derived from the page id, target URI and payload digest."""
        return _make_record_id(f"{self.page_id} {self.target()} {self.digest.hex()}")


@dataclass(frozen=True)
class Record:
    """A parsed record: its header ``fields``, its content ``block`` and the byte range of its gzip member."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    def payload(self) -> bytes:
        """Return the body of the HTTP message in the block."""
        return self.block.partition(_BLANK_LINE)[2]


def build_page_record(
    page: Capture, payload: bytes, original: Capture | None, date: str, gzip_level: int
) -> bytes:
    """Build a gzipped response record, or a revisit record if ``original`` already stores the payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": _format_digest(page.digest),
        "Content-Type": "application/http;msgtype=response",
    }
    if page.page_id is not None:
        fields[PAGE_ID_HEADER] = str(page.page_id)
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
        }
    return _build_gzip_member(
        fields, block if original else block + payload, gzip_level
    )


def build_warcinfo_record(file_name: str, date: str, gzip_level: int) -> bytes:
    """Build the gzipped warcinfo record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: tillstream\r\nformat: WARC File Format 1.1\r\n", gzip_level
    )


def read_records(file: BinaryIO, chunk_size: int = 1 << 14) -> Iterator[Record]:
    """Yield a file's records, one per gzip member. A truncated or corrupt record raises ``ValueError``."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(chunk_size):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(chunk_size)):
                raise ValueError(f"the record at byte {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield _parse_record(b"".join(chunks), offset, length)
        offset += length


def _parse_record(record: bytes, offset: int, length: int) -> Record:
    header, _, rest = record.removeprefix(_VERSION).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
    block = rest[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != _format_digest(hashlib.sha1(block).digest()):
        raise ValueError(f"the record at byte {offset} does not match its digest")
    return Record(fields, block, offset, length)


def _build_gzip_member(
    fields: Mapping[str, str], block: bytes, gzip_level: int
) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    return zlib.compress(
        b"".join([_VERSION, header, _BLANK_LINE, block, _BLANK_LINE]),
        gzip_level,
        _GZIP_WBITS,
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
