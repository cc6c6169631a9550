"""Encode and decode WARC 1.1 (ISO 28500) records of HTTP responses, one gzip member per record."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlsplit

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 14
_DEFAULT_PORTS = {"http": 80, "https": 443}


class Record(NamedTuple):
    """A WARC record: header ``fields`` keyed by lowercase name, and the content ``block``."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP headers."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return (
            self.block[_HEADER_END.search(self.block).end() :]
            if is_http
            else self.block
        )


def base32_sha1(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def encode_target_uri(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL to prevent header injection."""
    return quote(url, safe=punctuation) or "about:blank"


def surt_key(uri: str) -> str:
    """Return the SURT sort key used by web archives: ``https://www.A.org/x?b&a#c`` becomes ``org,a)/x?a&b``."""
    uri = encode_target_uri(uri).lower()
    try:
        parts = urlsplit(uri)
        host, port = parts.hostname, parts.port
    except ValueError:
        return uri
    if not host:
        return uri
    labels = re.sub(r"^www\d*\.", "", host.rstrip(".")).split(".")
    port_suffix = "" if port in (None, _DEFAULT_PORTS.get(parts.scheme)) else f":{port}"
    query = "&".join(sorted(parts.query.split("&")))
    return f"{','.join(reversed(labels))}{port_suffix}){parts.path.rstrip('/') or '/'}{'?' * bool(query)}{query}"


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding the block's length and digest. Fields set to ``None`` are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def _decode_record(member: bytes) -> Record:
    header, _, body = member.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or not 0 <= length <= len(body)
        or body[length:].strip(b"\r\n")
    ):
        raise ValueError("a gzip member does not hold exactly one record")
    return Record(fields, body[:length])


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed length, record)`` for each record in an archive. Raise ``ValueError`` on corruption."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(
                    f"the record at offset {offset} is damaged: {error}"
                ) from error
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _decode_record(b"".join(chunks))
        offset += length
