"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote, urlsplit

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_DEFAULT_PORTS = {"http": 80, "https": 443}


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for the required target URI header, defaulting to ``about:blank``."""
    return quote(url, "!#$%&'()*+,/:;=?@[]") if url else "about:blank"


def url_key(url: str) -> str:
    """Build a SURT key that sorts a site's pages together: ``com,example)/path?a=1&b=2``.

    Ignores scheme, ``www``, default port, fragment, case, trailing slashes and query parameter
    order. URLs that have no host or can't be parsed are only lowercased.
    """
    url = url.lower()
    try:
        parts = urlsplit(url)
        port = (
            ""
            if parts.port in (None, _DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return url
    if not parts.hostname:
        return url
    host = ",".join(reversed(parts.hostname.removeprefix("www.").split(".")))
    query = "&".join(sorted(parts.query.split("&")))
    return f"{host}{port}){parts.path.rstrip('/') or '/'}{'?' * bool(query)}{query}"


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode one gzip-compressed record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset, compressed length, headers and block. Raises on corrupt data."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            buffer = buffer or stream.read(_READ_BYTES)
            if not buffer:
                raise ValueError(f"the record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data

        record = b"".join(chunks)
        headers, body = split_message(record)
        content_length = int(headers.get("content-length", 0))
        if not record.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(
                f"the gzip member at offset {offset} is not one whole WARC record"
            )
        yield offset, length, headers, body[:content_length]
        offset += length
