"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A key that distinguishes records with the same payload; `repeat` indexes a page's rows."""

    page_id: int | None
    url: str
    repeat: int = 0

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header, or `about:blank` if it is empty."""
        return quote(self.url, safe=string.punctuation) or "about:blank"


def _sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _build_record(headers: dict, block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _sha1(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def build_info_record(file_stem: str, date: str) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_stem, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: starcast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if `original` is given."""
    digest = _sha1(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(*original, digest, date),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_header = _HTTP_HEADER_PREFIX + str(len(payload)).encode() + _BLANK_LINE
    return _build_record(headers, http_header if original else http_header + payload)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict, bytes]]:
    while stream.readline():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        headers = dict(line.decode().split(": ", 1) for line in lines)
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _sha1(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Parse page records from an uncompressed stream, raising `ValueError` on a digest mismatch."""
    for headers, block in _parse_records(stream):
        record_type = headers["WARC-Type"]
        if record_type == "warcinfo":
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        if (
            record_type == "response"
            and _sha1(payload) != headers["WARC-Payload-Digest"]
        ):
            raise ValueError(
                f"the payload of record {headers['WARC-Record-ID']} is damaged"
            )
        page_id, refers_to = (
            headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "payload_bytes": int(http_header.removeprefix(_HTTP_HEADER_PREFIX)),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": record_type,
            "refers_to": refers_to and int(refers_to),
            "url": headers["WARC-Target-URI"],
            "payload": payload if record_type == "response" else None,
        }
