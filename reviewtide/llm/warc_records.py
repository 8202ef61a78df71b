"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500:2017)."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\s\x00-\x1f\x7f]")


class Capture(NamedTuple):
    """A parsed WARC record. Revisit records have the payload's size and digest, but not the payload itself."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


CAPTURE_SCHEMA = """
    page_id bigint, url string, record_id string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary
"""


class RecordIdentity(NamedTuple):
    """Identifies a record. `key` and `repeat` together are unique in an archive."""

    page_id: int | None
    url: str | None
    key: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.key}/{self.repeat}').urn}>"

    @property
    def target_uri(self) -> str:
        return _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), self.url or _UNKNOWN_URI
        )


def format_record(
    identity: RecordIdentity,
    payload: bytes,
    date: str,
    original: RecordIdentity | None = None,
) -> bytes:
    """Serialize a response record, or a revisit of `original`. Headers and digests depend only on the arguments."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": identity.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": identity.target_uri,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Page-ID": identity.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join([_format_headers("WARC/1.1", headers), block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[Capture]:
    """Lazily parse records serialized by `format_record`. Raises `ValueError` on a length or digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(
                f"expected the start of a WARC record, found {version[:40]!r}"
            )
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["Content-Length"]))
        http_head, _, payload = block.partition(b"\r\n\r\n")
        is_response = headers["WARC-Type"] == "response"
        if (
            stream.read(4) != b"\r\n\r\n"
            or _digest(block) != headers["WARC-Block-Digest"]
            or (is_response and _digest(payload) != headers["WARC-Payload-Digest"])
        ):
            raise ValueError(f"the WARC record {headers['WARC-Record-ID']} is damaged")
        yield Capture(
            page_id=_parse_optional_int(headers.get("Page-ID")),
            url=(
                None
                if headers["WARC-Target-URI"] == _UNKNOWN_URI
                else headers["WARC-Target-URI"]
            ),
            record_id=headers["WARC-Record-ID"],
            record_type=headers["WARC-Type"],
            refers_to=_parse_optional_int(headers.get("Refers-To-Page-ID")),
            payload_bytes=int(_fields(http_head.split(b"\r\n")[1:])["Content-Length"]),
            payload_digest=base64.b32decode(
                headers["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex(),
            payload=payload if is_response else None,
        )


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
