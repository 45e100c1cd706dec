"""WARC 1.1 (ISO 28500) record serialization and parsing, and URL index keys."""

import base64
import gzip
import hashlib
import re
import string
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_COMPRESSION_LEVEL = 4
_URL = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#]*)(?::(\d*))?([^#]*)"
)


class Capture(NamedTuple):
    """The fields that identify a record: page id, URL and SHA-1 digest of the full payload."""

    page_id: int | None
    url: str | None
    digest: bytes

    @property
    def record_id(self) -> str:
        """A deterministic id, so a revisit can reference a record written by another task."""
        return _record_id(f"{self.page_id} {target_uri(self.url)} {self.digest.hex()}")


def target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url or NO_URL, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """Return a SURT-style sort key that groups URLs by site: ``org,example,blog)/post?a=1&b=2``.

    Ignores case, the scheme, ``www.``, default ports, query parameter order and the fragment.
    """
    uri = target_uri(url).lower()
    if not (match := _URL.match(uri)):
        return uri
    host, port, path_and_query = match.groups()
    path, sep, query = path_and_query.partition("?")
    reversed_host = ",".join(reversed(host.removeprefix("www.").split(".")))
    port_suffix = "" if port in (None, "", "80", "443") else f":{port}"
    return f"{reversed_host}{port_suffix}){path or '/'}{sep}{'&'.join(sorted(query.split('&')))}"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: postloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(capture.url),
        "WARC-Payload-Digest": _format_digest(capture.digest),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": target_uri(original.url),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed record into its WARC headers and HTTP payload. Raise if it is corrupt."""
    header_bytes, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('WARC-Record-ID')} is malformed")
    return headers, body[:length].partition(b"\r\n\r\n")[2]


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member to allow random access."""
    digest = _format_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
