"""Parse an HTTP response, decode its body, and extract the page's text and links."""

import codecs
import hashlib
import re
import zlib
from base64 import b32encode
from html import unescape
from typing import NamedTuple

import zstandard

MAX_DECOMPRESSED_BYTES = 128 << 20

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(rb"""(?i)charset\s*=\s*["']?([\w.:-]+)""")
_HTML_TYPES = ("text/html", "application/xhtml+xml")

# Unclosed constructs match to the end of the page, so each pattern runs in linear time.
_HIDDEN = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))"
)
_TAG = re.compile(
    r"""<([/!?]?[a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
)
_HREF = re.compile(r"""(?i)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol option p pre section table td th title tr ul".split()
)


class Response(NamedTuple):
    """A parsed HTTP response. `text` is None if the payload is not text or cannot be decoded."""

    http_head: str
    status: int | None
    media_type: str | None
    payload_length: int
    payload_digest: str
    title: str | None = None
    links: list[str] | None = None
    text: str | None = None
    problem: str | None = None


def read_response(block: bytes) -> Response:
    """Parse a response record's block. Without HTTP headers, the whole block is the payload.

    A payload that decompresses beyond `MAX_DECOMPRESSED_BYTES` sets `problem` and yields no text.
    """
    headers, payload = b"", block
    if block.startswith(b"HTTP/"):
        headers, payload, *_ = *_END_OF_HEAD.split(block, maxsplit=1), b""
    status = re.match(rb"HTTP/\S+ +(\d{3})", headers)
    content_type = _get_header(headers, b"content-type")
    media_type = content_type.split(b";")[0].strip().decode("latin-1") or None
    digest = f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"
    response = Response(
        headers.decode(errors="replace"),
        status and int(status[1]),
        media_type,
        len(payload),
        digest,
    )
    if (
        media_type
        and media_type not in _HTML_TYPES
        and not media_type.startswith("text/")
    ):
        return response
    try:
        body = _decode_body(headers, payload)
    except (LookupError, zlib.error, zstandard.ZstdError):
        return response._replace(problem="undecodable")
    if len(body) > max(MAX_DECOMPRESSED_BYTES, len(payload)):
        return response._replace(problem="decompression_bomb")
    if media_type in _HTML_TYPES or (not media_type and body.lstrip().startswith(b"<")):
        title, links, text = parse_html(
            _decode_text(body, content_type + b" " + body[:1024])
        )
        return response._replace(title=title, links=links, text=text)
    return (
        response._replace(text=_decode_text(body, content_type))
        if media_type
        else response
    )


def parse_html(html: str) -> tuple[str | None, list[str], str]:
    """Extract a page's title, link targets and visible text, with one line per block element."""
    parts = _TAG.split(_HIDDEN.sub("", html))
    title, links, lines = None, [], [[parts[0]]]
    for tag, attributes, text in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        if tag == "a" and (href := _HREF.search(attributes)):
            links.append(_unescape(href[href.lastindex]))
        elif tag == "title" and title is None:
            title = " ".join(_unescape(text).split())
        lines[-1].append(text)
    normalized = (
        " ".join(_unescape(line).split()) for line in map("".join, lines) if line
    )
    return title, links, "\n".join(filter(None, normalized))


def _unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Raised for numeric character references with thousands of digits.
        return text


def _get_header(headers: bytes, name: bytes) -> bytes:
    match = re.search(rb"(?i)\n" + name + rb":([^\r\n]*)", headers)
    return match[1].strip().lower() if match else b""


def _decode_body(headers: bytes, payload: bytes) -> bytes:
    read_limit = max(MAX_DECOMPRESSED_BYTES, len(payload)) + 1
    if b"chunked" in _get_header(headers, b"transfer-encoding") and _CHUNK_SIZE.match(
        payload
    ):
        chunks, offset = [], 0
        while (size_line := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(size_line[1], 16)
        ):
            offset = min(size_line.end() + size, len(payload))
            chunks.append(payload[size_line.end() : offset])
        payload = b"".join(chunks)
    encoding = _get_header(headers, b"content-encoding")
    if encoding in (b"", b"identity"):
        return payload
    if encoding in (b"gzip", b"x-gzip", b"deflate"):
        has_wrapper = encoding != b"deflate" or payload.startswith(b"\x78")
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_wrapper else -zlib.MAX_WBITS
        )
        return decompressor.decompress(payload, read_limit)
    if encoding == b"zstd":
        return zstandard.ZstdDecompressor().stream_reader(payload).read(read_limit)
    raise LookupError(encoding)


def _decode_text(body: bytes, declarations: bytes) -> str:
    """Decode with the first declared charset, falling back to UTF-8. Invalid bytes are replaced."""
    charset_match = _CHARSET.search(declarations)
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            text = body.decode(charset_match[1].decode(), "replace")
            return text.encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
