"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_START = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# HTML requires the charset declaration to appear within this many bytes of the start of the page.
_CHARSET_PRESCAN_BYTES = 1024


class Message:
    """A WARC record or HTTP response: a start line, ordered header `fields` (including duplicates) and a `body`."""

    def __init__(self, raw: bytes):
        header, *rest = _BLANK_LINE.split(raw, 1)
        self.first_line, *lines = map(
            str.strip,
            _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n"),
        )
        parts = (line.partition(":") for line in lines)
        self.fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        self.body = b"".join(rest)
        self._values = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str) -> str | None:
        """Return the first value of a header, or None if it is missing. `name` must be lowercase."""
        return self._values.get(name)


def _block_length(header: Message) -> int:
    if not header.first_line.startswith("WARC/") or not re.fullmatch(
        r"[0-9]{1,18}", header.get("content-length") or ""
    ):
        raise ValueError("not the header of a WARC record")
    return int(header.get("content-length"))


def parse_record(raw: bytes) -> tuple[Message, bool]:
    """Return the record, with its content block as `body`, and whether it is complete. Raises ValueError if invalid."""
    record = Message(raw)
    length = _block_length(record)
    record.body = record.body[:length]
    return record, len(record.body) == length


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 2**20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed archive. Corrupt sections are yielded as fragments and reading continues."""
    header_lines = []
    for line in stream:
        if line.startswith(b"WARC/") and header_lines:
            yield b"".join(header_lines)
            header_lines = []
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            raw_header = b"".join(header_lines) + line
            header_lines = []
            try:
                length = _block_length(Message(raw_header))
            except ValueError:
                yield raw_header
                continue
            block = _read_up_to(stream, length)
            yield raw_header + block + RECORD_END * (len(block) == length)
    if header_lines:
        yield b"".join(header_lines)


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b%b" % (
        lines.encode(),
        len(block),
        block,
        RECORD_END,
    )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def is_digest_mismatch(labelled_digest: str | None, content: bytes) -> bool:
    """Return True if a base16/32/64 digest does not match `content`. A missing or unsupported digest returns False."""
    algorithm, _, expected = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        encode(actual).decode()
        for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
    )
    return all(
        encoded.rstrip("=").upper() != expected.rstrip("=").upper()
        for encoded in encoded_digests
    )


def extract_payload(response: Message) -> bytes:
    """Return the body with chunked transfer encoding removed. Some crawlers dechunk the body but keep the header."""
    if "chunked" not in (
        response.get("transfer-encoding") or ""
    ).lower() or not _CHUNK_START.match(response.body):
        return response.body
    chunks, position = [], 0
    while position < len(response.body) and (
        chunk_header := _CHUNK_START.match(response.body, position)
    ):
        if not (size := int(chunk_header[1], 16)):
            break
        position = chunk_header.end() + size
        chunks.append(response.body[chunk_header.end() : position])
    return b"".join(chunks)


def decode_payload(response: Message, payload: bytes) -> str:
    """Decode the payload using its BOM or declared charset, else UTF-8. Raises ValueError if decompression fails."""
    content_encoding = (response.get("content-encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        has_header = (
            content_encoding != "deflate" or int.from_bytes(payload[:2]) % 31 == 0
        )
        try:
            payload = zlib.decompressobj(
                32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
            ).decompress(payload)
        except zlib.error as error:
            raise ValueError(f"damaged {content_encoding} content") from error
    elif content_encoding != "identity":
        raise ValueError(f"unknown content coding {content_encoding}")
    if payload.startswith((codecs.BOM_UTF16_BE, codecs.BOM_UTF16_LE)):
        return payload.decode("utf-16", "replace")
    charset_match = _CHARSET.search(
        f"{response.get('content-type')} {payload[:_CHARSET_PRESCAN_BYTES].decode('latin-1')}"
    )
    if charset_match and not payload.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, UnicodeError):
            return payload.decode(charset_match[1], "replace")
    return payload.decode("utf-8-sig", "replace")
