"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"
# A body that decompresses to more than this raises an error instead of being held in memory.
MAX_BODY_BYTES = 1 << 26

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([\w.:-]+)""")


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split the header from the body at the first blank line, unfolding multi-line fields."""
        header, *body = _BLANK_LINE.split(data, maxsplit=1)
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", text).split("\n")
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in split_lines if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the value of the first header field with this name (case-insensitive)."""
        lower_name = name.lower()
        return next(
            (value for key, value in self.fields if key.lower() == lower_name), None
        )


def parse_record(data: bytes) -> Message:
    """Parse one record, trimming the body to its content block.

    Raises ``ValueError`` if the record is malformed or truncated.
    """
    record = Message.parse(data)
    length = _block_length(record)
    if len(record.body) < length:
        raise ValueError("the block is cut off")
    return record._replace(body=record.body[:length])


def format_record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding ``Content-Length``."""
    lines = [f"{name}: {value}\r\n" for name, value in fields if value is not None]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + RECORD_END


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped file. Raises ``ValueError`` on a malformed header."""
    stream = io.BytesIO(content)
    stream = gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
    header = b""
    while line := stream.readline():
        if line.strip():
            header += line
        elif header:
            length = _block_length(Message.parse(header))
            block = stream.read(length)
            yield header + line + block + (RECORD_END if len(block) == length else b"")
            header = b""
    if header:
        yield header


def digest(data: bytes) -> str:
    """Return the digest of a block or payload in the conventional ``sha1:<base32>`` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Return whether a base32 or hex digest matches ``data``, or None if it cannot be verified."""
    algorithm, _, value = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    encoded_digests = actual.hex(), base64.b32encode(actual).decode().lower().rstrip(
        "="
    )
    return value.rstrip("=") in encoded_digests


def extract_payload(response: Message) -> bytes:
    """Decode chunked transfer encoding. A body that is not actually chunked is returned as is."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    stream, chunks = io.BytesIO(response.body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,15})\s*(;.*)?", stream.readline().strip()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else response.body


def decode_payload(response: Message) -> str:
    """Decompress and decode the payload, using the header's or page's charset, or else UTF-8.

    Raises ``ValueError`` if it cannot be decompressed.
    """
    data = extract_payload(response)
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            data = decompressor.decompress(data, MAX_BODY_BYTES)
        except zlib.error as error:
            raise ValueError(f"the {content_encoding} payload is damaged") from error
        if not decompressor.eof:
            raise ValueError(
                f"the payload is cut off or unpacks to over {MAX_BODY_BYTES} bytes"
            )
    elif content_encoding != "identity":
        raise ValueError(f"unknown content encoding {content_encoding}")
    charset_match = _CHARSET.search(
        f"{response.get('Content-Type')} {data[:1024].decode('latin-1')}"
    )
    try:
        return data.decode(
            charset_match[1] if charset_match else "utf-8", "replace"
        ).removeprefix("\ufeff")
    except (LookupError, UnicodeError):
        return data.decode("utf-8-sig", "replace")


def _block_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        r"[0-9]{1,18}", length
    ):
        raise ValueError("not a WARC record with a Content-Length")
    return int(length)
