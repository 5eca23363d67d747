"""Decode text from archived responses, which crawlers store as received: chunked and compressed."""

from __future__ import annotations

import codecs
import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.batches import Columns, append_computed
from tideload.llm.rows import extend
from tideload.llm.warc_reader import get_header
from tideload.llm.zip_directory import RAW_DEFLATE

# Pages typically compress about 5x; a ratio above this limit suggests a decompression bomb.
MAX_EXPANSION = 200
SNIFFED_BYTES = 1024

CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
META_CHARSET = re.compile(rb"<meta[^>]+" + CHARSET.pattern, re.IGNORECASE)
BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets as their Windows-1252 superset, and page authors rely on that.
CHARSET_OVERRIDES = {"ascii": "cp1252", "iso8859-1": "cp1252"}
# Maps HTTP content encodings to the Arrow codecs that decompress them.
ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

TEXT_SCHEMA = pa.schema(dict.fromkeys(("text", "charset", "text_error"), pa.string()))


def with_text(records_df: DataFrame, max_expansion: int = MAX_EXPANSION) -> DataFrame:
    """Decode each record's ``payload`` and append its ``text`` and the ``charset`` used.

    Reverses the transfer and content encodings listed in ``http_headers``. The charset comes from
    the byte order mark, content type or meta tag, in that order, and defaults to UTF-8. Invalid
    bytes become U+FFFD. A null payload gives null text, and an empty payload gives empty text.

    Text is never truncated. If a payload is corrupt, has an unknown encoding or decompresses to
    more than ``max_expansion`` times its size, ``text`` is null and ``text_error`` gives the
    reason. Rows are decoded independently, so duplicates are preserved. Existing columns with these
    three names are replaced.
    """

    def decode_batch(
        payloads: pa.Array, encodings: pa.Array, content_types: pa.Array
    ) -> Columns:
        rows = zip(
            payloads.to_pylist(), encodings.to_pylist(), content_types.to_pylist()
        )
        return list(zip(*(text_of(*row, max_expansion) for row in rows)))

    encoding_headers = (
        get_header(f"{kind}-Encoding", "http_headers")
        for kind in ("Content", "Transfer")
    )
    inputs = {
        "body": F.col("payload"),
        "codings": F.concat_ws(",", *encoding_headers),
        "content_type": F.coalesce(
            get_header("Content-Type", "http_headers"), F.lit("")
        ),
    }
    return extend(
        records_df,
        inputs,
        lambda df: append_computed(df, [*inputs], decode_batch, TEXT_SCHEMA),
        TEXT_SCHEMA.names,
    )


def text_of(
    body: bytes | None,
    encodings: str,
    content_type: str,
    max_expansion: int = MAX_EXPANSION,
) -> tuple[str | None, str | None, str | None]:
    """Decode a body into ``(text, charset, error)``, given ``encodings`` in the order applied."""
    if not body:
        return None if body is None else "", None, None
    max_bytes = max_expansion * len(body)
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        try:
            body = _decode_body(body, encoding, max_bytes + 1)
        except (ValueError, OSError, EOFError, zlib.error) as error:
            return None, None, f"{encoding}: {error}"
        if len(body) > max_bytes:
            return (
                None,
                None,
                f"{encoding}: the payload grows over {max_expansion} times",
            )
    for label in _declared_charsets(body, content_type):
        with suppress(LookupError, ValueError):
            charset = codecs.lookup(label).name
            charset = CHARSET_OVERRIDES.get(charset, charset)
            # Some charsets can decode to lone surrogates, which cannot be encoded as UTF-8.
            return body.decode(charset, "replace").encode().decode(), charset, None
    return body.decode("utf-8", "replace"), "utf-8", None


def _decode_body(body: bytes, encoding: str, max_bytes: int) -> bytes:
    """Decode the body's outermost encoding. Decompression stops after ``max_bytes`` of output."""
    if encoding == "identity":
        return body
    if encoding == "chunked":
        return b"".join(_iter_http_chunks(body))
    if encoding in ("gzip", "x-gzip"):
        return gzip.GzipFile(fileobj=io.BytesIO(body)).read(max_bytes)
    if encoding == "deflate":
        return _inflate(body, max_bytes)
    if encoding in ARROW_CODECS:
        return pa.CompressedInputStream(
            pa.BufferReader(body), ARROW_CODECS[encoding]
        ).read(max_bytes)
    raise ValueError("this coding is unknown")


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    """Yield each chunk's data, or the whole body if the crawler dechunked it but kept the header."""
    if not CHUNK_HEADER.match(body):
        yield body
        return
    offset = 0
    while chunk_header := CHUNK_HEADER.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return
        offset = min(chunk_header.end() + size, len(body))
        yield body[chunk_header.end() : offset]
    raise ValueError("the last chunk is missing")


def _inflate(body: bytes, max_bytes: int) -> bytes:
    """Decompress a "deflate" body, which servers send with or without the required zlib wrapper."""
    for wbits in (zlib.MAX_WBITS, RAW_DEFLATE):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            content = decompressor.decompress(body, max_bytes)
            if decompressor.eof or len(content) == max_bytes:
                return content
    raise ValueError("the stream is damaged or cut short")


def _declared_charsets(body: bytes, content_type: str) -> Iterator[str]:
    """Yield the charsets declared by a response, most reliable first."""
    yield from (
        charset for bom, charset in BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    matches = CHARSET.search(content_type.encode()), META_CHARSET.search(
        body, 0, SNIFFED_BYTES
    )
    yield from (match[1].decode() for match in matches if match)
