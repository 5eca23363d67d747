"""Scan ZIP packages for WARC records when the index is missing or unreliable.

Each task scans a stored archive member using range reads and keeps only the record headers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.batches import map_rows
from tideload.llm.rows import sanitize_utf8
from tideload.llm.warc_reader import (
    CONTENT_LENGTH,
    GZIP_MAGIC,
    HEADER_END,
    HEADER_COLUMNS,
    HTTP_CONTENT_TYPE,
    deal,
    get_header,
    list_members,
    split_headers,
)
from tideload.llm.warc_writer import url_key
from tideload.llm.zip_directory import (
    GZIP,
    READ_BYTES,
    STORED,
    Member,
    open_random_access,
)
from tideload.operators.joins import store

HEADER_BYTES = 64 << 10
# Deflate expands by at most about 1000x, so one chunk decompresses to at most a few megabytes.
CHUNK_BYTES = 4 << 10
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
LINE_ENDS = re.compile(rb"[\r\n]*")
# Every record is longer than this, so fewer bytes after a block can only be trailing newlines.
MIN_RECORD_BYTES = 24

RECORD_HEADERS_SCHEMA = pa.schema(
    {"package": pa.string(), "start": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(HEADER_COLUMNS, pa.binary())
)


def scan_archives(packages_df: DataFrame) -> DataFrame:
    """Return one entry per record in the packages' archives, with the schema of ``read_index``.

    Lists records of any type and size, whether uncompressed or individually gzipped. Missing fields
    are null. A corrupt region produces one entry with null fields that points to its first bytes,
    for which ``read_records`` reports the error; the scan resumes at the next valid record.
    An archive compressed as a whole does not support range reads and fails the job. Null and
    duplicate package paths are ignored, and an empty archive produces no entries.
    """

    def scan_members(archives: Iterable[dict]) -> Iterator[tuple]:
        for archive in archives:
            package = archive["package"]
            member = Member(*itemgetter(*Member._fields)(archive))
            with open_random_access(package) as file:
                try:
                    for offset, length, prefix in Archive(file, member).records():
                        yield package, member.start + offset, length, *_extract_headers(
                            prefix
                        )
                except ValueError as error:
                    raise ValueError(f"{package}: {error}") from error

    members_df = list_members(packages_df).filter(
        F.col("name").rlike("^archive/.*[^/]$")
    )
    archives = store(members_df, total=F.sum("length"))
    headers_df = map_rows(
        deal(archives.rows, archives.metrics["total"], "package", "name"),
        scan_members,
        RECORD_HEADERS_SCHEMA,
    )

    url = F.regexp_replace(get_header("WARC-Target-URI"), "^<(.*)>$", "$1")
    content_type = F.when(F.isnull("http_headers"), get_header("Content-Type"))
    content_type = content_type.otherwise(get_header("Content-Type", "http_headers"))
    mime = F.when(get_header("WARC-Type") == "revisit", "warc/revisit")
    status = F.regexp_extract("http_headers", r"^HTTP/\S+ +(\d{3})", 1)
    return headers_df.withColumns(
        {name: sanitize_utf8(F.col(name)) for name in HEADER_COLUMNS}
    ).select(
        url_key(url).alias("urlkey"),
        F.substring(F.regexp_replace(get_header("WARC-Date"), r"\D", ""), 1, 14).alias(
            "timestamp"
        ),
        url.alias("url"),
        mime.otherwise(F.lower(F.trim(F.substring_index(content_type, ";", 1)))).alias(
            "mime"
        ),
        F.nullif(status, F.lit("")).alias("status"),
        get_header("WARC-Payload-Digest").alias("digest"),
        *("package", "start", "length"),
    )


class Archive:
    """A stored ZIP member containing WARC records. Offsets are relative to the member's start."""

    def __init__(self, file: pa.NativeFile, member: Member):
        def read_block(block_index: int) -> bytes:
            offset = block_index * READ_BYTES
            return file.read_at(
                min(READ_BYTES, member.length - offset), member.start + offset
            )

        self.member = member
        self._block = lru_cache(maxsize=2)(read_block)

    def records(self) -> Iterator[tuple[int, int, bytes | None]]:
        """Yield each record's offset, length and decompressed prefix (None if corrupt)."""
        if self.member.method != STORED and self.member.size:
            raise self._unreadable()
        offset, in_corrupt_region = 0, False
        while offset < self.member.length:
            is_gzipped = self._read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
            record = self._gzipped_at(offset) if is_gzipped else self._plain_at(offset)
            next_offset = offset + record[0] if record else self._next_start(offset + 1)
            if record:
                yield offset, *record
            elif not in_corrupt_region:
                yield offset, min(next_offset - offset, HEADER_BYTES), None
            offset = next_offset
            in_corrupt_region = not record

    def _plain_at(self, offset: int) -> tuple[int, bytes] | None:
        """Return an uncompressed record's length and prefix, skipping its block by Content-Length."""
        prefix = self._read(offset, HEADER_BYTES)
        length = _parse_record_length(prefix)
        if not length or offset + length > self.member.length:
            return None
        trailer_length = LINE_ENDS.match(self._read(offset + length, CHUNK_BYTES)).end()
        is_terminated = trailer_length or offset + length == self.member.length
        return (length + trailer_length, prefix) if is_terminated else None

    def _gzipped_at(self, offset: int) -> tuple[int, bytes] | None:
        """Return a gzipped record's length and prefix, fully decompressing it to find its end."""
        decompressor = zlib.decompressobj(GZIP)
        end = offset
        prefix = b""
        size = 0
        while not decompressor.eof and (chunk := self._read(end, CHUNK_BYTES)):
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            prefix += decompressed[: HEADER_BYTES - len(prefix)]
            end = end + len(chunk)
            size = size + len(decompressed)
        length = _parse_record_length(prefix)
        if not decompressor.eof or not length or size < length:
            return None
        if size >= length + MIN_RECORD_BYTES:
            raise self._unreadable()
        return end - len(decompressor.unused_data) - offset, prefix

    def _next_start(self, offset: int) -> int:
        """Return the first candidate record start at or after ``offset``, or the member's end."""
        for pos in range(offset, self.member.length, HEADER_BYTES):
            if match := RECORD_START.search(
                self._read(pos, HEADER_BYTES + MIN_RECORD_BYTES)
            ):
                return pos + match.start()
        return self.member.length

    def _read(self, offset: int, length: int) -> bytes:
        parts = []
        end = min(offset + length, self.member.length)
        while offset < end:
            block_index, block_offset = divmod(offset, READ_BYTES)
            parts.append(
                self._block(block_index)[block_offset : block_offset + end - offset]
            )
            if not parts[-1]:
                raise ValueError(f"{self.member.name} is cut short")
            offset += len(parts[-1])
        return b"".join(parts)

    def _unreadable(self) -> ValueError:
        return ValueError(
            f"{self.member.name} is compressed as a whole, not record by record"
        )


def _parse_record_length(prefix: bytes) -> int | None:
    """Return the combined header and block length, or None if ``prefix`` is not a record start."""
    header_end = prefix.startswith(b"WARC/") and HEADER_END.search(prefix)
    length_match = header_end and CONTENT_LENGTH.search(prefix, 0, header_end.start())
    return header_end.end() + int(length_match[1]) if length_match else None


def _extract_headers(prefix: bytes | None) -> tuple[bytes | None, bytes | None]:
    if prefix is None:
        return None, None
    headers, block = split_headers(prefix[: _parse_record_length(prefix)])
    return headers, (
        split_headers(block)[0] if HTTP_CONTENT_TYPE.search(headers) else None
    )
