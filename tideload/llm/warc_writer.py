"""Write web pages as WARC records in ZIP packages (WACZ), using revisits for duplicate payloads."""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import EPOCH, timestamp_literal, format_timestamp_seconds
from tideload.llm.batches import map_rows
from tideload.llm.rows import sanitize_utf8
from tideload.llm.warc_reader import MANIFEST, find_packages
from tideload.llm.zip_directory import GZIP, resolve_filesystem
from tideload.operators.joins import lookup_join, store
from tideload.sources.files import Folder

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
PAGES = "pages/pages.jsonl"
PAGES_HEADER = '{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n'
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Skips an optional scheme, user info and "www.", then captures the host, port and path with query.
URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(:[^/?#]*)?/?([^#]*)"
COMPRESSION_LEVEL = 3
# The index is sorted in memory, so roll over to a new package once it reaches this size.
MAX_INDEX_BYTES = 32 << 20

WRITE_RESULT_SCHEMA = pa.schema(
    {"name": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    fetched_at: str | None = None,
) -> DataFrame:
    """Write all pages to packages of up to roughly ``package_bytes`` and return the package paths.

    Each payload is the page's HTML in UTF-8, and the page id goes in the ``WARC-Page-ID`` header.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisits that refer to it and have no payload. All
    other pages are responses. Deduplication shuffles only digests, unless there are too many
    duplicated payloads to broadcast the lookup.

    Each task attempt writes to new file names, and the manifest lists only successful attempts, so
    losing an executor does not duplicate records. Fails if the folder already has a manifest.

    Null HTML becomes an empty payload, and pages are never truncated. A null or empty URL becomes
    ``about:blank``; spaces, control characters and angle brackets in URLs are percent-encoded. A
    missing fetch time defaults to 1970-01-01. Null ids sort last, and ties are broken by a hash of
    the record. Exact duplicate rows produce duplicate records of the same type. Other columns are
    ignored, and empty input produces no packages.
    """
    fetch_time = (
        F.col(fetched_at).cast("timestamp_ntz")
        if fetched_at
        else timestamp_literal(None)
    )
    captures_df = pages_df.select(
        F.col(id_column).alias("id"),
        _safe_url(sanitize_utf8(F.col(url_column))).alias("url"),
        F.regexp_replace(
            format_timestamp_seconds(F.coalesce(fetch_time, timestamp_literal(EPOCH))),
            " (.*)",
            "T$1Z",
        ),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")),
    ).toDF("id", "url", "date", "payload")
    captures_df = captures_df.withColumn(
        "digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    )
    captures_df = captures_df.withColumn(
        "record_id", _deterministic_record_id("id", "url", "date", "digest")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            yield name, *_write_package(
                f"{root}/{name}", chain([first_row], rows), package_bytes
            )

    root = Folder(pages_df.sparkSession, folder).make().path
    records_df = _build_records(_with_originals(captures_df, min_revisit_bytes))
    map_rows(records_df, write_partition, WRITE_RESULT_SCHEMA).write.parquet(
        f"{root}/{MANIFEST}"
    )
    return find_packages(pages_df.sparkSession, root)


def _with_originals(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the record each revisit refers to (null for responses)."""
    first_capture = F.min(
        F.struct(F.isnull("id").alias("unnamed"), "id", "record_id", "url", "date")
    )
    by_digest = captures_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = by_digest.agg(
        first_capture.alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = F.col("original.record_id") != F.col("record_id")
    joined_df = lookup_join(
        captures_df, store(duplicates_df.drop("copies")), ["digest"]
    )
    return joined_df.withColumn("original", F.when(is_revisit, F.col("original")))


def _build_records(captures_df: DataFrame) -> DataFrame:
    """Build each capture's serialized ``record``, partial index ``entry`` and ``page`` JSON."""
    original = F.col("original")
    payload = F.col("payload")
    is_revisit = original.isNotNull()
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(payload),
    }
    block = F.concat(
        _format_headers("HTTP/1.1 200 OK", http_headers),
        F.when(is_revisit, b"").otherwise(payload),
    )
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.url_encode(F.col("id").cast("string")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": F.col("digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    mime = F.when(is_revisit, "warc/revisit").otherwise("text/html").alias("mime")
    entry_json = F.to_json(
        F.struct("url", mime, F.lit("200").alias("status"), "digest")
    )
    timestamp = F.regexp_replace("date", r"\D", "")
    return captures_df.withColumn("block", block).select(
        F.concat(
            _format_headers("WARC/1.1", warc_headers), "block", F.lit(b"\r\n\r\n")
        ).alias("record"),
        F.concat_ws(" ", url_key(F.col("url")), timestamp, entry_json).alias("entry"),
        F.to_json(F.struct("url", F.col("date").alias("ts"))).alias("page"),
    )


def _format_headers(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Serialize message headers, including the terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _safe_url(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7f<>]"

    def percent_encode(character: Column) -> Column:
        escaped = F.format_string("%%%02X", F.ascii(character))
        return F.when(character.rlike(unsafe_pattern), escaped).otherwise(character)

    encoded = F.when(
        url.rlike(unsafe_pattern),
        F.array_join(F.transform(F.split(url, ""), percent_encode), ""),
    )
    return F.coalesce(encoded, F.nullif(url, F.lit("")), F.lit("about:blank"))


def url_key(url: Column) -> Column:
    """Return the SURT index sort key: ``https://www.a.example/B`` becomes ``example,a)/b``."""
    host, port, path = (
        F.regexp_extract(F.lower(url), URL_PATTERN, group) for group in (1, 2, 3)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")/"), path
    )


def _deterministic_record_id(*columns: str) -> Column:
    """Derive a UUID from a hash of the columns, so record ids are stable across runs."""
    hex_digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _write_package(
    path: str, rows: Iterable[dict], package_bytes: int
) -> tuple[int, int]:
    """Stream rows into one package until it is full; return its record count and size in bytes."""
    entries, pages = [], [PAGES_HEADER]

    def compress_records() -> Iterator[bytes]:
        offset = 0
        index_bytes = 0
        filename = ARCHIVE.rpartition("/")[2]
        for row in rows:
            record = zlib.compress(row["record"], COMPRESSION_LEVEL, GZIP)
            location = (
                f'"offset":{offset},"length":{len(record)},"filename":"{filename}"'
            )
            entries.append(f"{row['entry'].removesuffix('}')},{location}}}\n")
            pages.append(row["page"] + "\n")
            offset = offset + len(record)
            index_bytes = index_bytes + len(entries[-1])
            yield record
            if offset >= package_bytes or index_bytes >= MAX_INDEX_BYTES:
                return

    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_output_stream(fs_path, buffer_size=1 << 20) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            resources = [
                _write_member(package, ARCHIVE, compress_records()),
                _write_member(package, INDEX, map(str.encode, sorted(entries))),
                _write_member(package, PAGES, map(str.encode, pages)),
            ]
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _write_member(package, "datapackage.json", [json.dumps(metadata).encode()])
        return len(entries), stream.tell()


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write a member uncompressed to allow range reads, and return its resource metadata."""
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    metadata = {"path": name, "hash": f"sha256:{digest.hexdigest()}", "bytes": size}
    return {"name": name.rpartition("/")[2]} | metadata
