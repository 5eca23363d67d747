"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

Each step returns a separate DataFrame, partitioned by its own unit of work:

1. :func:`list_members` parses each package's central directory.
2. :func:`read_index` reads the CDXJ indexes and locates each entry in its stored archive member.
3. :func:`read_records` fetches the byte ranges of the given entries.

Filtering the index therefore prunes reads, and one large package can be read by many tasks.
Tasks open packages through Arrow's file systems: local or mounted folders, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.llm.batches import map_rows
from tideload.llm.rows import extend, sanitize_utf8
from tideload.llm.zip_directory import (
    GZIP,
    READ_BYTES,
    STORED,
    Member,
    read_member_lines,
    members,
    open_random_access,
)
from tideload.operators.joins import lookup_join, prefilter_by_keys, store
from tideload.session import get_shuffle_parallelism
from tideload.sources.files import Folder

MANIFEST = "manifest.parquet"
INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
ENTRY_FIELDS = ("url", "mime", "status", "digest", "filename", "offset", "length")
INDEX_SPLIT_BYTES = 32 << 20
TASK_BYTES = 64 << 20
# Records are partitioned by contiguous byte range of a package, and nearby reads are coalesced.
COALESCED_READ_BYTES = READ_BYTES
MAX_GAP_BYTES = 16 << 10

GZIP_MAGIC = b"\x1f\x8b"
HEADER_END = re.compile(rb"\r?\n\r?\n")
CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
HTTP_CONTENT_TYPE = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)

HEADER_COLUMNS = ("warc_headers", "http_headers")
_PACKAGE_FIELD = {"package": pa.string()}
MEMBER_SCHEMA = pa.schema(
    _PACKAGE_FIELD | dict.fromkeys(Member._fields, pa.int64()) | {"name": pa.string()}
)
INDEX_LINE_SCHEMA = pa.schema(_PACKAGE_FIELD | {"line": pa.binary()})
RECORD_PARTS_SCHEMA = pa.schema(
    _PACKAGE_FIELD
    | {"start": pa.int64()}
    | dict.fromkeys((*HEADER_COLUMNS, "payload"), pa.binary())
    | {"error": pa.string()}
)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from a folder's manifest, falling back to its ``.wacz`` files."""
    root = Folder(spark, folder)
    if root.exists(MANIFEST):
        manifest_df = spark.read.parquet(root / MANIFEST)
        return manifest_df.select(F.concat(F.lit(root / ""), "name").alias("package"))
    options = {"pathGlobFilter": "*.wacz", "recursiveFileLookup": True}
    files_df = spark.read.load(root.path, "binaryFile", **options)
    return files_df.select(F.col("path").alias("package"))


def list_members(packages_df: DataFrame) -> DataFrame:
    """List the members of each distinct ``package`` with their ``name``, ``method`` and byte range.

    An unparseable central directory fails the job, with the package path in the error message.
    """

    def parse_directories(rows: Iterable[dict]) -> Iterator[tuple]:
        for row in rows:
            with open_random_access(row["package"]) as file:
                try:
                    yield from ((row["package"], *member) for member in members(file))
                except ValueError as error:
                    raise ValueError(f"{row['package']}: {error}") from error

    paths_df = packages_df.select("package").dropna().distinct()
    return map_rows(deal(paths_df, 0, "package"), parse_directories, MEMBER_SCHEMA)


def read_index(
    packages_df: DataFrame, split_bytes: int = INDEX_SPLIT_BYTES
) -> DataFrame:
    """Return one row per index entry in the packages, without reading any records.

    Each row has the entry's ``urlkey``, ``timestamp``, ``url``, ``mime``, ``status`` and
    ``digest``, plus the ``package``, ``start`` and ``length`` of its record. ``start`` is null if
    the entry is not within a stored (uncompressed) archive member. Uncompressed indexes are read in
    splits of ``split_bytes``; compressed ones are streamed. Raises ``ValueError`` if a package has
    archives but no index.
    """

    def read_lines(splits: Iterable[dict]) -> Iterator[tuple]:
        for split in splits:
            member = Member(*itemgetter(*Member._fields)(split))
            with open_random_access(split["package"]) as file:
                lines = read_member_lines(file, member, split["begin"], split["end"])
                yield from ((split["package"], line) for line in lines)

    name = F.col("name")
    is_index = name.rlike(INDEX_NAME_PATTERN)
    is_archive = name.rlike("^archive/.")
    all_members = store(
        list_members(packages_df), index_bytes=F.sum(F.when(is_index, F.col("size")))
    )
    indexes_df = all_members.rows.filter(is_index)
    if (
        unindexed := all_members.rows.filter(is_archive)
        .join(indexes_df, "package", "left_anti")
        .first()
    ):
        raise ValueError(f"{unindexed.package} has no index")

    is_splittable = (F.col("method") == STORED) & ~name.endswith(".gz")
    max_offset = F.when(is_splittable, F.col("size")).otherwise(0)
    splits_df = indexes_df.withColumn(
        "begin", F.explode(F.sequence(F.lit(0), max_offset, F.lit(split_bytes)))
    )
    splits_df = splits_df.withColumn(
        "end", F.when(is_splittable, F.col("begin") + split_bytes)
    )
    splits_df = deal(
        splits_df, all_members.metrics["index_bytes"], "package", "name", "begin"
    )

    tokens = F.split(sanitize_utf8(F.col("line")), " ", 3)
    lines_df = map_rows(splits_df, read_lines, INDEX_LINE_SCHEMA).filter(
        sanitize_utf8(F.col("line")).rlike(r"^[^!\s]")
    )
    entries_df = lines_df.select(
        "package",
        F.get(tokens, 0).alias("urlkey"),
        F.get(tokens, 1).alias("timestamp"),
        F.json_tuple(F.get(tokens, 2), *ENTRY_FIELDS).alias(*ENTRY_FIELDS),
    )
    numeric_columns = {
        field: F.col(field).try_cast("bigint") for field in ("offset", "length")
    }
    entries_df = entries_df.withColumns(
        numeric_columns | {"name": F.concat(F.lit("archive/"), "filename")}
    )
    is_valid_range = (
        f"method = {STORED} AND length > 0 AND offset BETWEEN 0 AND size - length"
    )
    member_locations = all_members.select("package", "name", "method", "start", "size")
    return lookup_join(entries_df, member_locations, ["package", "name"]).selectExpr(
        *("urlkey", "timestamp", "url", "mime", "status", "digest"),
        *("package", f"if({is_valid_range}, start + offset, NULL) AS start", "length"),
    )


def read_records(entries_df: DataFrame) -> DataFrame:
    """Range-read the record, gzipped or not, for each entry from :func:`read_index`.

    Each row has ``package`` and ``start``; the header fields ``record_type``, ``record_id``,
    ``url``, ``date``, ``refers_to`` and ``payload_digest``; ``warc_headers`` and ``http_headers``
    as text; and the raw ``payload``. A record that is corrupt or cannot be located gets an
    ``error`` instead, without affecting other records. Duplicate entries are not deduplicated.
    Records can be any size, provided a few copies fit in a task's memory.
    """

    def fetch_records(rows: Iterable[dict]) -> Iterator[tuple]:
        for package, ranges in groupby(rows, itemgetter("package")):
            with open_random_access(package) as file:
                for start, content in _read_ranges(file, ranges):
                    yield package, start, *_parse_record(content)

    total_bytes = F.sum(F.when(F.isnotnull("start"), F.col("length")))
    ranges = store(entries_df.select("package", "start", "length"), total=total_bytes)
    offset_bucket = F.expr(f"start DIV {COALESCED_READ_BYTES}")
    partitioned_df = deal(
        ranges.rows, ranges.metrics["total"], "package", offset_bucket
    )
    parsed_df = map_rows(
        partitioned_df.sortWithinPartitions("package", "start"),
        fetch_records,
        RECORD_PARTS_SCHEMA,
    )
    parsed_df = parsed_df.withColumns(
        {name: sanitize_utf8(F.col(name)) for name in HEADER_COLUMNS}
    )
    return parsed_df.select(
        "package",
        "start",
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Record-ID").alias("record_id"),
        F.regexp_replace(get_header("WARC-Target-URI"), "^<(.*)>$", "$1").alias("url"),
        get_header("WARC-Date").try_cast("timestamp_ntz").alias("date"),
        get_header("WARC-Refers-To").alias("refers_to"),
        get_header("WARC-Payload-Digest").alias("payload_digest"),
        *HEADER_COLUMNS,
        "payload",
        "error",
    )


def get_header(name: str, headers_column: str = "warc_headers") -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is missing."""
    pattern = rf"(?idm)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(F.rtrim(F.regexp_extract(headers_column, pattern, 1)), F.lit(""))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Replace each revisit's ``columns``, such as the payload, with those of its original record.

    The values are null if the original is not in ``records_df``. The input is read three times and
    should be materialized. Revisits of the same record stay distributed across tasks, so a hot key
    does not cause skew.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    referenced_keys = store(
        records_df.filter(is_revisit).select(F.col("refers_to").alias("key")).distinct()
    )
    value_columns = {f"value_{i}": F.col(name) for i, name in enumerate(columns)}
    originals = (
        records_df.filter(~is_revisit)
        .select("record_id", *columns)
        .toDF("key", *value_columns)
    )
    first_values = (F.first(name).alias(f"original_{name}") for name in value_columns)
    originals = store(
        prefilter_by_keys(originals, referenced_keys).groupBy("key").agg(*first_values)
    )

    def join_originals(staged_df: DataFrame) -> DataFrame:
        resolved = (
            F.expr(f"if(revisits, original_{name}, {name})") for name in value_columns
        )
        return lookup_join(staged_df, originals, ["key"]).withColumns(
            dict(zip(columns, resolved))
        )

    inputs = {"key": F.col("refers_to"), "revisits": is_revisit} | value_columns
    return extend(records_df, inputs, join_originals, columns)


def deal(
    df: DataFrame, total_bytes: int | None, *partition_keys: str | Column
) -> DataFrame:
    """Repartition small metadata rows, scaling the partition count by the bytes they refer to."""
    num_partitions = max(
        get_shuffle_parallelism(df.sparkSession), (total_bytes or 0) // TASK_BYTES
    )
    return df.repartition(num_partitions, *partition_keys)


def _read_ranges(
    file: pa.NativeFile, ranges: Iterable[dict]
) -> Iterator[tuple[int | None, bytes]]:
    """Yield ``(start, content)`` for ranges sorted by offset, coalescing nearby reads."""

    def read_pending() -> Iterator[tuple[int, bytes]]:
        content = file.read_at(read_end - read_start, read_start) if pending else b""
        return (
            (pos, content[pos - read_start : pos - read_start + length])
            for pos, length in pending
        )

    pending, read_start, read_end = [], 0, 0
    for start, length in map(itemgetter("start", "length"), ranges):
        if start is None:
            yield None, b""
            continue
        if (
            not pending
            or start - read_end > MAX_GAP_BYTES
            or read_end - read_start >= READ_BYTES
        ):
            yield from read_pending()
            pending, read_start, read_end = [], start, start
        pending.append((start, length))
        read_end = max(read_end, start + length)
    yield from read_pending()


def _parse_record(
    content: bytes,
) -> tuple[bytes | None, bytes | None, bytes | None, str | None]:
    """Parse a record into ``(warc_headers, http_headers, payload, error)``."""
    if not content:
        return None, None, None, "the entry lies in no stored archive member"
    try:
        record = (
            zlib.decompress(content, GZIP)
            if content.startswith(GZIP_MAGIC)
            else content
        )
    except zlib.error as error:
        return None, None, None, f"the record does not inflate: {error}"
    headers, rest = split_headers(record)
    length_match = CONTENT_LENGTH.search(headers)
    if (
        not headers.startswith(b"WARC/")
        or not length_match
        or int(length_match[1]) > len(rest)
    ):
        return None, None, None, "the bytes are not a whole WARC record"
    block = rest[: int(length_match[1])]
    return (
        headers,
        *(split_headers(block) if HTTP_CONTENT_TYPE.search(headers) else (None, block)),
        None,
    )


def split_headers(message: bytes) -> tuple[bytes, bytes]:
    """Split a message into headers and body at the first blank line."""
    headers, *body = HEADER_END.split(message, maxsplit=1)
    return headers, b"".join(body)
