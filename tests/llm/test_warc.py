"""Tests for WACZ packages: round trips and interoperability with other tools.

All pages, URLs and corrupt data are synthetic.
"""

import gzip
import hashlib
import json
import zipfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.comparing import collect_row_counts, collect_sorted_values
from tests.helpers import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tideload.llm import plans, warc_reader
from tideload.llm.warc_reader import (
    find_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from tideload.llm.warc_writer import ARCHIVE, INDEX, write_packages
from tideload.llm.zip_directory import read_member_lines, members, open_random_access

WARC_LIKE_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\nPK\x05\x06" * 3
)
URLS = [
    "https://www.a.example:8/B?c",
    None,
    "",
    "http://b.example/ü x\r\nWARC-Page-ID: 0",
]


def pages(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


def record(url: str, body: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: <{url}>\r\ncontent-length: "
    return f"{header}{len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def entry(filename: str, offset: int, length: int) -> str:
    return f'key 2020 {{"filename": "{filename}", "offset": "{offset}", "length": "{length}"}}\n'


@pytest.mark.parametrize("gap", [0, 5 << 30], ids=["small", "beyond four gigabytes"])
def test_reads_members_from_zip_and_zip64_directories(tmp_path, gap):
    contents = {
        "first": b"PK\x01\x02" * 9,
        "ünï/empty": b"",
        "last": b"one\ntwo\n\nthree",
    }
    with open(tmp_path / "a b%.zip", "wb") as file:
        # The file is sparse, so the gap uses no disk space.
        file.seek(gap)
        with zipfile.ZipFile(file, "w") as package:
            package.comment = b"PK\x05\x06" + bytes(40)
            for name, content in contents.items():
                package.writestr(name, content)

    with open_random_access(str(tmp_path / "a b%.zip")) as file:
        zip_members = list(members(file))
        assert {
            member.name: file.read_at(member.length, member.start)
            for member in zip_members
        } == contents
        assert (b"PK\x06\x06" in file.read_at(200, file.size() - 200)) == bool(gap)
        for split_bytes in range(1, 16):
            splits = (
                read_member_lines(file, zip_members[-1], offset, offset + split_bytes)
                for offset in range(0, 15, split_bytes)
            )
            assert [line for split in splits for line in split] == [
                b"one",
                b"two",
                b"",
                b"three",
            ]


def test_reads_only_requested_ranges_and_coalesces_nearby_reads():
    class RecordingReader(pa.BufferReader):
        def read_at(self, length, start):
            reads.append((start, length))
            return super().read_at(length, start)

    reads, content = [], bytes(range(256)) * 4000
    byte_ranges = [{"start": start, "length": 10} for start in (5, 5, 20, 900_000)]
    fetched = list(warc_reader._read_ranges(RecordingReader(content), byte_ranges))
    assert fetched == [
        (byte_range["start"], content[byte_range["start"] :][:10])
        for byte_range in byte_ranges
    ]
    assert reads == [(5, 25), (900_000, 10)]


def test_reads_third_party_package_and_reports_corrupt_records(spark, tmp_path):
    plain = record("urn:plain", b"a\r\n\r\nb")
    gzipped = gzip.compress(record("urn:zipped", b"c"))
    corrupted = gzipped[:-6] + bytes(6)
    size = len(gzipped)
    valid_entries = [entry("plain.warc", 0, len(plain)), entry("data.warc.gz", 0, size)]
    invalid_entries = [
        entry("data.warc.gz", size, size),
        entry("plain.warc", 0, len(plain) - 6),
    ]
    invalid_entries += [
        entry("plain.warc", 9, 10**6),
        entry("deflated.warc", 0, len(plain)),
        "no entry\n",
    ]
    (tmp_path / "a b").mkdir()
    with zipfile.ZipFile(tmp_path / "a b/crawl.wacz", "w") as package:
        package.writestr("archive/plain.warc", plain)
        package.writestr("archive/data.warc.gz", gzipped + corrupted)
        package.writestr("archive/deflated.warc", plain, zipfile.ZIP_DEFLATED)
        package.writestr(
            "indexes/a.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in valid_entries),
        )
        package.writestr(
            "indexes/b.cdxj",
            "!meta 0 {}\n" + "".join(invalid_entries),
            zipfile.ZIP_DEFLATED,
        )

    rows = read_records(read_index(find_packages(spark, str(tmp_path)))).collect()
    assert Counter(
        (row.url, row.record_type, row.payload, bool(row.error)) for row in rows
    ) == {
        ("urn:plain", "resource", b"a\r\n\r\nb", False): 1,
        ("urn:zipped", "resource", b"c", False): 1,
        (None, None, None, True): len(invalid_entries),
    }


def test_rejects_package_missing_central_directory_or_index(spark, tmp_path):
    path = tmp_path / "crawl.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/plain.warc", record("urn:plain", b""))
    for expected_error in (" has no index", ": there is no end of a ZIP directory"):
        with pytest.raises(Exception, match=f"crawl.wacz{expected_error}"):
            read_index(find_packages(spark, str(tmp_path)))
        path.write_bytes(path.read_bytes()[:-3])


def test_writes_interoperable_packages_despite_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    htmls = [generate_text(40_000, page_id % 20) for page_id in range(30)]
    fetched_at = datetime(2025, 3, 30, 2, 30)
    pages_df = pages(
        spark,
        (
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, html in enumerate(htmls)
        ),
    )
    pages_df = pages_df.selectExpr(
        "*", f"TIMESTAMP_NTZ '{fetched_at}' AS at", "1 AS digest", "2 AS original"
    )
    flaky_df = pages_df.mapInArrow(fail_first_attempt, pages_df.schema)
    packages_df = write_packages(
        flaky_df, str(tmp_path), package_bytes=200_000, fetched_at="at"
    )

    record_type_counts = Counter()
    for path in collect_sorted_values(packages_df, "package"):
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"]))
                assert resource["hash"] == f"sha256:{digest.hexdigest()}"
            lines, archive = package.read(INDEX).decode().splitlines(), package.read(
                ARCHIVE
            )
        assert lines == sorted(lines) and lines[0].startswith("example,a)/")
        assert len(archive) < 400_000
        for index_entry in (json.loads(line.split(" ", 2)[2]) for line in lines):
            record_bytes = gzip.decompress(
                archive[index_entry["offset"] :][: index_entry["length"]]
            )
            record_type_counts[record_bytes.split(b"\r\n")[1]] += 1
    assert record_type_counts == {b"WARC-Type: response": 20, b"WARC-Type: revisit": 10}

    filtered_index_df = read_index(packages_df, split_bytes=500).filter(
        "url RLIKE '/(3|23|29)$'"
    )
    assert collect_row_counts(
        resolve_revisits(read_records(filtered_index_df), "payload"),
        "url",
        "date",
        "payload",
    ) == {
        ("http://a.example/3", fetched_at, htmls[3].encode()): 1,
        ("http://a.example/23", fetched_at, htmls[3].encode()): 1,
        ("http://a.example/29", fetched_at, None): 1,
    }
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_packages(pages_df, str(tmp_path))


def build_edge_case_pages(sample_path: Path) -> list[tuple]:
    htmls = [
        *pq.read_table(sample_path)["html"].to_pylist(),
        *EDGE_CASE_TEXTS,
        WARC_LIKE_PAYLOAD,
        "é" * 50,
        "e" * 99,
    ]
    htmls += [*htmls[40:], *["hot " * 30] * 60, generate_text(600_000, "long")]
    rows = [(40 - i, URLS[i % len(URLS)], html) for i, html in enumerate(htmls)]
    return rows + [rows[0], rows[-2], rows[-3], (None, None, htmls[1])]


@pytest.mark.parametrize("case", ["broadcast", "shuffled", "empty"])
def test_archived_pages_plan_matches_reference(spark, data_dir, tmp_path, case):
    rows = (
        []
        if case == "empty"
        else build_edge_case_pages(data_dir / "sf0.001/pages.parquet")
    )
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]

    def build_expected_row(page_id: int | None, payload: bytes) -> tuple:
        original_id = min(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        dedup_fields = (
            ("revisit", original_id)
            if len(payload) >= 100 and page_id != original_id
            else ("response", None)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields

    threshold = "-1" if case == "shuffled" else "10m"
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = collect_row_counts(plans.archived_pages(spark, str(tmp_path)))
    assert result == Counter(build_expected_row(*page) for page in payloads)
