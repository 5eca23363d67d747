"""Finding records without an index. All pages, addresses and damage are made up for the tests."""

import gzip
import random
import zipfile
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.comparing import collect_row_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_warc import WARC_LIKE_PAYLOAD, URLS, pages, record
from tideload.llm.warc_reader import find_packages, read_index, read_records
from tideload.llm.warc_scan import Archive, scan_archives
from tideload.llm.warc_writer import write_packages
from tideload.llm.zip_directory import DEFLATED, READ_BYTES, STORED, Member

PARAMETRIZE_COMPRESSION = pytest.mark.parametrize(
    "framed", [bytes, gzip.compress], ids=["plain", "gzipped"]
)


def read_archive_records(
    content: bytes, compression_method: int = STORED
) -> list[tuple]:
    member = Member("archive/a.warc", compression_method, 3, len(content), len(content))
    return list(
        Archive(pa.BufferReader(b"PK!" + content + b"WARC/1.1"), member).records()
    )


@PARAMETRIZE_COMPRESSION
def test_finds_records_of_any_size_and_ignores_nested_records(framed):
    nested = record("urn:nested", b"x")
    sizes = (0, 1, READ_BYTES - 300, 7, 3 * READ_BYTES, 5)
    bodies = [*map(random.Random(1).randbytes, sizes), nested, gzip.compress(nested)]
    records = [framed(record("urn:a", body)) for body in (*bodies, bytes(9 << 20))]
    lengths = list(map(len, records))
    byte_ranges = [
        scanned_record[:2] for scanned_record in read_archive_records(b"".join(records))
    ]
    assert byte_ranges == list(zip(accumulate(lengths, initial=0), lengths))


@PARAMETRIZE_COMPRESSION
def test_reports_truncated_final_record(framed):
    first, last = (
        framed(record(url, b"some body")) for url in ("urn:first", "urn:last")
    )
    for truncated_length in range(1, len(last) - 4):
        records = read_archive_records(first + last[:truncated_length])
        assert [(offset, header is None) for offset, _, header in records] == [
            (0, False),
            (len(first), True),
        ]


def test_corrupt_byte_does_not_affect_other_gzipped_records():
    first, middle, last = (
        gzip.compress(record(f"urn:{n}", b"body"), mtime=0) for n in range(3)
    )
    for i in range(len(middle)):
        corrupted = middle[:i] + bytes([middle[i] ^ 0xFF]) + middle[i + 1 :]
        offsets = [
            offset for offset, _, _ in read_archive_records(first + corrupted + last)
        ]
        assert offsets == [0, len(first), len(first + middle)]


def test_rejects_whole_archive_compression():
    content = record("urn:a", b"") * 2
    for args in ((gzip.compress(content), STORED), (content, DEFLATED)):
        with pytest.raises(ValueError, match="compressed as a whole"):
            read_archive_records(*args)


@pytest.mark.parametrize("copies", [0, 2])
def test_scan_matches_written_index(spark, tmp_path, copies):
    htmls = [
        *EDGE_CASE_TEXTS,
        WARC_LIKE_PAYLOAD,
        generate_text(100_000, "long"),
    ] * copies
    rows = [
        (page_id, URLS[page_id % len(URLS)], html) for page_id, html in enumerate(htmls)
    ]
    packages_df = write_packages(pages(spark, rows), str(tmp_path))
    scanned_counts = collect_row_counts(scan_archives(packages_df.union(packages_df)))
    assert scanned_counts == collect_row_counts(
        read_index(packages_df)
    ) and scanned_counts.total() == len(rows)


def test_recovers_valid_records_from_corrupt_unindexed_package(spark, tmp_path):
    plain = record("urn:plain", b"a\r\n\r\nb")
    gzipped = gzip.compress(record("urn:zipped", b"c"))
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        package.mkdir("archive")
        package.writestr("archive/empty.warc", b"")
        package.writestr("archive/plain.warc", plain + b"litter" + plain)
        package.writestr("archive/data.warc.gz", gzipped[:-6] + bytes(6) + gzipped)

    rows = read_records(scan_archives(find_packages(spark, str(tmp_path)))).collect()
    assert Counter((row.url, row.payload, bool(row.error)) for row in rows) == {
        ("urn:plain", b"a\r\n\r\nb", False): 2,
        ("urn:zipped", b"c", False): 1,
        (None, None, True): 2,
    }
