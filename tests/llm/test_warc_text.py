"""Decoding archived responses. All pages, headers and damage here are made up for the tests."""

import gzip
import zlib

import pyarrow as pa
import pytest

from tests.comparing import collect_row_counts
from tests.llm.corpus import generate_text, table
from tideload.llm.warc_text import text_of, with_text

PAGE = f"<p>Grüße, “œuvre”</p>{generate_text(5_000, 'page')}"


def chunked(body: bytes) -> bytes:
    chunks = [body[offset : offset + 999] for offset in range(0, len(body), 999)]
    return b"".join(
        b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


HTTP_ENCODERS = {
    "chunked": chunked,
    "GZIP": gzip.compress,
    "deflate": zlib.compress,
    "identity, deflate": lambda body: zlib.compress(body, wbits=-15),
    "br": lambda body: pa.compress(body, "brotli", asbytes=True),
    "zstd": lambda body: pa.compress(body, "zstd", asbytes=True),
    "deflate, x-gzip,chunked": lambda body: chunked(gzip.compress(zlib.compress(body))),
}


@pytest.mark.parametrize("codings", HTTP_ENCODERS)
def test_decodes_http_encodings_and_rejects_truncated_body(codings):
    body = HTTP_ENCODERS[codings](PAGE.encode())
    assert text_of(body, codings, "") == (PAGE, "utf-8", None)
    text, _, error = text_of(body[: len(body) // 2], codings, "")
    assert text is None and error


@pytest.mark.parametrize("codings", [*HTTP_ENCODERS][1:])
def test_rejects_body_exceeding_decompression_ratio_limit(codings):
    body = HTTP_ENCODERS[codings](b" " * (1 << 20))
    assert "grows over" in text_of(body, codings, "")[2]
    assert len(text_of(body, codings, "", (1 << 20) // len(body) + 1)[0]) == 1 << 20


@pytest.mark.parametrize(
    ("text", "written_in", "content_type"),
    [
        ("“é”", "cp1252", "text/html; Charset=ISO-8859-1"),
        ("<meta charset='koi8-r'>привет", "koi8-r", "text/html; charset=unheard-of"),
        (
            "<meta charset='koi8-r'>привет",
            "cp1251",
            'text/html; charset="windows-1251"',
        ),
        ("日本語", "utf-16", "text/html; charset=shift_jis"),
        ("日本語", "utf-8-sig", ""),
        ("é", "utf-8", "text/html; charset=zlib"),
        ("+2AA-", "utf-8", "text/html; charset=utf-7"),
    ],
)
def test_selects_highest_priority_supported_charset(text, written_in, content_type):
    assert text_of(text.encode(written_in), "", content_type) == (
        text,
        written_in,
        None,
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_with_text_adds_decoded_text_or_error(spark, copies):
    chunked_gzip_headers = (
        "HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\nContent-Encoding: gzip"
    )
    cases = {
        (chunked(gzip.compress(PAGE.encode())), chunked_gzip_headers): (PAGE, None),
        (b"<p>joined", "Transfer-Encoding: chunked"): ("<p>joined", None),
        (b"\xe9", "Content-Type: text/plain; charset=latin1"): ("é", None),
        (b"\xe9", None): ("�", None),
        (b"x", "Content-Encoding: lzw"): (None, "lzw: this coding is unknown"),
        (b"", chunked_gzip_headers): ("", None),
        (None, None): (None, None),
    }
    schema = "payload binary, http_headers string, text string, body string"
    decoded_df = with_text(
        table(spark, schema, [(*case, "old", "own") for case in cases] * copies)
    )
    assert decoded_df.columns == [
        "payload",
        "http_headers",
        "body",
        "text",
        "charset",
        "text_error",
    ]
    expected = {
        (*text_and_error, "own"): copies for text_and_error in cases.values() if copies
    }
    assert collect_row_counts(decoded_df, "text", "text_error", "body") == expected
