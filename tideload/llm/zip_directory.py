"""List and partially read the members of a ZIP or ZIP64 archive using only range reads."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 20

# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
END = b"PK\x05\x06", struct.Struct("<4x H 6x I I H")
ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8x Q 4x")
ZIP64_END = b"PK\x06\x06", struct.Struct("<16x I 20x Q Q")
CENTRAL_ENTRY = b"PK\x01\x02", struct.Struct("<8x H H 8x I I H H H 8x I")
LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26x H H")
MAX_COMMENT_BYTES = 0xFFFF
IN_ZIP64_FIELD, ZIP64_TAG = 0xFFFFFFFF, 1
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11


class Member(NamedTuple):
    """A ZIP member with data offset ``start``, compressed ``length`` and uncompressed ``size``."""

    name: str
    method: int
    start: int
    length: int
    size: int


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    uri = path if ":/" in path else f"file:{os.path.abspath(path)}"
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def open_random_access(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield all members by reading the central directory and each local header's fixed fields."""
    dir_size, dir_offset = _find_directory(file)
    directory = file.read_at(dir_size, dir_offset)
    pos = 0
    while pos < dir_size:
        flags, method, compressed_size, size, *lengths, offset = _unpack(
            CENTRAL_ENTRY, directory, pos
        )
        name_pos = pos + CENTRAL_ENTRY[1].size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")

        extra = directory[extra_pos : extra_pos + lengths[1]]
        size, compressed_size, offset = _resolve_zip64_values(
            (size, compressed_size, offset), extra
        )
        fixed_size = LOCAL_HEADER[1].size
        variable_size = sum(_unpack(LOCAL_HEADER, file.read_at(fixed_size, offset)))
        yield Member(
            name, method, offset + fixed_size + variable_size, compressed_size, size
        )


def read_member_lines(
    file: pa.NativeFile, member: Member, start: int, end: int | None
) -> Iterator[bytes]:
    """Yield the lines that start in byte range ``[start, end)``; ``end=None`` reads to the end.

    Only uncompressed (``STORED``) members without a ``.gz`` suffix are splittable.
    """
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    pos = max(start - 1, 0)
    chunks = (
        file.read_at(min(READ_BYTES, member.length - offset), member.start + offset)
        for offset in range(pos, member.length, READ_BYTES)
    )
    chunks = (
        _inflate_chunks(chunks, RAW_DEFLATE) if member.method == DEFLATED else chunks
    )
    for line in _lines(
        _inflate_chunks(chunks, GZIP) if member.name.endswith(".gz") else chunks
    ):
        if end is not None and pos >= end:
            return
        if pos >= start:
            yield line
        pos += len(line) + 1


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    (signature, layout), locator_size = END, ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the archive comment, so check that the comment ends at EOF.
    pos = tail.rfind(signature, 0, max(tail_size - layout.size + len(signature), 0))
    while pos >= 0 and pos + layout.size + _unpack(END, tail, pos)[-1] != tail_size:
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ValueError("there is no end of a ZIP directory")

    disk, dir_size, dir_offset, _ = _unpack(END, tail, pos)
    if pos >= locator_size and tail.startswith(ZIP64_LOCATOR[0], pos - locator_size):
        (zip64_offset,) = _unpack(ZIP64_LOCATOR, tail, pos - locator_size)
        disk, dir_size, dir_offset = _unpack(
            ZIP64_END, file.read_at(ZIP64_END[1].size, zip64_offset)
        )
    if disk or dir_offset + dir_size > file.size():
        raise ValueError("the ZIP directory lies in another file")
    return dir_size, dir_offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with values from the ZIP64 extra field."""
    values64, pos = [], 0
    while pos + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, pos)
        if tag == ZIP64_TAG:
            values64 = list(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
        pos += 4 + length
    return [
        values64.pop(0) if value == IN_ZIP64_FIELD and values64 else value
        for value in values
    ]


def _unpack(
    record: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ValueError(
            f"a ZIP record with the signature {signature!r} is missing or cut short"
        )
    return layout.unpack_from(data, offset)


def _inflate_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk, READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("a compressed member is cut short")


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from complete_lines
    if partial_line:
        yield partial_line
