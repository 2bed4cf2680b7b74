"""Locate and stream ZIP members using range reads, with ZIP64 support for files over 4 GB."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE, GZIP = -15, 31

_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_TAG = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A ZIP member stored as ``size`` bytes at offset ``start``. ``crc`` is the checksum of the uncompressed data."""

    name: str
    method: int
    start: int
    size: int
    crc: int


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("its ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.fields(file.read_at(self.size, offset))


# ZIP record signatures and struct formats. Only the fields needed here are unpacked.
_EOCD = _RecordLayout(
    b"PK\x05\x06", "<12xLLH"
)  # directory size and offset, comment length
_ZIP64_EOCD_LOCATOR = _RecordLayout(
    b"PK\x06\x07", "<8xQ4x"
)  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40xQQ")  # directory size and offset
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(
    b"PK\x01\x02", "<8xHH4xLLLHHH8xL"
)  # flags, method, CRC, two sizes, three lengths, offset
_LOCAL_FILE_HEADER = _RecordLayout(
    b"PK\x03\x04", "<26xHH"
)  # lengths of name and extra field
_EXTRA_FIELD_HEADER = _RecordLayout(b"", "<HH")  # tag, length


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's size and offset. A trailing comment may contain a false EOCD signature."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(0, len(tail) - _EOCD.size + len(_EOCD.signature))
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_length = _EOCD.fields(tail, pos)
        if pos + _EOCD.size + comment_length == len(tail):
            locator_pos = pos - _ZIP64_EOCD_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(
                _ZIP64_EOCD_LOCATOR.signature, locator_pos
            ):
                return _ZIP64_EOCD.read(
                    file, *_ZIP64_EOCD_LOCATOR.fields(tail, locator_pos)
                )
            return size, offset
    raise ValueError("it is not a complete ZIP file")


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field, in order."""
    pos = 0
    while _ZIP64_SENTINEL in values:
        tag, length = _EXTRA_FIELD_HEADER.fields(extra, pos)
        pos += _EXTRA_FIELD_HEADER.size
        if tag == _ZIP64_TAG:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += length
    return list(values)


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield all members, reading only the end of the file, the central directory and the local file headers."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        (
            flags,
            method,
            crc,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _CENTRAL_DIRECTORY_HEADER.fields(directory, pos)
        pos += _CENTRAL_DIRECTORY_HEADER.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, size, header_offset = _resolve_zip64_values(
            directory[pos + name_len : pos + name_len + extra_len],
            uncompressed_size,
            size,
            header_offset,
        )
        pos += name_len + extra_len + comment_len
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        start = (
            header_offset
            + _LOCAL_FILE_HEADER.size
            + sum(_LOCAL_FILE_HEADER.read(file, header_offset))
        )
        yield ZipMember(name, method, start, size, crc)


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("compressed data is cut short")


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's contents in chunks of bounded size, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    end = member.start + member.size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(member.start, end, _CHUNK_BYTES)
    )
    crc = 0
    for chunk in inflate(chunks, RAW_DEFLATE) if member.method == DEFLATED else chunks:
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} is damaged")
