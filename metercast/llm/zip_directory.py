"""Locate the members of a ZIP or ZIP64 archive with a few range reads, without extracting them."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 1024**2


class DamagedArchive(ValueError):
    """Raised when an archive or record is corrupt or malformed."""


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: struct.Struct

    def read(self, content: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(content) < offset + self.fields.size or not content.startswith(
            self.signature, offset
        ):
            raise DamagedArchive(f"No ZIP record {self.signature!r} where one is due")
        return self.fields.unpack_from(content, offset)

    def fetch(self, archive: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.read(_read_range(archive, self.fields.size, offset))


# Record layouts from the ZIP specification. Unused fields are skipped as padding.
END_OF_DIRECTORY = _RecordLayout(b"PK\x05\x06", struct.Struct("<12xIIH"))
ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", struct.Struct("<8xQ4x"))
ZIP64_END_OF_DIRECTORY = _RecordLayout(b"PK\x06\x06", struct.Struct("<40xQQ"))
DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", struct.Struct("<10xH4xIIIHHH8xI"))
LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", struct.Struct("<26xHH"))
ZIP64_EXTRA = 0x0001
SEE_ZIP64 = 0xFFFFFFFF
LONGEST_COMMENT = 0xFFFF


class Member(NamedTuple):
    """A ZIP member. `start` and `size` give the byte range of its raw, possibly compressed data in the archive."""

    name: str
    method: int
    checksum: int
    start: int
    size: int


def list_members(archive: pa.NativeFile) -> list[Member]:
    directory = _read_range(archive, *_directory_range(archive))
    members = []
    offset = 0
    while offset < len(directory):
        (
            method,
            checksum,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = DIRECTORY_ENTRY.read(directory, offset)
        offset += DIRECTORY_ENTRY.fields.size
        name = directory[offset : offset + name_len].decode(errors="replace")
        extra = directory[offset + name_len :][:extra_len]
        offset += name_len + extra_len + comment_len
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], extra
        )
        # The name and extra field lengths in the local header can differ from those in the central directory.
        start = (
            header_offset
            + LOCAL_HEADER.fields.size
            + sum(LOCAL_HEADER.fetch(archive, header_offset))
        )
        if start + size > archive.size():
            raise DamagedArchive(f"{name} reaches beyond the end of the file")
        members.append(Member(name, method, checksum, start, size))
    return members


def open_member(archive: pa.NativeFile, member: Member) -> io.BufferedReader:
    """Open a stored or deflated member as a stream. A checksum mismatch raises an error at the end of the stream."""
    if member.method not in (STORED, DEFLATED):
        raise DamagedArchive(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    return io.BufferedReader(_ChunkStream(_chunks(archive, member)))


def _read_range(archive: pa.NativeFile, size: int, offset: int) -> bytes:
    if offset + size > archive.size():
        raise DamagedArchive("The directory points beyond the end of the file")
    return archive.read_at(size, offset)


def _directory_range(archive: pa.NativeFile) -> tuple[int, ...]:
    """Return the size and start offset of the central directory."""
    tail_len = min(
        archive.size(),
        ZIP64_LOCATOR.fields.size + END_OF_DIRECTORY.fields.size + LONGEST_COMMENT,
    )
    tail = archive.read_at(tail_len, archive.size() - tail_len)
    max_offset = offset = tail_len - END_OF_DIRECTORY.fields.size
    # The signature can also appear in the archive comment, so accept only a record whose comment ends at EOF.
    while (
        offset := tail.rfind(END_OF_DIRECTORY.signature, 0, max(offset + 4, 0))
    ) >= 0:
        size, start, comment_len = END_OF_DIRECTORY.read(tail, offset)
        if offset + comment_len == max_offset:
            locator_offset = offset - ZIP64_LOCATOR.fields.size
            if locator_offset < 0 or not tail.startswith(
                ZIP64_LOCATOR.signature, locator_offset
            ):
                return size, start
            return ZIP64_END_OF_DIRECTORY.fetch(
                archive, *ZIP64_LOCATOR.read(tail, locator_offset)
            )
        offset -= 1
    raise DamagedArchive("The file does not end with a ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the 64-bit values from the ZIP64 extra field."""
    if SEE_ZIP64 not in values:
        return values
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == ZIP64_EXTRA and 8 * values.count(SEE_ZIP64) <= size <= len(extra) - 4:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [
                next(zip64_values) if value == SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    raise DamagedArchive("A directory entry lacks its ZIP64 field")


def _chunks(archive: pa.NativeFile, member: Member) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    checksum = 0
    end = member.start + member.size
    for offset in range(member.start, end, READ_BYTES):
        raw = archive.read_at(min(READ_BYTES, end - offset), offset)
        while chunk := (
            decompressor.decompress(raw, READ_BYTES)
            if member.method == DEFLATED
            else raw
        ):
            checksum = zlib.crc32(chunk, checksum)
            raw = decompressor.unconsumed_tail
            yield chunk
    if checksum != member.checksum:
        raise DamagedArchive(f"{member.name} does not match its checksum")


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._rest = pending[:size], pending[size:]
        return size
