"""Random access to members of ZIP archives that are stored without compression.

The reader works on any seekable stream. It reads the directory at the end of the archive, with its
ZIP64 extension where sizes need one, and then only the byte ranges that are asked for.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from io import RawIOBase
from typing import BinaryIO

_END, _END64_LOCATOR, _END64 = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06"
_CENTRAL, _LOCAL, _DESCRIPTOR = b"PK\x01\x02", b"PK\x03\x04", b"PK\x07\x08"
_SIZES_FOLLOW = 0x0808  # sizes come after the data; names are UTF-8
_DATE_1980 = 0x21


class BadArchive(ValueError):
    """The stream is not a readable ZIP archive, or a range lies outside its member."""


@dataclass(frozen=True)
class Member:
    name: str
    size: int
    crc32: int
    header_offset: int
    stored: bool


class StoredArchive:
    """The members of a ZIP archive, read by range."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.members = {m.name: m for m in self._directory()}
        self._starts: dict[str, int] = {}

    def _at(self, offset: int, size: int) -> bytes:
        self.stream.seek(offset)
        data = self.stream.read(size)
        if len(data) != size:
            raise BadArchive("the archive ends early")
        return data

    def _directory(self) -> list[Member]:
        length = self.stream.seek(0, 2)
        tail_at = max(0, length - 22 - 0xFFFF)
        tail = self._at(tail_at, length - tail_at)
        found = tail.rfind(_END)
        while found >= 0 and found + 22 + int.from_bytes(tail[found + 20 : found + 22], "little") != len(tail):
            found = tail.rfind(_END, 0, found)  # the signature's bytes occur in the comment
        if found < 0:
            raise BadArchive("no end of central directory")
        count, size, offset = struct.unpack_from("<HII", tail, found + 10)
        if tail_at + found >= 20 and (locator := self._at(tail_at + found - 20, 20))[:4] == _END64_LOCATOR:
            record = self._at(struct.unpack_from("<Q", locator, 8)[0], 56)
            if record[:4] != _END64:
                raise BadArchive("no ZIP64 end of central directory where the locator points")
            count, size, offset = struct.unpack_from("<QQQ", record, 32)
        directory, at, members = self._at(offset, size), 0, []
        for _ in range(count):
            if directory[at : at + 4] != _CENTRAL:
                raise BadArchive("damaged central directory")
            flags, method = struct.unpack_from("<HH", directory, at + 8)
            crc, packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIIHHH", directory, at + 16)
            (header,) = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
            extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
            full, packed, header = self._wide(extra, full, packed, header)
            members.append(Member(name, full, crc, header, method == 0))
            at += 46 + n_name + n_extra + n_comment
        return members

    @staticmethod
    def _wide(extra: bytes, *values: int) -> list[int]:
        """Replace values of all ones by the 64-bit ones of the ZIP64 extra field, in their order."""
        at, wide = 0, b""
        while at + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = extra[at + 4 : at + 4 + n]
            at += 4 + n
        out = []
        for value in values:
            if value == 0xFFFFFFFF and len(wide) >= 8:
                value, wide = int.from_bytes(wide[:8], "little"), wide[8:]
            out.append(value)
        return out

    def read(self, name: str, offset: int = 0, size: int | None = None) -> bytes:
        """``size`` bytes of a stored member from ``offset`` on; the rest of it by default."""
        member = self.members[name]
        size = member.size - offset if size is None else size
        if not member.stored:
            raise BadArchive(f"{name} is compressed")
        if offset < 0 or size < 0 or offset + size > member.size:
            raise BadArchive(f"range outside {name}")
        if name not in self._starts:
            header = self._at(member.header_offset, 30)
            if header[:4] != _LOCAL:
                raise BadArchive(f"no local header for {name}")
            self._starts[name] = member.header_offset + 30 + sum(struct.unpack_from("<HH", header, 26))
        return self._at(self._starts[name] + offset, size)


    def open(self, name: str) -> RawIOBase:
        """A stored member as a stream, which reads only what is asked for."""
        return _MemberStream(self, name)


class _MemberStream(RawIOBase):
    def __init__(self, archive: StoredArchive, name: str):
        self.archive, self.name, self.at = archive, name, 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.archive.read(self.name, self.at, min(len(buffer), self.archive.members[self.name].size - self.at))
        buffer[: len(data)] = data
        self.at += len(data)
        return len(data)


class StoredArchiveWriter:
    """Produces a ZIP archive of stored members piece by piece, without seeking back."""

    def __init__(self):
        self.written = 0
        self.members: list[tuple[bytes, int, int, int]] = []

    def _out(self, data: bytes) -> bytes:
        self.written += len(data)
        return data

    def begin(self, name: str) -> bytes:
        self.name, self.crc, self.header_offset = name.encode(), 0, self.written
        header = struct.pack("<4sHHHHHIIIHH", _LOCAL, 20, _SIZES_FOLLOW, 0, 0, _DATE_1980, 0, 0, 0, len(self.name), 0)
        self.begun = self.written + len(header) + len(self.name)
        return self._out(header + self.name)

    def add(self, data: bytes) -> bytes:
        self.crc = zlib.crc32(data, self.crc)
        return self._out(data)

    def end(self) -> bytes:
        size = self.written - self.begun
        self.members.append((self.name, self.crc, size, self.header_offset))
        return self._out(struct.pack("<4sIII", _DESCRIPTOR, self.crc, size, size))

    def directory(self, comment: bytes = b"") -> bytes:
        start = self.written
        entries = b"".join(
            struct.pack("<4sHHHHHHIIIHHHHHII", _CENTRAL, 20, 20, _SIZES_FOLLOW, 0, 0, _DATE_1980, crc, size, size, len(name), 0, 0, 0, 0, 0, at) + name
            for name, crc, size, at in self.members
        )
        n = len(self.members)
        return self._out(entries + struct.pack("<4sHHHHIIH", _END, 0, 0, n, n, len(entries), start, len(comment)) + comment)
