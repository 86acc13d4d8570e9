"""Find stored members of a ZIP archive from its directory, without unpacking anything.

Only the end of the file and the central directory are read, so members of an
archive of any size can be read by byte range.  ZIP64 records are followed where
a field of the short records overflows.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

from pyarrow import NativeFile

_END = struct.Struct("<4s4H2LH")
_LOCATOR = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")

STORED = 0


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int  # bytes as they lie in the archive
    header: int  # offset of the local header


def _directory(source: NativeFile) -> tuple[int, int, int]:
    """Offset, length and entry count of the central directory."""
    size = source.size()
    tail_at = max(0, size - _END.size - 0xFFFF - _LOCATOR.size)  # a comment may follow the end record
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive")
    *_, count, length, offset, _ = _END.unpack_from(tail, end)
    locator = end - _LOCATOR.size
    if locator >= 0 and tail[locator : locator + 4] == b"PK\6\7":
        _, _, at, _ = _LOCATOR.unpack_from(tail, locator)
        *_, count, length, offset = _END64.unpack(source.read_at(_END64.size, at))
    return offset, length, count


def members(source: NativeFile) -> list[Member]:
    """All members that the central directory lists."""
    offset, length, count = _directory(source)
    directory = source.read_at(length, offset)
    found, at = [], 0
    for _ in range(count):
        e = _ENTRY.unpack_from(directory, at)
        if e[0] != b"PK\1\2":
            raise ValueError("damaged central directory")
        method, packed, full, header = e[4], e[8], e[9], e[16]
        name_end = at + _ENTRY.size + e[10]
        name = directory[at + _ENTRY.size : name_end].decode("utf-8" if e[3] & 0x800 else "cp437")
        extra = directory[name_end : name_end + e[11]]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # ZIP64: 64-bit forms of just those fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                _, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n :]
        found.append(Member(name, method, packed, header))
        at = name_end + e[11] + e[12]
    return found


def data_offset(source: NativeFile, member: Member) -> int:
    """Where a member's bytes begin; its local header may differ in length from the directory's entry."""
    local = _LOCAL.unpack(source.read_at(_LOCAL.size, member.header))
    return member.header + _LOCAL.size + local[9] + local[10]
