"""Multi-member gzip files, which tasks write once and read by byte range.

Folders are given as URIs that ``pyarrow.fs`` can open.
"""

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple, Self

import pyarrow as pa
from pyarrow import fs

GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3

READ_BYTES = 2**18


class MemberLocation(NamedTuple):
    """Location of a gzip member: the file name relative to its folder, and the byte range."""

    file: str
    offset: int
    length: int


class MemberWriter:
    """Writes gzip members to a new file, which has an ``.open`` suffix until it is complete.

    Each attempt generates a unique file name, so a retried task never overwrites another's file.
    Only the locations reported by a successful attempt are ever read.
    """

    def __init__(self, folder: str, suffix: str):
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.n_bytes = 0
        self._system, path = _resolve_filesystem(folder)
        self._path = f"{path}/{self.name}"
        self._system.create_dir(path)
        self._stream = self._system.open_output_stream(
            f"{self._path}.open", None, 2**20
        )

    def append(self, content: bytes) -> MemberLocation:
        length = self._stream.write(
            zlib.compress(content, COMPRESSION_LEVEL, GZIP_WBITS)
        )
        self.n_bytes += length
        return MemberLocation(self.name, self.n_bytes - length, length)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_exc_info: object) -> None:
        self._stream.close()
        if exc_type is None:
            self._system.move(f"{self._path}.open", self._path)


class MemberReader:
    """Reads gzip members from the files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._name = None
        self._file = pa.BufferReader(b"")

    def read(self, location: MemberLocation) -> bytes:
        compressed = self._opened(location.file).read_at(
            location.length, location.offset
        )
        return zlib.decompress(compressed, GZIP_WBITS)

    def scan(self, name: str) -> Iterator[tuple[MemberLocation, bytes]]:
        """Yield each member's location and content. Raise ``EOFError`` if the file is truncated."""
        file, start = self._opened(name), 0
        chunk = file.read_at(READ_BYTES, 0)
        while chunk:
            decompressor = zlib.decompressobj(GZIP_WBITS)
            end = start + len(chunk)
            parts = [decompressor.decompress(chunk)]
            while not decompressor.eof:
                if not (chunk := file.read_at(READ_BYTES, end)):
                    raise EOFError(f"{name} ends inside the member at byte {start}")
                parts.append(decompressor.decompress(chunk))
                end += len(chunk)
            end -= len(decompressor.unused_data)
            yield MemberLocation(name, start, end - start), b"".join(parts)
            start = end
            chunk = decompressor.unused_data or file.read_at(READ_BYTES, end)

    def _opened(self, name: str) -> pa.NativeFile:
        if name != self._name:
            self._file.close()
            self._file, self._name = (
                self._system.open_input_file(f"{self._folder}/{name}"),
                name,
            )
        return self._file

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._file.close()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
