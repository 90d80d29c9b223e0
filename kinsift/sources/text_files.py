"""Read text files inside tasks through Arrow's file systems.

Spark's text source skips files whose names start with a dot or an underscore, infers compression
from the file extension, and needs all paths on the driver. Delivered files fit none of these rules.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.S
)
_GZIP_MAGIC = b"\x1f\x8b"
_FIRST_READ, _LARGEST_READ = 1 << 16, 1 << 23

# Arrow raises the same exception type for disk failures and for corruption, which isn't retryable.
_CORRUPTION_PATTERN = re.compile("Truncated compressed stream|zlib")


class CorruptFileError(OSError):
    """Raised when a compressed file is truncated or corrupt."""


class Block(NamedTuple):
    """A file split: the lines that start in byte range ``[start, end)``, or to EOF without ``end``."""

    location: str
    is_gzip: bool
    start: int = 0
    end: int | None = None

    def lines(self) -> Iterator[pa.Array]:
        """Yield batches of lines without terminators, replacing invalid UTF-8 with U+FFFD."""
        try:
            for content in self._whole_lines():
                text = (
                    content.decode(errors="replace")
                    .replace("\r\n", "\n")
                    .removesuffix("\n")
                )
                yield pc.split_pattern(pa.array([text]), "\n").values
        except OSError as error:
            error_type = (
                CorruptFileError
                if self.is_gzip and _CORRUPTION_PATTERN.search(str(error))
                else OSError
            )
            raise error_type(f"{self.location}: {error}") from error

    def _whole_lines(self) -> Iterator[bytes]:
        # A line starts in the block if the preceding newline is at offset start - 1 or later.
        offset = max(self.start - 1, 0)
        is_skipping = self.start > 0
        remainder = b""
        for chunk in self._chunks(offset):
            is_last = False
            if self.end is not None:
                final_newline_index = chunk.find(b"\n", max(self.end - 1 - offset, 0))
                offset = offset + len(chunk)
                is_last = final_newline_index >= 0
                chunk = chunk[: final_newline_index + 1] if is_last else chunk
            if is_skipping:
                _, newline, chunk = chunk.partition(b"\n")
                is_skipping = not newline
            complete_lines, newline, remainder = (remainder + chunk).rpartition(b"\n")
            if newline:
                yield complete_lines + newline
            if is_last:
                return
        if remainder:
            yield remainder

    def _chunks(self, offset: int) -> Iterator[bytes]:
        fs, path = get_file_system(self.location)
        with fs.open_input_file(path) as file:
            file.seek(offset)
            stream = pa.CompressedInputStream(file, "gzip") if self.is_gzip else file
            read_size = _FIRST_READ
            while chunk := stream.read(read_size):
                yield chunk
                read_size = min(8 * read_size, _LARGEST_READ)


def probe_file(location: str) -> tuple[Block, int] | None:
    """Return a block covering the whole file and the file size, or None if there is no such file."""
    fs, path = get_file_system(location)
    file_info = fs.get_file_info(path)
    if file_info.type != FileType.File:
        return None
    with fs.open_input_file(path) as file:
        return Block(location, file.read(2) == _GZIP_MAGIC), file_info.size


def resolve_uri(base: str, path: str) -> str:
    """Return the URI of ``path``, resolving a relative path against the folder URI ``base``."""
    uri = _URI.fullmatch(path) or _URI.fullmatch(base)
    absolute_path = (
        uri["path"] if uri.string == path else posixpath.join(uri["path"], path)
    )
    return (
        f"{uri['scheme']}://{uri['authority'] or ''}{posixpath.normpath(absolute_path)}"
    )


def get_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI (not percent-encoded)."""
    uri = _URI.fullmatch(location)
    fs, root = _connect(re.sub("^s3[an]$", "s3", uri["scheme"]), uri["authority"] or "")
    return fs, root.rstrip("/") + uri["path"]


@lru_cache
def _connect(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{scheme}://{authority}/")
