"""Pack files of independently compressed members, written in a single pass and read by byte range.

Spark's built-in writers and readers do not expose offsets or range reads, so tasks use Arrow file systems, which
support local and mounted folders, S3, GCS and HDFS.
"""

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyarrow import fs

_GZIP_WBITS = 31


def resolve_folder(folder: str) -> str:
    """Return an absolute path or Arrow-compatible URI that resolves identically on every executor."""
    return (
        re.sub(r"^s3[an]:", "s3:", folder)
        if urlsplit(folder).scheme
        else os.path.abspath(folder)
    )


def compress_gzip_member(data: bytes) -> bytes:
    """Compress ``data`` into one gzip member. Concatenated members form a valid gzip file."""
    return zlib.compress(data, wbits=_GZIP_WBITS)


class Packs:
    """Task-side reader and writer for the pack files in a folder. Use as a context manager."""

    def __init__(self, folder: str):
        self._fs, self._root = fs.FileSystem.from_uri(folder)
        self._name, self._file = None, None

    def __enter__(self) -> "Packs":
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def write(self, suffix: str, chunks: Iterable[bytes]) -> str:
        """Write ``chunks`` to a single file and return its name.

        The file is published atomically and named by its content hash. Task retries are therefore idempotent
        and can never change a file that an index already references.
        """
        self._fs.create_dir(self._root)
        temp_path = f"{self._root}/.draft-{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        with self._fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
                digest.update(chunk)
        name = digest.hexdigest()[:32] + suffix
        self._fs.move(temp_path, f"{self._root}/{name}")
        return name

    def read(self, name: str) -> bytes:
        """Read an entire file without decompressing it."""
        with self._fs.open_input_stream(
            f"{self._root}/{name}", compression=None
        ) as stream:
            return stream.read()

    def member(self, name: str, offset: int, length: int) -> bytes:
        """Read one member by byte range and decompress it. The file stays open for subsequent reads."""
        if name != self._name:
            self._close()
            self._name, self._file = name, self._fs.open_input_file(
                f"{self._root}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
