"""Executor-side access to files under a root folder, on any file system that Arrow supports."""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs

LISTING_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("n_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
    ]
)
WRITE_RESULT_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("n_bytes", pa.int64()), ("sha256", pa.string())]
)

_CHUNK_BYTES = 1 << 20
_LISTING_BATCH_ROWS = 10_000


class Folder:
    """Lists, reads and writes files by their path relative to ``uri``. Connects lazily on first use."""

    def __init__(self, uri: str) -> None:
        self._uri = uri
        self._connection: tuple[fs.FileSystem, str] | None = None

    def list(
        self, folder: str, recursive: bool, batch_rows: int = _LISTING_BATCH_ROWS
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``LISTING_SCHEMA`` batches of all files in ``folder``, if it exists, including hidden and empty ones."""
        files = self._files_in(self._resolve(folder), recursive)
        while batch := list(islice(files, batch_rows)):
            paths, sizes, mtimes_ns = zip(*batch)
            relative_paths = [path.removeprefix(f"{self._base}/") for path in paths]
            yield pa.record_batch(
                [relative_paths, sizes, [mtime_ns // 1000 for mtime_ns in mtimes_ns]],
                LISTING_SCHEMA,
            )

    def size(self, file_path: str) -> int | None:
        """Return the file size in bytes, or None if there is no such file."""
        info = self._filesystem.get_file_info(self._resolve(file_path))
        return info.size if info.is_file else None

    def receipt(self, file_path: str) -> dict[str, object]:
        """Read a file and return its path, size and SHA-256 checksum as a ``WRITE_RESULT_SCHEMA`` record."""
        digest, n_bytes = hashlib.sha256(), 0
        for chunk in self.read(file_path):
            digest.update(chunk)
            n_bytes += len(chunk)
        return {
            "file_path": file_path,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
        }

    def read(self, file_path: str) -> Iterator[bytes]:
        """Yield a file's contents in chunks."""
        with self._filesystem.open_input_file(self._resolve(file_path)) as file:
            n_bytes = file.size()
            # Arrow allocates the full requested size and then shrinks the buffer. Requesting more than the remaining
            # bytes would fragment the heap, making worker memory grow with the number of files read.
            while chunk := file.read(min(n_bytes - file.tell(), _CHUNK_BYTES)):
                yield chunk

    def write(
        self, file_path: str, chunks: Iterable[bytes | pa.Buffer]
    ) -> dict[str, object]:
        """Write a file atomically, read it back to verify its checksum, and return its ``WRITE_RESULT_SCHEMA`` record.

        The write is idempotent for retried or speculative tasks, and readers never see a partial file.
        """
        target = self._resolve(file_path)
        # Object stores expose an object only once it is complete; file systems need a temp file and an atomic rename.
        needs_rename = self._filesystem.type_name in ("local", "hdfs")
        write_path = (
            f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.draft"
            if needs_rename
            else target
        )
        if needs_rename:
            self._filesystem.create_dir(posixpath.dirname(target))
        expected_digest = hashlib.sha256()
        with self._filesystem.open_output_stream(
            write_path, compression=None
        ) as stream:
            for chunk in chunks:
                expected_digest.update(chunk)
                stream.write(chunk)
        if needs_rename:
            self._filesystem.move(write_path, target)

        result = self.receipt(file_path)
        if result["sha256"] != expected_digest.hexdigest():
            raise OSError(f"{target} does not hold what was written to it.")
        return result

    @property
    def _filesystem(self) -> fs.FileSystem:
        return self._connect()[0]

    @property
    def _base(self) -> str:
        return self._connect()[1].rstrip("/")

    def _connect(self) -> tuple[fs.FileSystem, str]:
        self._connection = self._connection or fs.FileSystem.from_uri(self._uri)
        return self._connection

    def _files_in(self, folder: str, recursive: bool) -> Iterator[tuple[str, int, int]]:
        """Yield each file's path, size and mtime. Arrow lists folders eagerly; local folders are scanned lazily."""
        if self._filesystem.type_name != "local":
            for info in self._filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            ):
                if info.is_file:
                    yield info.path, info.size, info.mtime_ns
                elif recursive:
                    yield from self._files_in(info.path, recursive)
        elif os.path.isdir(folder):
            with os.scandir(folder) as entries:
                for entry in entries:
                    # A concurrent writer may rename its temp file during the scan.
                    with suppress(FileNotFoundError):
                        if entry.is_file():
                            yield entry.path, entry.stat().st_size, entry.stat().st_mtime_ns
                        elif recursive:
                            yield from self._files_in(entry.path, recursive)

    def _resolve(self, file_path: str) -> str:
        if ".." in file_path.split("/"):
            raise ValueError(f"{file_path!r} leads out of {self._base}.")
        return f"{self._base}/{file_path}".rstrip("/")
