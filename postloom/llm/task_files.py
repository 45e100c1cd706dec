"""Binary file writes and range reads for tasks, in a directory shared by all executors."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class PendingFile:
    """A file being written. Its ``name`` is set once the write completes."""

    def __init__(self, stream: pa.NativeFile):
        self.name = ""
        self.size = 0
        self.digest = hashlib.sha1()
        self._stream = stream

    def append(self, data: bytes) -> tuple[int, int]:
        """Write bytes, and return their offset and length."""
        self._stream.write(data)
        self.digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)


class SharedFolder:
    """A directory at a URI that PyArrow can open: a mounted file system, HDFS or object store."""

    def __init__(self, uri: str):
        self._files, self._path = FileSystem.from_uri(quote(uri, safe=":/@"))

    @contextmanager
    def create(self, prefix: str, suffix: str) -> Iterator[PendingFile]:
        """Write to a hidden temporary file, then rename it using its content hash.

        A failed task leaves no visible partial file, and a retry or concurrent speculative attempt
        cannot change the content stored under a name.
        """
        self._files.create_dir(self._path)
        temp_path = f"{self._path}/.{uuid.uuid4().hex}.open"
        with self._files.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            yield (file := PendingFile(stream))
        file.name = f"{prefix}-{file.digest.hexdigest()[:20]}{suffix}"
        self._files.move(temp_path, f"{self._path}/{file.name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access with ``read_at``."""
        return self._files.open_input_file(f"{self._path}/{name}")
