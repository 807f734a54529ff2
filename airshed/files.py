"""File system helpers for any storage that Spark supports. None of them deletes files."""

import io
import re
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_BUFFER_BYTES = 2**20


class StoragePath:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._storage.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file in this directory, failing if the target already exists."""
        source = self._path.suffix(f"/{name}")
        target = self._path.suffix(f"/{new_name}")
        if self._storage.exists(target) or not self._storage.rename(source, target):
            raise OSError(f"Can't rename {name} to {new_name} in {self.uri()}")

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._storage.create(self._path, False).close()


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system (local, HDFS, S3, GCS, Azure) and path, for use on executors."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="/:@")))


def open_in_task(uri: str) -> BinaryIO:
    """Open a file of any size as a seekable stream."""
    filesystem, path = resolve_arrow_filesystem(uri)
    return io.BufferedReader(
        _StorageFileWrapper(filesystem.open_input_file(path)), _BUFFER_BYTES
    )


class StorageError(Exception):
    """A storage read failed. This doesn't imply a corrupt file, so the task must fail and be retried."""


class _StorageFileWrapper(io.RawIOBase):
    """Re-raises read failures as ``StorageError``, because decoders use ``OSError`` for corrupt content."""

    def __init__(self, file: NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
