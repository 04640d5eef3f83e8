"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop file systems, so they support any path that Spark can read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or its entry ``name``, exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def mean_file_size(self, names: Iterable[str]) -> float:
        """Return the mean size in bytes of the files under the given entries."""
        summaries = [self._files.getContentSummary(self._entry(name)) for name in names]
        file_count = sum(summary.getFileCount() for summary in summaries)
        return sum(summary.getLength() for summary in summaries) / max(file_count, 1)

    def read_text(self, name: str) -> str:
        """Read a small file in the folder as UTF-8 text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file in the folder as bytes."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 text file to the folder. Never overwrites an existing file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to the folder. Never overwrites an existing file."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def concatenate(self, name: str, source: Folder, parts: Iterable[str]) -> None:
        """Concatenate the files ``parts`` in ``source`` into a new file of any size."""
        copy_bytes = getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._files.create(self._entry(name), False)) as output_stream:
            for part in parts:
                with closing(source._files.open(source._entry(part))) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES, False)

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class StagingFolder(Folder):
    """A staging folder created by the current run under a random name.

    Staging folders and their contents are the only data that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "_draft"):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self._parent = str(parent).rstrip("/")
        super().__init__(spark, f"{self._parent}/{self.name}")
        self._files.mkdirs(self._location)

    def publish_as(self, name: str) -> bool:
        """Atomically rename the staging folder, which must not be empty, to its final name.

        If concurrent writers race for the same name, exactly one succeeds. The others get ``False``
        and their staging folders are deleted.
        """
        target = self._new_path(f"{self._parent}/{name}")
        if self._files.exists(target) or not self._files.rename(self._location, target):
            self.discard()
            if not self._files.exists(target):
                raise OSError(f"could not rename {self.path} to {name}")
            return False
        # If the target was created concurrently, the rename nests the staging folder inside it.
        nested_path = self._new_path(target, self.name)
        if self._files.exists(nested_path):
            self._files.delete(nested_path, True)
            return False
        return True

    def discard(self, name: str = ".") -> None:
        """Recursively delete the staging folder, or only its entry ``name``."""
        self._files.delete(self._entry(name), True)

    def discard_at_exit(self) -> None:
        """Delete the staging folder when the Spark application exits."""
        self._files.deleteOnExit(self._location)

    @contextmanager
    def discarded_on_error(self) -> Iterator[StagingFolder]:
        """Delete the staging folder if the block raises an exception."""
        try:
            yield self
        except Exception:
            self.discard()
            raise
