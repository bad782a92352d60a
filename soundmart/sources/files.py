"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def generate_folder_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


class HadoopPath:
    """A file or folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this folder."""
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read this file as UTF-8 text. Intended for small files."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with `text` as its contents. Never overwrites an existing file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def create_folder(self) -> None:
        """Create this folder, failing if it already exists."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(self.uri)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or folder. Never overwrites an existing target."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def create_temporary(self) -> None:
        """Create this folder and mark it for deletion on application exit. It must not already exist."""
        self.create_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create this folder and delete it when the context exits. It must not already exist."""
        self.create_temporary()
        try:
            yield
        finally:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)
