"""Directory operations and atomic writes on Hadoop file systems."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A file system path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default scheme and host if omitted."""
        return self._files.makeQualified(self._path).toUri().toString()

    def is_local(self) -> bool:
        """Return whether the path is on the local file system rather than in HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has_data(self) -> bool:
        """Return whether the directory contains anything other than markers such as ``_SUCCESS``."""
        return any(
            not entry.getPath().getName().startswith("_")
            for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        with closing(self._files.open(self._path)) as file:
            return file.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file at the path."""
        staging = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        )
        with closing(self._files.create(staging._path)) as file:
            file.write(text.encode())
        self._rename(staging)

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a staging subdirectory that Spark's readers ignore. Uncommitted contents are deleted on exit."""
        staging = self / f"_drafts/{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            self._files.delete(staging._path, True)

    def adopt(self, staging: "Folder", name: str) -> None:
        """Commit ``staging`` as the entry ``name`` with a single rename, unless that entry already exists."""
        target = self / name
        if target.exists():
            return
        self.create()
        target._rename(staging)

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create the entry ``name`` using ``write_fn``, unless it already exists."""
        if not (self / name).exists():
            with self.draft() as staging:
                write_fn(staging.path)
                self.adopt(staging, name)

    def _rename(self, source: "Folder") -> None:
        if not self._files.rename(source._path, self._path):
            raise OSError(f"could not rename {source.path} to {self.path}")
