"""Directory listings and small marker files on any Hadoop-compatible file system."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory identified by a Hadoop URI. The directory need not exist yet."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_subfolders: list[str] = []

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, non-recursively."""
        return sorted(entry.getPath().getName() for entry in self._entries(subfolder))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs matching a glob pattern, without listing directories that cannot match."""
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus(self._child(pattern)) or []
        ]

    def files(self) -> list[tuple[str, datetime]]:
        """List file names and modification times non-recursively, including hidden files that Spark's readers skip."""
        return [
            (
                entry.getPath().getName(),
                datetime.fromtimestamp(entry.getModificationTime() / 1000, UTC),
            )
            for entry in self._entries("")
            if entry.isFile()
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        target_path = self._child(name)
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        if self._files.exists(target_path):
            raise FileExistsError(target_path.toString())
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"Could not create {target_path.toString()}")

    def new_subfolder(self) -> str:
        """Generate a unique subfolder name and track it for cleanup."""
        self._own_subfolders.append(uuid.uuid4().hex)
        return self._own_subfolders[-1]

    def remove_own_subfolders(self) -> None:
        """Delete only the subfolders allocated by :meth:`new_subfolder` on this instance."""
        while self._own_subfolders:
            self._files.delete(self._child(self._own_subfolders.pop()), True)

    def _entries(self, subfolder: str):
        path = self._child(subfolder)
        return self._files.listStatus(path) if self._files.exists(path) else []

    def _child(self, name: str):
        return self._path.suffix(f"/{name}") if name else self._path
