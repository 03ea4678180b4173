"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Uniquely named folders created by this process. Nothing outside them is ever deleted.
_owned_folders: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def last_child(self, pattern: str) -> Location | None:
        """Return the last glob match in name order, if any, without fetching the other matches."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        file_system, path = (Location(self.spark, escaped_path) / pattern)._resolve()
        matches = file_system.globStatus(path)
        return self / matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def modified_ms(self) -> int:
        """Return the modification time in epoch milliseconds."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def uri(self) -> str:
        """Return the fully qualified URI, so the path resolves the same way on any machine."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def read_bytes(self) -> bytes:
        """Read the whole file as bytes. Intended for small files."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the whole file as UTF-8 text. Intended for small files."""
        return self.read_bytes().decode()

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically, so readers never see partial content."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def create_text(self, text: str) -> None:
        """Create this file atomically with UTF-8 text."""
        self.create_bytes(text.encode())

    def new_folder(self, prefix: str) -> Location:
        """Reserve a uniquely named subfolder that this process is allowed to delete."""
        folder = self / f"{prefix}{uuid.uuid4().hex}"
        _owned_folders.add(posixpath.normpath(folder.path))
        return folder

    def discard_if_own(self) -> None:
        """Delete this folder if this process reserved it or its parent with ``new_folder``."""
        folder = posixpath.normpath(self.path)
        if folder in _owned_folders or posixpath.dirname(folder) in _owned_folders:
            file_system, path = self._resolve()
            file_system.delete(path, True)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
