"""Path utilities for any file system that Spark supports."""

import re
import uuid
from collections.abc import Callable
from functools import cache

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession

# Marks a folder as fully written. Spark's own _SUCCESS marker can be disabled.
COMPLETE = "COMPLETE"


class StoragePath:
    """A Hadoop path with the file operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = self._hadoop("fs.Path")(path)
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so that DataFrame readers do not treat it as a pattern."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def entry_names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry takes minutes for a large table.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = self._spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            "\0"
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def fill(self, write: Callable[[str], None], marker: str = COMPLETE) -> None:
        """Create this folder atomically by calling `write` on a hidden staging folder and renaming it."""
        staging = self._hidden_sibling()
        write(str(staging))
        staging.mark(marker)
        staging.rename(self)

    def touch(self) -> None:
        self._files.create(self._path).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically. The file must not already exist."""
        staging = self._hidden_sibling()
        stream = self._files.create(staging._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging.rename(self)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def mark(self, marker: str = COMPLETE) -> None:
        """Create an empty, hidden marker file in this folder."""
        (self / f"_{marker}").touch()

    def is_marked(self, marker: str = COMPLETE) -> bool:
        return (self / f"_{marker}").exists()

    def rename(self, target: "StoragePath") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")

    def _hidden_sibling(self) -> "StoragePath":
        return StoragePath(
            self._spark, f"{str(self).rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
        )

    def _hadoop(self, name: str) -> JavaClass:
        return _get_java_class(self._spark._jvm, f"org.apache.hadoop.{name}")


class ManagedFolder(StoragePath):
    """A randomly named folder created by the library. It is the only kind of path that the library ever deletes."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)
