"""Listing, renaming and small metadata file I/O on any file system that Spark can access."""

from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool


class FileSystem:
    """Wrapper around a session's Hadoop file systems, resolved by path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return a fully qualified, encoded URI that resolves without this session's config."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def entries(self, folder: str) -> list[Entry]:
        """List a directory, sorted by name. Return an empty list if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        statuses = ((status.getPath(), status) for status in fs.listStatus(hadoop_path))
        return sorted(
            Entry(path.getName(), path.toString(), status.isDirectory())
            for path, status in statuses
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target exists."""
        fs, target_path = self.locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def first_line(self, path: str) -> str | None:
        """Read a UTF-8 file up to the first line feed. Return ``None`` if the file is empty."""
        fs, hadoop_path = self.locate(path)
        hadoop = self._jvm.org.apache.hadoop
        line = hadoop.io.Text()
        with closing(hadoop.util.LineReader(fs.open(hadoop_path), b"\n")) as reader:
            if reader.readLine(line) == 0:
                return None
        return line.toString()

    def write_text(self, path: str, content: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        self.write_bytes(path, content.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
