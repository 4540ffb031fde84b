"""Folder listings and small marker files on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

_SKIPPED_NAME = re.compile(r"\..*|_[^=]*|.*\._COPYING_")


class Files:
    """Wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def data_files(self, path: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size of each file that Spark would read.

        Spark skips marker files, hidden files, in-progress copies and folders with such names.
        """
        fs, hadoop_path = self._locate(path)
        for entry in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            if _SKIPPED_NAME.fullmatch(entry.getPath().getName()):
                continue
            if entry.isDirectory():
                yield from self.data_files(entry.getPath().toString())
            else:
                yield entry.getPath().toString(), entry.getLen()

    def holds_data(self, path: str) -> bool:
        """Return whether a non-empty data file exists at or below the path."""
        return any(size for _, size in self.data_files(path))

    def fingerprint(self, path: str) -> str:
        """Return a string that changes when a file or folder is rewritten or changes size."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        return f"{self.qualified(path)}|{summary.getFileCount()}|{summary.getLength()}|{mtime}"

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder; the target must not already exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise FileExistsError(f"cannot rename {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        fs, hadoop_path = self._locate(path)
        fs.setTimes(hadoop_path, epoch_millis, -1)

    def remove_own(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders the caller created in this run."""
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file; it must not already exist."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
