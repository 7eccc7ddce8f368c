"""File-system questions asked through the Hadoop file system of the session.

Works for any path scheme the cluster is configured for (local, HDFS, object
stores), unlike Python's ``os.path``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class Files:
    """Existence, kind and listing of paths."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def subdirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def count(self, path: str) -> int:
        """How many data files a folder holds, folders in it included."""
        fs, p = self._fs(path)
        files, found = fs.listFiles(p, True), 0
        while files.hasNext():
            found += not files.next().getPath().getName().startswith(("_", "."))
        return found

    def mark(self, path: str) -> None:
        """Create an empty file, which is there for every reader at once."""
        fs, p = self._fs(path)
        fs.create(p, False).close()

    def stamp(self, path: str) -> str:
        """A short digest of a file's or folder's files: their paths, sizes and times of change."""
        fs, p = self._fs(path)
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]
