"""Small driver-side file operations through the cluster file system.

Used for commit markers, manifests and listings, where a Spark job would
be overkill.  Paths are Hadoop paths, so the same code works on local disk,
HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """Small driver-side file operations through the cluster file system."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return fs.exists(p)

    def children(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        names = (s.getPath().getName() for s in fs.listStatus(p))
        return sorted(n for n in names if not n.startswith("."))

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file.  It gets its name when it is complete, so a stop
        during the write leaves nothing under ``path``."""
        fs, p = self._path(path)
        if fs.exists(p):
            raise FileExistsError(path)
        part = self.jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{uuid.uuid4().hex}.part")
        out = fs.create(part, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(part, p):
            raise FileExistsError(path)

    def children_numbers(self, path: str) -> list[int]:
        """Names below ``path`` that are whole numbers, ascending."""
        return sorted(int(n) for n in self.children(path) if n.isdigit())

    def complete(self, path: str) -> str | None:
        """The newest finished attempt that :meth:`write_attempt` made below
        ``path``; a write that was cut short has no success marker."""
        done = [n for n in self.children_numbers(path) if self.exists(f"{path}/{n}/_SUCCESS")]
        return f"{path}/{done[-1]}" if done else None

    def write_attempt(self, df, path: str, partition_by=()) -> str:
        """Write ``df`` as the next attempt below ``path``.  Earlier attempts
        stay, so nothing is deleted and their readers aren't disturbed."""
        tried = self.children_numbers(path)
        target = f"{path}/{tried[-1] + 1 if tried else 0}"
        df.write.parquet(target, partitionBy=list(partition_by) or None)
        return target
