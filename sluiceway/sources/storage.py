"""File operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")

# Spark includes the same UUID in the name of every file produced by a single write.
WRITE_ID_PATTERN = r"part-[0-9]+-([0-9a-f-]{36})[^/]*$"


def write_id(file: str) -> str:
    """Extract the write UUID from a file name, or return ``file`` unchanged if it has none."""
    match = re.search(WRITE_ID_PATTERN, file)
    return match[1] if match else file


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self.file_system = self.hadoop_path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, with its scheme and with ``..`` segments resolved."""
        return self.file_system.makeQualified(self.hadoop_path(path)).toString()

    def exists(self, path: str) -> bool:
        return self.file_system.exists(self.hadoop_path(path))

    def usage(self, pattern: str) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under a path or glob pattern."""
        matches = self.file_system.globStatus(self.hadoop_path(pattern)) or []
        summaries = [
            self.file_system.getContentSummary(match.getPath()) for match in matches
        ]
        return sum(s.getFileCount() for s in summaries), sum(
            s.getLength() for s in summaries
        )

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``folder`` that match a glob pattern."""
        escaped_folder = _GLOB_CHARACTERS.sub(r"\\\1", folder)
        matches = (
            self.file_system.globStatus(self.hadoop_path(f"{escaped_folder}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self, folder: str) -> None:
        self.file_system.mkdirs(self.hadoop_path(folder))

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self.file_system.rename(
            self.hadoop_path(source), self.hadoop_path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def move_into(self, source: str, target: str) -> None:
        """Move the contents of ``source`` into ``target``. A retry resumes an interrupted move."""
        if self.exists(source) and not self.exists(target):
            self.rename(source, target)
        for name in self.find(source, "*"):
            self.rename(f"{source}/{name}", f"{target}/{name}")

    def remove(self, folder: str) -> None:
        """Recursively delete a directory, which the caller must have created in the current run."""
        self.file_system.delete(self.hadoop_path(folder), True)

    def touch(self, path: str) -> None:
        self.file_system.create(self.hadoop_path(path), True).close()

    def read_text(self, path: str) -> str:
        stream = self.file_system.open(self.hadoop_path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
