"""Versioned Parquet tables with atomic commits, for jobs that must be safe to re-run.

Each run of a job writes a complete new version under `<root>/v<NNNNNN>/` and
marks it committed by creating `<root>/v<NNNNNN>/_COMMITTED` last. Readers only
see the newest committed version, so a run that dies half-way leaves no trace
and the next run simply writes that version again. Spark's own file commit
protocol makes each folder inside a version appear atomically.

File-system calls go through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists (file or folder)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class VersionedTable:
    """A folder of numbered, committed versions of one or more named parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_dir(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def committed_versions(self) -> list[int]:
        """Numbers of all committed versions, ascending."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                version = int(name[1:])
                if path_exists(self.spark, f"{self._version_dir(version)}/{_MARKER}"):
                    found.append(version)
        return sorted(found)

    def latest(self) -> int | None:
        """The newest committed version, or None for an empty table."""
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def next_version(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def part_path(self, version: int, part: str) -> str:
        """Folder of one named part inside a version."""
        return f"{self._version_dir(version)}/{part}"

    def remove(self, version: int) -> None:
        """Delete a version that the caller wrote itself and that no reader needs any more."""
        fs, p = _fs(self.spark, self._version_dir(version))
        fs.delete(p, True)

    def commit(self, version: int) -> None:
        """Mark `version` complete; call after all its parts are written."""
        fs, p = _fs(self.spark, f"{self._version_dir(version)}/{_MARKER}")
        fs.create(p, True).close()
