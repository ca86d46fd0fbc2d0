"""Versioned table folders.

Without a transactional table format, a table is published as a sequence of
complete versions: ``<root>/v=<n>/``.  A version counts only once Spark's
``_SUCCESS`` marker exists, which the committer writes after every data file,
so readers never see a half-written table and a stopped write leaves the
previous version current.  A plain Parquet dataset at ``<root>`` (no version
folders) is read as the only version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def data_version(spark: SparkSession, path: str) -> str:
    """Names, sizes and change times of a data set's files; another version whenever one differs."""
    fs, hpath, _ = _fs_and_path(spark, path)
    files = fs.listStatus(hpath)
    return ";".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the subfolders that hold a finished Spark write."""
    fs, hroot, jvm = _fs_and_path(spark, root)
    if not fs.exists(hroot) or not fs.getFileStatus(hroot).isDirectory():
        return []
    folders = [status.getPath() for status in fs.listStatus(hroot) if status.isDirectory()]
    return sorted(f.getName() for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they wrote themselves."""
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.delete(hpath, True)


class VersionedTable:
    """A table stored as complete, numbered versions under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def complete_versions(self) -> list[int]:
        matches = (_VERSION.match(name) for name in complete_folders(self.spark, self.root))
        return sorted(int(m.group(1)) for m in matches if m)

    def _all_version_numbers(self) -> list[int]:
        fs, hroot, _ = _fs_and_path(self.spark, self.root)
        if not fs.exists(hroot) or not fs.getFileStatus(hroot).isDirectory():
            return []
        return sorted(
            int(m.group(1))
            for m in (_VERSION.match(s.getPath().getName()) for s in fs.listStatus(hroot))
            if m
        )

    def exists(self) -> bool:
        if self.complete_versions():
            return True
        fs, hroot, _ = _fs_and_path(self.spark, self.root)
        if not fs.exists(hroot):
            return False
        if not fs.getFileStatus(hroot).isDirectory():
            return True
        return any(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(hroot))

    def current_path(self) -> str:
        versions = self.complete_versions()
        if versions:
            return f"{self.root}/v={versions[-1]}"
        if self.exists():
            return self.root
        raise FileNotFoundError(f"no table at {self.root}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a new complete version and return its folder."""
        numbers = self._all_version_numbers()
        target = f"{self.root}/v={(numbers[-1] + 1) if numbers else 1}"
        df.write.mode("errorifexists").parquet(target)
        return target
