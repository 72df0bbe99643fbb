"""File-system helpers over the Hadoop FileSystem API, so that every call works
the same on a local disk, HDFS or an object store."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Looking the class up takes longer than most calls on files."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark.sparkContext._jvm)(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted; an empty list when none match."""
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def changed_since(spark: SparkSession, pattern: str, other: str) -> list[str]:
    """Paths matching a glob pattern that were written when ``other`` was, or later."""
    fs, p = _fs(spark, pattern)
    _, q = _fs(spark, other)
    since = fs.getFileStatus(q).getModificationTime()
    return [str(s.getPath().toString()) for s in fs.globStatus(p) or [] if s.getModificationTime() >= since]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it is there."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file changed, or a folder got or lost an entry, in milliseconds."""
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target`` in one file-system rename.

    A directory rename is atomic on HDFS and local disks, which is what makes
    a staged batch appear all at once.  Returns False if it did not happen.
    """
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this process created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    _write_text(spark, path, text, False)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """As ``write_text``, also if the file is there."""
    _write_text(spark, path, text, True)


def _write_text(spark: SparkSession, path: str, text: str, replace: bool) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, replace)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (used for small markers inside a staged batch)."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()
