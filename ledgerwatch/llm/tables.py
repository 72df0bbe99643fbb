"""Tables of a corpus folder and checkpoints in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_dir, scratch_path
from ledgerwatch.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of a step as soon as its result is written, not when the driver next cleans up."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def durable(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and go on from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    checkpoint_dir(frame.sparkSession)
    with _shuffles_deleted(frame.sparkSession):
        return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a table in the shared folder and read it back, so that its size is known to joins."""
    path = scratch_path(frame.sparkSession, name)
    with _shuffles_deleted(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def key_remainder(column, divisor: int):
    """crc32 of the key's decimal text modulo ``divisor``: a split that ignores row order."""
    return F.crc32(column.cast("string").cast("binary")) % divisor


def hashed_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``frame`` (all, if it has fewer), chosen by a hash of ``key``."""
    found = frame.count()
    if found <= rows:
        return frame
    return frame.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(rows / found * (1 << 30)))
