"""Idempotent, all-or-nothing batch commits into a folder table.

A batch is written into a hidden staging folder (names starting with ``_``
are skipped by Spark's readers) and then renamed to ``batch_<id>`` in one
file-system rename.  Readers see either none or all of a batch, and
committing an id that is already present changes nothing, which makes a
replayed micro-batch a no-op.  Tables are read with recursive file lookup
so that batch folders need no partition column.

``merge_batches`` copies the rows of many small batches into one folder that
also lists what it replaces.  That folder appears in one rename too, so a
reader takes either the old folders or the merged one.  The old ones stay:
readers may still use them, and their names are the record of committed ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources import files

STAGING = "_staging"
MERGED = "merged_"
REPLACED = "_replaced"
_ROWS_PER_FILE = 5_000_000


def batch_folder(location: str, batch_id: int | str) -> str:
    return f"{location.rstrip('/')}/batch_{batch_id}"


def is_committed(spark: SparkSession, location: str, batch_id: int | str) -> bool:
    return files.folder_exists(spark, batch_folder(location, batch_id))


def commit_batch(spark: SparkSession, location: str, batch_id: int | str,
                 write: Callable[[str], None]) -> bool:
    """Run ``write(staging_path)`` and publish the result as batch ``batch_id``; see ``publish``."""
    return publish(spark, location, f"batch_{batch_id}", write)


def publish(spark: SparkSession, location: str, name: str, write: Callable[[str], None]) -> bool:
    """Run ``write(staging_path)`` and publish the result as the folder ``name``.

    Returns True when this call published it, False when the folder was
    already there.  If the write fails, nothing of it stays.
    """
    target = f"{location.rstrip('/')}/{name}"
    if files.folder_exists(spark, target):
        return False
    staging = f"{location.rstrip('/')}/{STAGING}/{name}-{uuid.uuid4().hex[:12]}"
    published = False
    try:
        write(staging)
        published = not files.folder_exists(spark, target) and files.rename(spark, staging, target)
    finally:
        if not published:
            files.remove_own(spark, staging)
    return published


def read_folder_table(spark: SparkSession, location: str, schema, fmt: str = "parquet") -> DataFrame:
    """All committed rows of a folder table (root files and every batch folder), each once."""
    names, replaced = _contents(spark, location)
    return _read(spark, location, names, replaced, schema, fmt)


def _contents(spark: SparkSession, location: str) -> tuple[list[str], set[str]]:
    """Names in a folder table, and those of them that merged folders replace.  One listing decides both."""
    names = [n for n in files.child_names(spark, location) if n[0] not in "._"]
    replaced: set[str] = set()
    for name in names:
        if name.startswith(MERGED):
            replaced.update(files.read_text(spark, f"{location.rstrip('/')}/{name}/{REPLACED}").splitlines())
    return names, replaced


def _read(spark: SparkSession, location: str, names: list[str], replaced: set[str], schema, fmt: str) -> DataFrame:
    if not names:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true").format(fmt)
    if not replaced:
        return reader.load(location)
    return reader.load([f"{location.rstrip('/')}/{n}" for n in names if n not in replaced])


def merge_batches(spark: SparkSession, location: str, schema, fmt: str = "parquet",
                  rows_per_file: int = _ROWS_PER_FILE) -> bool:
    """Merge the files of a folder table into as few as its rows need.

    Returns False if there is nothing to gain.  Batches committed meanwhile are
    kept as they are, and a failed run changes nothing.  One merge at a time.
    """
    names, replaced = _contents(spark, location)
    rows = _read(spark, location, names, replaced, schema, fmt)
    wanted = -(-rows.count() // rows_per_file)
    if not wanted or len(rows.inputFiles()) <= wanted:
        return False
    number = 1 + max((int(n.removeprefix(MERGED)) for n in names if n.startswith(MERGED)), default=0)

    def write(path: str) -> None:
        rows.repartition(wanted).write.format(fmt).save(path)
        files.write_text(spark, f"{path}/{REPLACED}", "\n".join(names))

    return publish(spark, location, f"{MERGED}{number}", write)


def replaced_folders(spark: SparkSession, location: str) -> list[str]:
    """Folders and files whose rows a merged folder holds by now.

    Their data files can be deleted once no reader that started before the merge is
    left.  Keep the batch folders themselves with their markers.
    """
    names, replaced = _contents(spark, location)
    return [f"{location.rstrip('/')}/{n}" for n in names if n in replaced]
