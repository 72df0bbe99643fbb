"""The alert log: an append-only table of flagged transactions.

It is kept as a Parquet folder table: the rows present at creation in the
root, and each appended batch in its own atomically committed folder.  A
JDBC table can be used instead through ``read_jdbc_alert_log`` /
``append_jdbc_alert_log``, where the database assigns ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators.ordering import arrival_order, consecutive_numbers
from ledgerwatch.schemas import ALERT_LOG, ALERT_LOG_COLUMNS, MESSAGE_KEY_SCHEMA, TRANSACTION_ARCHIVE
from ledgerwatch.session import scratch_folder
from ledgerwatch.sources import batches, files


# The columns of the log's files: its own, and the key of the message behind a row if known.
_STORED = T.StructType([*ALERT_LOG.fields, *MESSAGE_KEY_SCHEMA.fields])


def create_alert_log(spark: SparkSession, location: str) -> bool:
    """Create an empty alert log at ``location`` unless one exists there.

    An existing log is never dropped, truncated or rewritten: the write uses
    mode ``ignore``, which does nothing when the location exists.  Returns
    True when a new table was created.
    """
    existed = files.folder_exists(spark, location)
    spark.createDataFrame([], ALERT_LOG).write.mode("ignore").parquet(location)
    return not existed


def ensure_tables(spark: SparkSession, alert_log: str, archive: str | None = None) -> dict[str, bool]:
    """Start-up step: create the alert log and, if a location is given, the
    transaction archive, each only when absent.  Returns which were created."""
    created = {"alert_log": create_alert_log(spark, alert_log)}
    if archive is not None:
        existed = files.folder_exists(spark, archive)
        spark.createDataFrame([], TRANSACTION_ARCHIVE).write.mode("ignore").parquet(archive)
        created["transaction_archive"] = not existed
    return created


def load_alert_log(spark: SparkSession, location: str) -> DataFrame:
    """Every committed alert-log row with its six columns unchanged."""
    return batches.read_folder_table(spark, location, ALERT_LOG)


def compact_alert_log(spark: SparkSession, location: str) -> bool:
    """Merge the small files of the log into few; its rows and committed batch ids stay the same."""
    return batches.merge_batches(spark, location, _STORED)


def load_logged_messages(spark: SparkSession, location: str) -> DataFrame:
    """Key of the message behind each appended row: ``id``, ``msg_partition``, ``msg_offset``."""
    rows = batches.read_folder_table(spark, location, _STORED).select("id", *MESSAGE_KEY_SCHEMA.names)
    return rows.where(F.col("msg_offset").isNotNull())


_MAX_ID_MARKER = "_max_id_"
_NEWEST = "_newest"
_ROWS_PER_TASK = 1_000_000


def next_id(spark: SparkSession, location: str) -> int:
    """The id after the largest one in the log (1 for an empty log).

    The last append noted its largest id and the state of the log's folder.  If
    nothing was added since, that note is all that is read, however long the log is.

    Else the log is searched: every appended batch carries a hidden marker with
    its largest id, published with the batch.  Besides the markers, only rows
    that reached the log by another way since the newest marker was written are
    read.
    """
    root = location.rstrip("/")
    noted = _noted(spark, root)
    if noted and noted[1] == files.modified_at(spark, root):
        return noted[0] + 1
    markers = files.glob(spark, f"{root}/batch_*/{_MAX_ID_MARKER}*")
    if not markers:
        top = load_alert_log(spark, location).agg(F.max("id")).first()[0]
        return (top or 0) + 1
    newest = max(markers, key=_marked_id)
    others = [path for pattern in ("*.parquet", f"{batches.MERGED}*/*.parquet")
              for path in files.changed_since(spark, f"{root}/{pattern}", newest)]
    top = spark.read.schema(ALERT_LOG).parquet(*others).agg(F.max("id")).first()[0] if others else None
    return max(_marked_id(newest), top or 0) + 1


def _note_newest(spark: SparkSession, location: str, top: int) -> None:
    """Note the largest id together with the time of the last change to the log's folder."""
    root = location.rstrip("/")
    files.make_folder(spark, f"{root}/{_NEWEST}")
    files.replace_text(spark, f"{root}/{_NEWEST}/id", f"{top} {files.modified_at(spark, root)}")


def _noted(spark: SparkSession, root: str) -> tuple[int, int] | None:
    path = f"{root}/{_NEWEST}/id"
    parts = files.read_text(spark, path).split() if files.folder_exists(spark, path) else []
    # Stores without folders have no time of change, and a crash can leave half a note.
    return (int(parts[0]), int(parts[1])) if len(parts) == 2 and int(parts[1]) else None


def _marked_id(marker: str) -> int:
    return int(marker.rsplit(_MAX_ID_MARKER, 1)[1])


def append_alert_log(spark: SparkSession, location: str, rows: DataFrame, batch_id: int | str,
                     order_by: list[str] | None = None, count: int | None = None) -> bool:
    """Append one batch of alert-log rows in a single commit.

    ``rows`` carries amount, anomaly_score, is_predicted_fraud, model_version,
    created_at and the ``order_by`` columns (arrival order by default).  Ids
    continue from the log's largest id in that order.  The message key, if
    ``rows`` has it, is stored beside the log's own columns.  An empty batch
    writes nothing, and a batch id that was already committed is skipped, so a
    replayed batch adds no rows.  ``count`` is the number of ``rows``, if known.  One
    writer per log is assumed.
    """
    if batches.is_committed(spark, location, batch_id):
        return False
    count = rows.count() if count is None else count
    if not count:
        return False
    start = next_id(spark, location)
    key = [name for name in MESSAGE_KEY_SCHEMA.names if name in rows.columns]

    with scratch_folder(spark, "alert-order") as scratch:
        def write(path: str) -> None:
            numbered = consecutive_numbers(rows, order_by or arrival_order(), start=start, name="id",
                                           partitions=-(-count // _ROWS_PER_TASK), scratch=scratch)
            numbered.select(*ALERT_LOG_COLUMNS, *key).write.parquet(path)
            files.touch(spark, f"{path}/{_MAX_ID_MARKER}{start + count - 1}")

        added = batches.commit_batch(spark, location, batch_id, write)
    if added:
        _note_newest(spark, location, start + count - 1)
    return added


def read_jdbc_alert_log(spark: SparkSession, url: str, table: str = "fraud_logs", **options) -> DataFrame:
    return spark.read.jdbc(url, table, properties=options)


def append_jdbc_alert_log(rows: DataFrame, url: str, table: str = "fraud_logs", **options) -> None:
    """Append through JDBC; the database assigns ids.  Commits per partition."""
    rows.select(*[c for c in ALERT_LOG_COLUMNS if c != "id"]).write.jdbc(
        url, table, mode="append", properties=options)
