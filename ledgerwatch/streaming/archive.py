"""The archiving stream: every transaction of the raw topic into the archive table.

Messages that the table can't hold whole go to a quarantine table with their bytes
and the reason.  Both tables commit per batch id, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.json_fields import with_message
from ledgerwatch.schemas import MESSAGE_KEY_SCHEMA, REFUSED_MESSAGE, TRANSACTION, TRANSACTION_ARCHIVE
from ledgerwatch.sources import batches
from ledgerwatch.sources.topics import Topic, read_topic_stream

# The longest texts that the archive takes, in characters.
TEXT_LIMITS = {"type": 20, "nameOrig": 50, "nameDest": 50}
_OFFSET_BITS = 42


def transaction_id() -> Column:
    """A positive id that the place of a message in its topic decides, so no id is ever used twice."""
    return F.shiftleft(F.col("msg_partition").cast("long"), _OFFSET_BITS) + F.col("msg_offset") + 1


def judged_messages(messages: DataFrame) -> DataFrame:
    """Topic messages with their ``transaction`` and the ``reason`` to refuse them (null: none)."""
    parsed = with_message(messages, TRANSACTION, "transaction", messages.columns)
    reason = F.when(F.col("transaction").isNull(), "not a JSON object")
    for name, limit in TEXT_LIMITS.items():
        reason = reason.when(F.char_length(f"transaction.{name}") > limit, f"{name} has over {limit} characters")
    return parsed.withColumn("reason", reason)


def archive_batch(spark: SparkSession, messages: DataFrame, batch_id: int, archive: str, quarantine: str) -> None:
    """Commit one batch of topic messages to the archive and the quarantine."""
    judged = judged_messages(messages).persist()
    try:
        fields = [f"transaction.{f.name}" for f in TRANSACTION if f.name in TRANSACTION_ARCHIVE.names]
        now = F.current_timestamp().cast("timestamp_ntz").alias("created_at")
        taken = judged.where("reason IS NULL").select(transaction_id().alias("transaction_id"),
                                                      *MESSAGE_KEY_SCHEMA.names, *fields, now)
        refused = judged.where("reason IS NOT NULL").select(*REFUSED_MESSAGE.names)
        for rows, location in ((taken, archive), (refused, quarantine)):
            batches.commit_batch(spark, location, batch_id, rows.write.parquet)
    finally:
        judged.unpersist()


def start_archiving(spark: SparkSession, source: Topic, archive: str, quarantine: str, checkpoint: str,
                    trigger: str = "1 minute", available_now: bool = False,
                    max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the archiving stream; ``available_now`` processes what is there and stops."""
    stream = read_topic_stream(spark, source, max_per_trigger)
    when = {"availableNow": True} if available_now else {"processingTime": trigger}
    return (stream.writeStream.foreachBatch(lambda rows, n: archive_batch(spark, rows, n, archive, quarantine))
            .option("checkpointLocation", checkpoint).trigger(**when).start())


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    return batches.read_folder_table(spark, location, TRANSACTION_ARCHIVE)


def read_refused(spark: SparkSession, location: str) -> DataFrame:
    return batches.read_folder_table(spark, location, REFUSED_MESSAGE)
