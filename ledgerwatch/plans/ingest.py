"""Jobs that bring transactions in: ingest requests and history replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.json_fields import decode_messages, encode_json
from ledgerwatch.operators import requests as req
from ledgerwatch.plans import inputs
from ledgerwatch.schemas import API_REQUEST, PAYMENT_HISTORY, TRANSACTION_FIELDS
from ledgerwatch.session import scratch_path
from ledgerwatch.sources import batches
from ledgerwatch.sources.history import load_payment_history
from ledgerwatch.sources.topics import Topic, read_messages, write_messages

REQUEST_KEY = T.StructType([T.StructField("request_id", T.LongType())])
HISTORY_KEY = T.StructType([T.StructField("tx_id", T.LongType())])
QUARANTINE = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("body", T.StringType()),
                           T.StructField("reason", T.StringType())])


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests as typed transactions with defaults filled."""
    return req.accepted_requests(inputs.api_requests(spark, folder))


def quarantine_rejects(spark: SparkSession, checked: DataFrame, location: str, batch_id: int = 0) -> None:
    """Keep the refused requests of a validated batch, with body and reason, in the quarantine table."""
    rejects = checked.filter(~F.col("accepted")).select("request_id", "body", "reason")
    batches.commit_batch(spark, location, batch_id,
                         lambda path: rejects.write.mode("errorifexists").parquet(path))


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return batches.read_folder_table(spark, location, QUARANTINE)


def rejected_requests(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write refused requests to a quarantine table and return what it holds."""
    location = location or scratch_path(spark, "quarantine")
    quarantine_rejects(spark, req.validated_requests(inputs.api_requests(spark, folder)), location)
    return read_quarantine(spark, location)


def ingest(spark: SparkSession, requests: DataFrame, topic: Topic, quarantine: str, batch_id: int = 0) -> None:
    """Validate once, publish accepted requests in request_id order, quarantine the rest.

    Every request lands in exactly one of the two outputs.
    """
    checked = req.validated_requests(requests).persist()
    try:
        accepted = (checked.filter(F.col("accepted")).select("request_id", *TRANSACTION_FIELDS)
                    .repartitionByRange("request_id").sortWithinPartitions("request_id"))
        messages = accepted.select("request_id", encode_json(accepted, TRANSACTION_FIELDS).alias("value"))
        write_messages(spark, messages, topic, batch_id, ["request_id"])
        quarantine_rejects(spark, checked, quarantine, batch_id)
    finally:
        checked.unpersist()


def ingest_requests(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Ingest every posted body; return the published messages read back as typed rows."""
    workdir = workdir or scratch_path(spark, "ingest")
    topic = Topic("json", f"{workdir}/raw_transactions")
    ingest(spark, inputs.api_requests(spark, folder), topic, f"{workdir}/quarantine")
    published = read_messages(spark, topic, REQUEST_KEY)
    return decode_messages(published, keep=("request_id",))


def start_ingesting(spark: SparkSession, location: str, topic: Topic, quarantine: str, checkpoint: str,
                    trigger: str = "2 seconds", available_now: bool = False,
                    max_per_trigger: int | None = None) -> StreamingQuery:
    """Take up posted requests as they land at ``location``; publish the valid ones, quarantine the rest.

    Both outputs commit per batch id, so a batch repeated after a crash adds nothing.
    """
    reader = spark.readStream.schema(API_REQUEST)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    when = {"availableNow": True} if available_now else {"processingTime": trigger}
    return (reader.parquet(location).writeStream
            .foreachBatch(lambda requests, n: ingest(spark, requests, topic, quarantine, n))
            .option("checkpointLocation", checkpoint).trigger(**when).start())


def ingest_stream(spark: SparkSession, folder: str, workdir: str | None = None,
                  max_per_trigger: int | None = None) -> DataFrame:
    """Ingest all posted requests as a stream; return the published messages read back as typed rows."""
    workdir = workdir or scratch_path(spark, "ingest-stream")
    topic = Topic("json", f"{workdir}/raw_transactions")
    start_ingesting(spark, f"{folder}/api_requests*.parquet", topic, f"{workdir}/quarantine", f"{workdir}/checkpoint",
                    available_now=True, max_per_trigger=max_per_trigger).awaitTermination()
    return decode_messages(read_messages(spark, topic, REQUEST_KEY), keep=("request_id",))


def replay(spark: SparkSession, history: DataFrame, topic: Topic, batch_id: int = 0) -> None:
    """Publish one JSON message per history row (13 fields), keeping file order per partition."""
    columns = [f.name for f in PAYMENT_HISTORY.fields]
    messages = history.select("tx_id", encode_json(history, columns).alias("value"))
    write_messages(spark, messages, topic, batch_id, ["tx_id"])


def replay_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Replay every history file onto a folder topic and read the messages back."""
    topic = Topic("json", location or scratch_path(spark, "replay"))
    history = load_payment_history(spark, [f"{folder}/payment_history*.csv", f"{folder}/payment_history*.parquet"])
    replay(spark, history, topic)
    return read_messages(spark, topic, HISTORY_KEY)
