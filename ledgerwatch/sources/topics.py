"""Topics: the raw transaction, prediction and alert message streams.

A topic is either a Kafka topic or a folder of landed messages (Parquet or
JSON lines) with the columns msg_partition, msg_offset, msg_ts and value.
Readers expose the same four columns either way; writers produce one JSON
message per row, keyed by the row's identifying columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.schemas import TOPIC_MESSAGE
from ledgerwatch.sources import batches


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: ``kind`` is 'kafka', 'parquet' or 'json'.

    For Kafka, ``location`` is the topic name and ``options`` carry
    ``kafka.bootstrap.servers`` and any reader or writer settings; for files,
    ``location`` is the folder (or a glob of landed files).
    """

    kind: str
    location: str
    options: dict = field(default_factory=dict)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"), F.col("value"))


def read_topic_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of (msg_partition, msg_offset, msg_ts, value).

    Consumed positions are recorded in the query's checkpoint, so a restart
    resumes after the last committed batch; without a checkpoint Kafka starts
    from ``startingOffsets`` (default: earliest).
    """
    if topic.kind == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", topic.location)
                  .option("startingOffsets", topic.options.get("startingOffsets", "earliest")))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    for k, v in topic.options.items():
        reader = reader.option(k, v)
    return reader.format(topic.kind).load(topic.location).select("msg_partition", "msg_offset", "msg_ts", "value")


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything currently in a topic, as a batch DataFrame."""
    if topic.kind == "kafka":
        reader = spark.read.format("kafka").option("subscribe", topic.location)
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    return (spark.read.schema(TOPIC_MESSAGE).option("recursiveFileLookup", "true")
            .format(topic.kind).load(topic.location)
            .select("msg_partition", "msg_offset", "msg_ts", "value"))


def write_messages(spark: SparkSession, messages: DataFrame, topic: Topic, batch_id: int | str,
                   key: list[str]) -> bool:
    """Publish ``messages`` (``key`` columns plus a ``value`` JSON text) to ``topic``.

    File topics commit each batch atomically under its batch id, so writing
    the same batch again changes nothing.  Kafka writes are at-least-once;
    the key columns become the Kafka message key.  File topics keep further
    columns beside ``value``.  Row order within a partition is kept.
    """
    if topic.kind == "kafka":
        out = messages.select(F.concat_ws(":", *[F.col(k).cast("string") for k in key]).alias("key"),
                              F.col("value"))
        writer = out.write.format("kafka").option("topic", topic.location)
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        writer.save()
        return True
    return batches.commit_batch(spark, topic.location, batch_id,
                                lambda path: messages.write.format(topic.kind).save(path))


def read_messages(spark: SparkSession, topic: Topic, key_schema: T.StructType) -> DataFrame:
    """Read back what ``write_messages`` published to a file topic: key columns and value."""
    schema = T.StructType(key_schema.fields + [T.StructField("value", T.StringType())])
    return batches.read_folder_table(spark, topic.location, schema, topic.kind)
