"""The scoring stream: raw transaction topic in, predictions, alerts and alert log out.

Each micro-batch is parsed, scored with the current model and routed inside
``foreachBatch``.  Nothing is collected to the driver except per-batch
counts.  The query's checkpoint records consumed positions; a batch that
fails (scoring or sink error) fails the query instead of being dropped, and
because every sink commits per batch id, the restart that replays it writes
each message exactly once.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.json_fields import decode_messages
from ledgerwatch.operators.network import DetectorModel
from ledgerwatch.operators.scoring import DEFAULT_THRESHOLD, score_transactions
from ledgerwatch.sources.topics import Topic, read_topic_stream
from ledgerwatch.streaming.routing import Sinks, record_metrics, route_results, version_of_batch

# Gives the model for a batch: the named version, or its own choice for null.
ModelProvider = Callable[[str | None], DetectorModel]


def pinned(model: DetectorModel) -> ModelProvider:
    """Always score with one version, loaded (and checked) before the stream starts."""
    model.validate()
    return lambda version: model


def newest_from_store(spark: SparkSession, location: str) -> ModelProvider:
    """Pick up the newest saved version before each micro-batch.

    Loading reads the small version table only; the layer rows are read
    again only when the newest version changes.
    """
    from ledgerwatch.sources.model_store import load_model, newest_version, read_store
    cache: dict = {}

    def provide(version: str | None) -> DetectorModel:
        versions, layers = read_store(spark, location)
        name = version or newest_version(versions)
        if cache.get("name") != name:
            cache["model"] = load_model(versions, layers, name)
            cache["name"] = name
        return cache["model"]

    provide(None)  # fail at start when the store holds no usable version
    return provide


def batch_handler(spark: SparkSession, models: ModelProvider, sinks: Sinks,
                  threshold: float = DEFAULT_THRESHOLD) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        # A batch replayed after a crash keeps the version that its first run used.
        model = models(version_of_batch(spark, sinks.predictions, batch_id))
        parsed = decode_messages(batch, keep=("msg_partition", "msg_offset", "msg_ts"))
        scored = score_transactions(parsed, model, threshold)
        counts = route_results(spark, scored, batch_id, sinks, model.version)
        if sinks.metrics and counts["rows_scored"]:
            record_metrics(spark, sinks.metrics, batch_id, counts, time.monotonic() - started)
    return handle


def start_scoring(spark: SparkSession, source: Topic, models: ModelProvider, sinks: Sinks,
                  checkpoint: str, threshold: float = DEFAULT_THRESHOLD,
                  trigger: str | None = "2 seconds", available_now: bool = False,
                  max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the scoring stream.

    ``trigger`` is a processing-time interval; ``available_now`` instead
    processes everything present and stops.  ``max_per_trigger`` bounds a
    micro-batch (Kafka offsets or landed files).
    """
    stream = read_topic_stream(spark, source, max_per_trigger)
    writer = (stream.writeStream.foreachBatch(batch_handler(spark, models, sinks, threshold))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
