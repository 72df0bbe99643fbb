"""Fan one scored batch out to its sinks: predictions, alerts and the alert log."""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.json_fields import decode_messages, encode_json
from ledgerwatch.operators.alerts import alerts_only, to_alert_log_rows
from ledgerwatch.schemas import MESSAGE_KEY_SCHEMA, PREDICTION
from ledgerwatch.sources import batches, files
from ledgerwatch.sources.alert_log import append_alert_log, append_jdbc_alert_log
from ledgerwatch.sources.topics import Topic, read_messages, write_messages

PREDICTION_FIELDS = PREDICTION.names
NUMBERS = T.StructType([f for f in PREDICTION if f.dataType == T.DoubleType()])
MESSAGE_KEY = MESSAGE_KEY_SCHEMA.names
METRICS = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("rows_scored", T.LongType()),
    T.StructField("rows_flagged", T.LongType()), T.StructField("rows_unscored", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
])


@dataclass(frozen=True)
class Sinks:
    """Destinations of the scoring job; ``metrics`` and ``alert_database`` are optional.

    ``alert_database`` holds the arguments of ``append_jdbc_alert_log`` for a
    database that gets the alert-log rows as well, at least once each.
    """

    predictions: Topic
    alerts: Topic
    alert_log: str
    metrics: str | None = None
    alert_database: dict | None = None


def prediction_messages(scored: DataFrame, model_version: str | None = None) -> DataFrame:
    """Key columns, one JSON message with the 13 prediction fields, and what JSON can't carry.

    A message writes NaN as null; ``numbers`` keeps the exact values for file topics.
    """
    return scored.select(*MESSAGE_KEY, encode_json(scored, PREDICTION_FIELDS).alias("value"),
                         F.struct(*NUMBERS.names).alias("numbers"), F.lit(model_version).alias("model_version"))


def read_predictions(spark: SparkSession, topic: Topic) -> DataFrame:
    """The 13 fields of every prediction in a file topic, with the exact numbers."""
    published = read_messages(spark, topic, T.StructType([*MESSAGE_KEY_SCHEMA, T.StructField("numbers", NUMBERS)]))
    decoded = decode_messages(published, PREDICTION, keep=(*MESSAGE_KEY, "numbers"))
    return decoded.select(*MESSAGE_KEY, *[F.col(f"numbers.{n}").alias(n) if n in NUMBERS.names else n
                                          for n in PREDICTION_FIELDS])


def version_of_batch(spark: SparkSession, topic: Topic, batch_id: int) -> str | None:
    """The model version that scored a batch already in a file topic; null if it isn't there."""
    if topic.kind == "kafka" or not batches.is_committed(spark, topic.location, batch_id):
        return None
    written = (spark.read.schema("model_version STRING").format(topic.kind)
               .load(batches.batch_folder(topic.location, batch_id)).first())
    return written and written["model_version"]


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("rows_scored"), F.count_if(F.col("is_fraud_prediction")).alias("rows_flagged"),
            F.count_if(F.col("anomaly_score").isNull()).alias("rows_unscored")]


def batch_counts(scored: DataFrame) -> dict:
    return scored.agg(*_counts()).collect()[0].asDict()


def route_results(spark: SparkSession, scored: DataFrame, batch_id: int, sinks: Sinks,
                  model_version: str | None, at: _dt.datetime | None = None) -> dict:
    """Write predictions, then alerts, then alert-log rows for one scored batch.

    The batch is scored once, while the predictions are written and counted,
    and kept in memory for the other two writes.  An empty batch writes nothing;
    a batch without flags writes predictions only.  Each sink commits per batch
    id, so a replayed batch is a no-op.  Returns the batch's counts.
    """
    scored = scored.persist()
    try:
        if scored.isEmpty():
            return dict.fromkeys(("rows_scored", "rows_flagged", "rows_unscored"), 0)
        counted = Observation()
        messages = prediction_messages(scored.observe(counted, *_counts()), model_version)
        written = write_messages(spark, messages, sinks.predictions, batch_id, MESSAGE_KEY)
        counts = counted.get if written else batch_counts(scored)
        if counts["rows_flagged"]:
            alerts = alerts_only(scored)
            write_messages(spark, prediction_messages(alerts, model_version), sinks.alerts, batch_id, MESSAGE_KEY)
            at = at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            rows = to_alert_log_rows(alerts, model_version, at, keep=("msg_ts", "msg_partition", "msg_offset"))
            if sinks.alert_database and not batches.is_committed(spark, sinks.alert_log, batch_id):
                append_jdbc_alert_log(rows, **sinks.alert_database)
            append_alert_log(spark, sinks.alert_log, rows, batch_id, count=counts["rows_flagged"])
        return counts
    finally:
        scored.unpersist()


def record_metrics(spark: SparkSession, location: str, batch_id: int, counts: dict, seconds: float) -> None:
    """One line of JSON, written without a Spark job."""
    row = json.dumps({"batch_id": int(batch_id), **counts, "seconds": float(seconds)})
    batches.commit_batch(spark, location, batch_id, lambda path: files.write_text(spark, f"{path}/figures.json", row))


def read_metrics(spark: SparkSession, location: str) -> DataFrame:
    return batches.read_folder_table(spark, location, METRICS, "json")
