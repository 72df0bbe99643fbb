"""The tables the jobs read, decoded into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.json_fields import decode_messages, decode_predictions
from ledgerwatch.operators.network import DetectorModel
from ledgerwatch.sources.history import bind_by_name
from ledgerwatch.sources.model_store import load_model
from ledgerwatch.sources.tables import read_table


def history(spark: SparkSession, folder: str) -> DataFrame:
    """payment_history with its declared names and types."""
    return bind_by_name(read_table(spark, folder, "payment_history"))


def model(spark: SparkSession, folder: str, version: str | None = None) -> DetectorModel:
    """A stored version (newest ``trained_at`` by default), checked for consistency."""
    return load_model(read_table(spark, folder, "model_versions"),
                      read_table(spark, folder, "model_layers"), version)


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_messages")


def parsed_messages(spark: SparkSession, folder: str, with_time: bool = False) -> DataFrame:
    """raw_messages decoded into the 11 transaction fields, every message kept."""
    keep = ("msg_partition", "msg_offset", "msg_ts") if with_time else ("msg_partition", "msg_offset")
    return decode_messages(raw_messages(spark, folder), keep=keep)


def predictions(spark: SparkSession, folder: str, with_time: bool = False) -> DataFrame:
    """prediction_feed decoded into the 13 prediction fields, every message kept."""
    keep = ("msg_partition", "msg_offset", "msg_ts") if with_time else ("msg_partition", "msg_offset")
    return decode_predictions(read_table(spark, folder, "prediction_feed"), keep=keep)


def fraud_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fraud_log")


def api_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")
