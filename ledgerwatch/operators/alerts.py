"""From scored transactions to alerts and alert-log rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.ordering import arrival_order, consecutive_numbers


def alerts_only(scored: DataFrame, flag: str = "is_fraud_prediction") -> DataFrame:
    """Rows whose flag is true; false and null flags are dropped."""
    return scored.filter(F.col(flag) == F.lit(True))


def to_alert_log_rows(alerts: DataFrame, version: str | None, at: _dt.datetime | None = None,
                      keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Shape alerts as alert-log rows: amount, score, flag, model version and one batch time.

    ``at`` is a single timestamp for the whole batch; by default the query's
    current time, which Spark evaluates once per query.
    """
    created = F.current_timestamp().cast("timestamp_ntz") if at is None else F.lit(at).cast("timestamp_ntz")
    return alerts.select(
        *keep,
        F.col("amount").cast("double").alias("amount"),
        F.col("anomaly_score").cast("double").alias("anomaly_score"),
        F.col("is_fraud_prediction").alias("is_predicted_fraud"),
        F.lit(version).cast("string").alias("model_version"),
        created.alias("created_at"))


def assign_log_ids(rows: DataFrame, start: int = 1, order_by: list[str] | None = None) -> DataFrame:
    """Give rows consecutive ids from ``start`` in arrival order."""
    return consecutive_numbers(rows, order_by or arrival_order(), start=start, name="id")
