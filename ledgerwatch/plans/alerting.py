"""Jobs over the prediction feed and the alert log: alerts, log rows and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.json_fields import encode_json
from ledgerwatch.operators import alerts, reports
from ledgerwatch.operators.scoring import DEFAULT_THRESHOLD
from ledgerwatch.operators.scoring import flag_anomalies as _flag
from ledgerwatch.plans import inputs
from ledgerwatch.schemas import ALERT_LOG_COLUMNS, PREDICTION
from ledgerwatch.sources import alert_log as log_store

PREDICTION_COLUMNS = ["msg_partition", "msg_offset"] + [f.name for f in PREDICTION.fields]


def flag_anomalies(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The flag of every prediction message recomputed from its score."""
    feed = inputs.predictions(spark, folder)
    return _flag(feed, threshold).select("msg_partition", "msg_offset", "anomaly_score", "is_fraud_prediction")


def alerts_only(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction messages whose flag is true."""
    return alerts.alerts_only(inputs.predictions(spark, folder)).select(*PREDICTION_COLUMNS)


def compact_alert_log(spark: SparkSession, location: str) -> DataFrame:
    """Merge the many small files that the scoring stream leaves in an alert log; return the log."""
    log_store.compact_alert_log(spark, location)
    return log_store.load_alert_log(spark, location)


def to_alert_log_rows(spark: SparkSession, folder: str, version: str | None = None,
                      at: _dt.datetime | None = None) -> DataFrame:
    """Flagged prediction messages shaped as alert-log rows with one batch time."""
    flagged = alerts.alerts_only(inputs.predictions(spark, folder))
    return alerts.to_alert_log_rows(flagged, version, at)


def assign_log_ids(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Consecutive alert-log ids for the flagged messages in arrival order."""
    flagged = alerts.alerts_only(inputs.predictions(spark, folder, with_time=True))
    numbered = alerts.assign_log_ids(flagged.select("msg_ts", "msg_partition", "msg_offset", "amount",
                                                    "anomaly_score"), start)
    return numbered.select("id", "msg_partition", "msg_offset", "amount", "anomaly_score")


def monitor_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monitor_feed(inputs.predictions(spark, folder))


def score_series(spark: SparkSession, folder: str, segment: int = 1000) -> DataFrame:
    feed = reports.monitor_feed(inputs.predictions(spark, folder, with_time=True),
                                keep=("msg_ts", "msg_partition", "msg_offset"))
    return reports.score_series(feed, segment).select("seq", "segment", "msg_partition", "msg_offset", "score")


def latest_alert(spark: SparkSession, folder: str) -> DataFrame:
    feed = reports.monitor_feed(inputs.predictions(spark, folder, with_time=True),
                                keep=("msg_ts", "msg_partition", "msg_offset"))
    return reports.latest_alert(feed)


def load_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The alert log table, every row and column unchanged."""
    return log_store.load_alert_log(spark, f"{folder}/fraud_log.parquet")


def recent_alerts(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return reports.recent_alerts(load_alert_log(spark, folder), n)


def alert_summary(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return reports.alert_summary(load_alert_log(spark, folder), n)


def alert_log_report(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return reports.alert_log_report(load_alert_log(spark, folder), n)


def format_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.format_alerts(load_alert_log(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert-log row as one JSON object (nulls and non-finite numbers as null)."""
    log = load_alert_log(spark, folder)
    return log.select("id", encode_json(log, ALERT_LOG_COLUMNS).alias("value"))


def create_alert_log(spark: SparkSession, location: str) -> DataFrame:
    """Create the alert log at ``location`` when absent; return the table."""
    log_store.create_alert_log(spark, location)
    return log_store.load_alert_log(spark, location)


def append_feed_alerts(spark: SparkSession, folder: str, location: str, batch_id: int,
                       version: str | None, at: _dt.datetime) -> DataFrame:
    """Append the flagged prediction messages of ``folder`` to the log at ``location`` as one batch."""
    flagged = alerts.alerts_only(inputs.predictions(spark, folder, with_time=True))
    rows = alerts.to_alert_log_rows(flagged, version, at, keep=("msg_ts", "msg_partition", "msg_offset"))
    log_store.append_alert_log(spark, location, rows, batch_id)
    return log_store.load_alert_log(spark, location)


def alert_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged share of the prediction feed per hour of arrival, to watch the alert volume."""
    feed = reports.monitor_feed(inputs.predictions(spark, folder, with_time=True), keep=("msg_ts",))
    return reports.alert_rate_by_hour(feed)


def account_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every account involved in flagged transactions, for investigators."""
    return reports.account_alerts(alerts.alerts_only(inputs.predictions(spark, folder, with_time=True)))
