"""Jobs that score transactions with a stored detector version."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.split import is_held_out
from ledgerwatch.operators import evaluation, features, isolation, scaler, scoring, sketches
from ledgerwatch.operators.features import complete_money_rows, normal_rows
from ledgerwatch.operators.network import ModelError
from ledgerwatch.operators.requests import accepted_requests
from ledgerwatch.operators.training import model_rows
from ledgerwatch.plans import inputs
from ledgerwatch.schemas import MONEY_FIELDS, PAYMENT_HISTORY, SCORE_SKETCHES
from ledgerwatch.session import checkpoint_dir, scratch_path
from ledgerwatch.sources.alert_log import create_alert_log, load_logged_messages
from ledgerwatch.sources.batches import commit_batch, read_folder_table
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.topics import Topic, read_messages, write_messages
from ledgerwatch.streaming.routing import (MESSAGE_KEY, MESSAGE_KEY_SCHEMA, Sinks, prediction_messages,
                                           route_results)

T_DEFAULT = scoring.DEFAULT_THRESHOLD


def parse_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message decoded into the 11 typed transaction fields."""
    return inputs.parsed_messages(spark, folder)


def align_features(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    return features.align_features(inputs.parsed_messages(spark, folder), inputs.model(spark, folder, version))


def apply_scaler(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    return scaler.apply_scaler(inputs.parsed_messages(spark, folder), inputs.model(spark, folder, version))


def reconstruct(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    return scoring.reconstruct(inputs.parsed_messages(spark, folder), inputs.model(spark, folder, version))


def reconstruction_error(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    return scoring.reconstruction_error(inputs.parsed_messages(spark, folder), inputs.model(spark, folder, version))


def score_transactions(spark: SparkSession, folder: str, version: str | None = None,
                       threshold: float = T_DEFAULT) -> DataFrame:
    """Every raw message with its 11 fields, anomaly score and flag."""
    return scoring.score_transactions(inputs.parsed_messages(spark, folder),
                                      inputs.model(spark, folder, version), threshold)


def scored_history(spark: SparkSession, folder: str, version: str | None = None,
                   threshold: float = T_DEFAULT) -> DataFrame:
    return scoring.score_transactions(inputs.history(spark, folder), inputs.model(spark, folder, version), threshold)


def score_history(spark: SparkSession, folder: str, version: str | None = None,
                  threshold: float = T_DEFAULT, output: str | None = None) -> DataFrame:
    """Score the whole history and write it as a Parquet table; returns the table."""
    output = output or scratch_path(spark, "scored-history")
    columns = [f.name for f in PAYMENT_HISTORY.fields] + ["anomaly_score", "is_fraud_prediction"]
    scored_history(spark, folder, version, threshold).select(*columns).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def threshold_sweep(spark: SparkSession, folder: str, version: str | None = None,
                    thresholds=evaluation.DEFAULT_THRESHOLDS) -> DataFrame:
    return evaluation.threshold_sweep(scored_history(spark, folder, version), thresholds)


def score_quantiles(spark: SparkSession, folder: str, version: str | None = None,
                    quantiles=evaluation.DEFAULT_QUANTILES) -> DataFrame:
    return evaluation.score_quantiles(scored_history(spark, folder, version), quantiles)


def detection_quality(spark: SparkSession, folder: str, version: str | None = None,
                      threshold: float = T_DEFAULT) -> DataFrame:
    return evaluation.detection_quality(scored_history(spark, folder, version, threshold))


def type_detection_quality(spark: SparkSession, folder: str, version: str | None = None,
                           threshold: float = T_DEFAULT) -> DataFrame:
    """Detection quality of a stored version per transaction type over the whole history."""
    return evaluation.detection_quality_by(scored_history(spark, folder, version, threshold), "type")


def _trained_at(spark: SparkSession, folder: str, version: str) -> _dt.datetime:
    return read_table(spark, folder, "model_versions").where(F.col("version") == version).first()["trained_at"]


def score_drift(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """How far each day's scores are from those before the version was trained, to see when it goes stale."""
    model = inputs.model(spark, folder, version)
    return evaluation.score_drift(scored_history(spark, folder, model.version), model.version,
                                  _trained_at(spark, folder, model.version))


def record_score_sketches(spark: SparkSession, folder: str, location: str, version: str | None = None,
                          until: _dt.date | None = None) -> str:
    """Score the days of the history that the sketches at ``location`` lack, and add theirs.

    Only days before ``until`` are taken (all by default); name the current day if it
    isn't over, since a day is never looked at again.  Returns the version.
    """
    model = inputs.model(spark, folder, version)
    known = read_folder_table(spark, location, SCORE_SKETCHES).where(F.col("version") == model.version)
    newest = known.agg(F.max("day")).first()[0]
    history, midnight = inputs.history(spark, folder), lambda day: F.lit(str(day)).cast("timestamp_ntz")
    if newest:
        history = history.where(F.col("created_at") >= midnight(newest + _dt.timedelta(days=1)))
    if until:
        history = history.where(F.col("created_at") < midnight(until))
    checkpoint_dir(spark)
    added = sketches.day_sketches(scoring.score_transactions(history, model), model.version,
                                  _trained_at(spark, folder, model.version)).checkpoint()
    if not added.isEmpty():
        commit_batch(spark, location, f"{model.version}-after-{newest or 'start'}", added.coalesce(1).write.parquet)
    return model.version


def sketched_score_drift(spark: SparkSession, folder: str, version: str | None = None,
                         location: str | None = None) -> DataFrame:
    """The drift report from stored sketches of each day's scores: only days that are new get scored."""
    location = location or scratch_path(spark, "score-sketches")
    version = record_score_sketches(spark, folder, location, version)
    return sketches.sketched_drift(read_folder_table(spark, location, SCORE_SKETCHES), version)


def explain_alerts(spark: SparkSession, folder: str, version: str | None = None,
                   threshold: float = T_DEFAULT) -> DataFrame:
    """What each feature adds to the score of every flagged message, for the analyst who checks it."""
    return scoring.explain_alerts(inputs.parsed_messages(spark, folder), inputs.model(spark, folder, version), threshold)


def _scores_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """``version``, ``isFraud`` and ``anomaly_score`` of every history row by each version that can score.

    The history is read once; each row passes through all networks.
    """
    scored = inputs.history(spark, folder).select("type", *MONEY_FIELDS, "isFraud")
    found = []
    for row in read_table(spark, folder, "model_versions").select("version").collect():
        try:
            model = inputs.model(spark, folder, row["version"])
        except ModelError:
            continue
        name = f"score_{len(found)}"
        scored = (scoring.score_transactions(scored, model).drop("is_fraud_prediction")
                  .withColumnRenamed("anomaly_score", name))
        found.append(F.struct(F.lit(model.version).alias("version"), F.col(name).alias("anomaly_score")))
    if not found:
        return spark.createDataFrame([], "version string, isFraud int, anomaly_score double")
    return scored.select("isFraud", F.inline(F.array(*found))).select("version", "isFraud", "anomaly_score")


def compare_versions(spark: SparkSession, folder: str) -> DataFrame:
    """How well each stored version separates fraud from normal history, to decide which one to serve.

    A version that can't score keeps its row, without scored rows.
    """
    versions = read_table(spark, folder, "model_versions").select("version", "trained_at")
    none = F.lit(0).cast("long")
    return versions.join(evaluation.separation(_scores_by_version(spark, folder)), "version", "left").select(
        "version", "trained_at", F.coalesce("normal_rows", none).alias("normal_rows"),
        F.coalesce("fraud_rows", none).alias("fraud_rows"), "auc")


def compare_detectors(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """How well an isolation forest separates fraud from normal history, beside the stored versions that can score.

    ``detector`` is a version, or ``isolation forest``.
    """
    history = inputs.history(spark, folder)
    forest = isolation.fit_isolation_forest(model_rows(history).where("NOT is_validation"),
                                            features.feature_names(features.type_vocabulary(history)), seed=seed)
    isolated = isolation.isolation_scores(history, forest, ("isFraud",)).select(
        F.lit("isolation forest").alias("version"), "isFraud", F.col("isolation_score").alias("anomaly_score"))
    return (evaluation.separation(_scores_by_version(spark, folder).unionByName(isolated))
            .withColumnRenamed("version", "detector"))


def held_out_rows(history: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Normal, complete history rows on the validation side of the split."""
    return complete_money_rows(normal_rows(history)).filter(is_held_out(F.col("tx_id"), fraction, seed))


def validation_loss(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    model = inputs.model(spark, folder, version)
    rows = held_out_rows(inputs.history(spark, folder))
    return evaluation.validation_loss(scoring.score_transactions(rows, model), model.version)


def calibrate_threshold(spark: SparkSession, folder: str, version: str | None = None, q: float = 0.99) -> DataFrame:
    model = inputs.model(spark, folder, version)
    rows = held_out_rows(inputs.history(spark, folder))
    return evaluation.calibrate_threshold(scoring.score_transactions(rows, model), model.version, q)


def score_requests(spark: SparkSession, folder: str, version: str | None = None,
                   threshold: float = T_DEFAULT) -> DataFrame:
    """Accepted ingest requests scored as the ingest-then-score path does."""
    accepted = accepted_requests(inputs.api_requests(spark, folder))
    return scoring.score_transactions(accepted, inputs.model(spark, folder, version), threshold)


def _message_sink(spark: SparkSession, name: str, location: str | None) -> Topic:
    return Topic("json", location or scratch_path(spark, name))


def write_prediction_messages(spark: SparkSession, folder: str, version: str | None = None,
                              threshold: float = T_DEFAULT, location: str | None = None,
                              batch_id: int = 0) -> DataFrame:
    """Publish every scored message to a predictions folder topic and read it back."""
    sink = _message_sink(spark, "predictions", location)
    scored = score_transactions(spark, folder, version, threshold)
    write_messages(spark, prediction_messages(scored), sink, batch_id, MESSAGE_KEY)
    return read_messages(spark, sink, MESSAGE_KEY_SCHEMA)


def write_alert_messages(spark: SparkSession, folder: str, version: str | None = None,
                         threshold: float = T_DEFAULT, location: str | None = None,
                         batch_id: int = 0) -> DataFrame:
    """Publish the flagged messages to an alerts folder topic and read it back (nothing when none)."""
    sink = _message_sink(spark, "alerts", location)
    scored = score_transactions(spark, folder, version, threshold)
    alerts = scored.filter(F.col("is_fraud_prediction"))
    if not alerts.isEmpty():
        write_messages(spark, prediction_messages(alerts), sink, batch_id, MESSAGE_KEY)
    return read_messages(spark, sink, MESSAGE_KEY_SCHEMA)


def route_all_messages(spark: SparkSession, folder: str, version: str | None = None,
                       threshold: float = T_DEFAULT, workdir: str | None = None,
                       batch_id: int = 0) -> DataFrame:
    """Treat every raw message as one batch, route it, and list what each sink received."""
    workdir = workdir or scratch_path(spark, "route")
    sinks = Sinks(Topic("json", f"{workdir}/predictions"), Topic("json", f"{workdir}/alerts"),
                  f"{workdir}/alert_log")
    create_alert_log(spark, sinks.alert_log)
    model = inputs.model(spark, folder, version)
    scored = scoring.score_transactions(inputs.parsed_messages(spark, folder, with_time=True), model, threshold)
    route_results(spark, scored, batch_id, sinks, model.version)
    preds = read_messages(spark, sinks.predictions, MESSAGE_KEY_SCHEMA).select(
        F.lit("predictions").alias("sink"), *MESSAGE_KEY)
    alerts = read_messages(spark, sinks.alerts, MESSAGE_KEY_SCHEMA).select(F.lit("alerts").alias("sink"), *MESSAGE_KEY)
    logged = load_logged_messages(spark, sinks.alert_log).select(F.lit("alert_log").alias("sink"), *MESSAGE_KEY)
    return preds.unionByName(alerts).unionByName(logged)
