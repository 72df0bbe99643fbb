"""Jobs that train, store and load detector versions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import scoring, training
from ledgerwatch.operators.autoencoder import TrainingConfig
from ledgerwatch.plans import inputs
from ledgerwatch.plans.streams import archive_transactions
from ledgerwatch.schemas import MODEL_LAYERS, MONEY_FIELDS
from ledgerwatch.session import scratch_path
from ledgerwatch.sources import model_store
from ledgerwatch.sources.tables import read_table


def model_version_rows(versions: DataFrame, layers: DataFrame, version: str | None = None) -> DataFrame:
    """Layer rows of one version with its feature order and scaler repeated.

    The version is loaded and checked first, so the job fails before any
    scoring when a part is missing or inconsistent.
    """
    model = model_store.load_model(versions, layers, version)
    head = versions.filter(F.col("version") == F.lit(model.version)).select(
        "version", "feature_names", "scaler_mean", "scaler_scale")
    rows = layers.filter(F.col("version") == F.lit(model.version)).dropDuplicates(["version", "layer"])
    # Both sides hold one version's rows only: a handful, so broadcasting is bounded.
    return rows.join(F.broadcast(head), "version").select(
        *[f.name for f in MODEL_LAYERS.fields], "feature_names", "scaler_mean", "scaler_scale")


def load_model_version(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    return model_version_rows(read_table(spark, folder, "model_versions"),
                              read_table(spark, folder, "model_layers"), version)


def save_model_version(spark: SparkSession, store: str, source_version: str, new_name: str,
                       trained_at: _dt.datetime | None = None) -> DataFrame:
    """Save a copy of ``source_version`` as ``new_name`` in the store; return the version table."""
    model = model_store.load_model_from_store(spark, store, source_version)
    renamed = type(model)(new_name, model.feature_names, model.scaler_mean, model.scaler_scale, model.layers)
    model_store.save_model(spark, renamed, store, trained_at)
    versions, _ = model_store.read_store(spark, store)
    return versions


def train(spark: SparkSession, folder: str, config: TrainingConfig = TrainingConfig(),
          version: str | None = None) -> training.TrainingResult:
    return training.fit_autoencoder(spark, inputs.history(spark, folder), config,
                                    version or training.new_version_name())


def train_detector(spark: SparkSession, folder: str, store: str | None = None,
                   config: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Train a new version from the history, save it to the store and summarise it."""
    store = store or scratch_path(spark, "model-store")
    result = train(spark, folder, config)
    model_store.save_model(spark, result.model, store)
    return training_summary(spark, result)


def training_summary(spark: SparkSession, result: training.TrainingResult) -> DataFrame:
    m = result.model
    row = [(m.version, list(m.feature_names), list(m.scaler_mean), list(m.scaler_scale), result.train_rows,
            result.validation_rows, result.epochs_run, result.best_validation_loss)]
    return spark.createDataFrame(row, "version STRING, feature_names ARRAY<STRING>, scaler_mean ARRAY<DOUBLE>, "
                                      "scaler_scale ARRAY<DOUBLE>, train_rows BIGINT, validation_rows BIGINT, "
                                      "epochs_run INT, best_validation_loss DOUBLE")


def history_table(spark: SparkSession, result: training.TrainingResult) -> DataFrame:
    rows = [(r.epoch, r.train_loss, r.validation_loss, r.kept) for r in result.history]
    return spark.createDataFrame(rows, "epoch INT, train_loss DOUBLE, validation_loss DOUBLE, kept BOOLEAN")


def training_history(spark: SparkSession, folder: str, config: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Per-epoch training and validation loss, and which epoch was kept."""
    return history_table(spark, train(spark, folder, config))


def fit_autoencoder(spark: SparkSession, folder: str, config: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Fit the network and return its layers in the store's layer layout."""
    result = train(spark, folder, config)
    _, layers = model_store.model_rows(spark, result.model, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
    return layers


def retrain_and_rescore(spark: SparkSession, folder: str, store: str | None = None,
                        threshold: float = scoring.DEFAULT_THRESHOLD,
                        config: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Train and save a new version, then score the history with the saved version."""
    store = store or scratch_path(spark, "model-store")
    result = train(spark, folder, config)
    name = model_store.save_model(spark, result.model, store)
    saved = model_store.load_model_from_store(spark, store, name)
    scored = scoring.score_transactions(inputs.history(spark, folder), saved, threshold)
    return scored.select("tx_id", "anomaly_score", "is_fraud_prediction",
                         F.lit(saved.version).alias("model_version"))


def history_and_archive(history: DataFrame, archived: DataFrame) -> DataFrame:
    """Learning rows of the payment history and of the archive under one text key, ``tx_id``.

    An archived transaction is known by the place of its message, ``partition:offset``.
    """
    fields = ["type", *MONEY_FIELDS, "isFraud"]
    place = F.concat_ws(":", "msg_partition", "msg_offset")
    return history.select(F.col("tx_id").cast("string").alias("tx_id"), *fields).unionByName(
        archived.select(place.alias("tx_id"), *fields))


def retrain_from_archive(spark: SparkSession, folder: str, archived: DataFrame | None = None, store: str | None = None,
                         config: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Train and save a new version from the history and the transactions archived since; summarise it.

    Without ``archived``, the raw topic is archived first.  Nothing is saved if no
    training row remains.
    """
    archived = archive_transactions(spark, folder) if archived is None else archived
    store = store or scratch_path(spark, "model-store")
    result = training.fit_autoencoder(spark, history_and_archive(inputs.history(spark, folder), archived), config,
                                      training.new_version_name())
    model_store.save_model(spark, result.model, store)
    return training_summary(spark, result)
