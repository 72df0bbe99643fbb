"""Jobs that learn and build features from the payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import features as feat
from ledgerwatch.operators import training
from ledgerwatch.operators.scaler import scaler_table
from ledgerwatch.plans import inputs
from ledgerwatch.schemas import PAYMENT_HISTORY
from ledgerwatch.sources.history import load_payment_history


def load_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all history files of the folder, CSV and Parquet, with their columns bound by name."""
    patterns = [f"{folder}/payment_history*.csv", f"{folder}/payment_history*.parquet"]
    return load_payment_history(spark, patterns)


def type_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transaction types with row counts, feature name and feature index."""
    return feat.vocabulary_table(inputs.history(spark, folder))


def one_hot_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each history row's type as indicators over the learned vocabulary."""
    history = inputs.history(spark, folder)
    return feat.one_hot(history, feat.type_vocabulary(history))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled features (money fields, then type indicators) and the label of each history row."""
    history = inputs.history(spark, folder)
    return feat.feature_matrix(history, feat.type_vocabulary(history))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """tx_id with the type and the five money fields."""
    return feat.select_features(inputs.history(spark, folder), keep=("tx_id",))


def normal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History rows labelled normal, all columns."""
    return feat.normal_rows(inputs.history(spark, folder)).select(*[f.name for f in PAYMENT_HISTORY.fields])


def split_train_validation(spark: SparkSession, folder: str) -> DataFrame:
    """tx_id and side of the seeded 80/20 split for every normal row."""
    return training.split_rows(inputs.history(spark, folder)).select("tx_id", "is_validation")


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature mean and population deviation on the training side."""
    stats = training.fit_history_scaler(inputs.history(spark, folder))
    return scaler_table(spark, stats)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled learning rows marked by side of the split."""
    history = inputs.history(spark, folder)
    stats = training.fit_history_scaler(history)
    return training.training_set(history, stats)


def cast_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five money fields of raw messages as doubles; non-numeric text fails the job."""
    return feat.cast_money_fields(inputs.raw_messages(spark, folder))
