"""Jobs for investigators and model owners over the payment history, the live topic and the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.split import is_held_out
from ledgerwatch.operators import balances, drift, isolation, probability, proximity, reports
from ledgerwatch.operators.features import feature_names, type_vocabulary
from ledgerwatch.operators.training import model_rows
from ledgerwatch.plans import inputs
from ledgerwatch.plans.scoring import scored_history


def fraud_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by how closely their payments tie them to known fraud, to find accomplices."""
    return proximity.fraud_proximity(inputs.history(spark, folder))


def balance_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The balance before each payment against the one the account's last payment left."""
    return balances.balance_gaps(inputs.history(spark, folder))


def isolation_scores(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Scores of the whole history by an isolation forest of its normal training rows."""
    history = inputs.history(spark, folder)
    train = model_rows(history).where("NOT is_validation")
    forest = isolation.fit_isolation_forest(train, feature_names(type_vocabulary(history)), seed=seed)
    return isolation.isolation_scores(history, forest)


def fraud_probability(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """What a stored version's scores mean as fraud probabilities, checked on held-out history."""
    scored = scored_history(spark, folder, version)
    return probability.fraud_probability(scored.withColumn("held_out", is_held_out(F.col("tx_id"))))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the live topic's transactions are from the history, feature by feature."""
    return drift.feature_drift(inputs.history(spark, folder), inputs.parsed_messages(spark, folder))


def review_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Logged alerts drawn at random for manual review, larger amounts more often."""
    return reports.review_sample(inputs.fraud_log(spark, folder), n, seed)
