"""Score transactions by autoencoder reconstruction error and flag anomalies.

Scoring is a stateless chain of projections with the model as literals: no
shuffle, no Python, the same for batch and streaming frames.  The score and
flag are emitted through a one-element ``inline`` so that a later filter on
them cannot be pushed back through the layer projections; such a push would
substitute the whole network into the filter condition and grow the plan
with every layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.network import (DetectorModel, add_reconstruction, add_scaled,
                                           complete_money, squared_error_mean)

DEFAULT_THRESHOLD = 0.05


def flag(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True exactly when the score is strictly above the threshold; NaN and null give false."""
    return F.coalesce(~F.isnan(score) & (score > F.lit(float(threshold))), F.lit(False))


def flag_anomalies(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   score: str = "anomaly_score", out: str = "is_fraud_prediction") -> DataFrame:
    """Recompute the flag column from the score column."""
    return df.withColumn(out, flag(F.col(score), threshold))


def _network(df: DataFrame, model: DetectorModel):
    """Append a validity marker, the scaled inputs and the reconstruction."""
    staged = df.select("*", complete_money(model).alias("_lw_ok"))
    staged, z = add_scaled(staged, model)
    staged, r = add_reconstruction(staged, model, z)
    return staged, z, r


def reconstruct(df: DataFrame, model: DetectorModel, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """``keep`` columns plus the network output array, null when a money field is null or NaN."""
    staged, _, r = _network(df.select(*keep, *_inputs(df, model, keep)), model)
    rec = F.when(F.col("_lw_ok"), F.array(*[F.col(c) for c in r]))
    return staged.select(*keep, rec.alias("reconstruction"))


def reconstruction_error(df: DataFrame, model: DetectorModel,
                         keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """``keep`` columns plus ``anomaly_score``: mean squared error in scaled space."""
    staged, z, r = _network(df.select(*keep, *_inputs(df, model, keep)), model)
    score = F.when(F.col("_lw_ok"), squared_error_mean(z, r))
    return staged.select(*keep, F.inline(F.array(F.struct(score.alias("anomaly_score")))))


def score_transactions(df: DataFrame, model: DetectorModel,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every input row and column, plus ``anomaly_score`` and ``is_fraud_prediction``.

    The score is null when a money field is null or NaN, and then the flag
    is false.  Rows are never dropped or reordered across partitions.
    """
    columns = df.columns
    staged, z, r = _network(df, model)
    score = F.when(F.col("_lw_ok"), squared_error_mean(z, r))
    result = F.struct(score.alias("anomaly_score"), F.lit(None).cast("boolean").alias("is_fraud_prediction"))
    scored = staged.select(*columns, F.inline(F.array(result)))
    # The flag reads the already materialised score column.
    return scored.withColumn("is_fraud_prediction", flag(F.col("anomaly_score"), threshold))


def explain_alerts(df: DataFrame, model: DetectorModel, threshold: float = DEFAULT_THRESHOLD,
                   keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """What each feature adds to the score of every flagged row.

    ``contributions`` has one element per feature in the model's order; they add up
    to ``anomaly_score``.  ``top_feature`` has the largest one, the earliest of equals.
    """
    staged, z, r = _network(df.select(*keep, *_inputs(df, model, keep)), model)
    score = F.when(F.col("_lw_ok"), squared_error_mean(z, r))
    parts = F.array(*[(F.col(a) - F.col(b)) * (F.col(a) - F.col(b)) / F.lit(float(model.width)) for a, b in zip(z, r)])
    result = F.struct(score.alias("anomaly_score"), parts.alias("contributions"))
    names = F.array(*[F.lit(name) for name in model.feature_names])
    largest = F.array_position("contributions", F.array_max("contributions")).cast("int")
    return (staged.select(*keep, F.inline(F.array(result)))
            .where(flag(F.col("anomaly_score"), threshold))
            .withColumn("top_feature", F.element_at(names, largest)))


def _inputs(df: DataFrame, model: DetectorModel, keep) -> list[str]:
    needed = {"type"} | {n for n in model.feature_names}
    return [c for c in df.columns if c in needed and c not in keep]
