"""Measure a detector version against the labelled history.

Apart from the drift report, every figure is one aggregation pass over the
scored rows: partial counts and quantile sketches are merged map-side, so the
shuffle carries one small row per partition whatever the history size.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_dir

DEFAULT_THRESHOLDS = (0.05, 0.1, 0.5, 1.0, 3.0)
DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Relative rank error of the quantile sketch is 1 / accuracy: 1e-4 of the rows.
QUANTILE_ACCURACY = 10000


def _usable(score: str = "anomaly_score"):
    return F.col(score).isNotNull() & ~F.isnan(F.col(score))


def threshold_sweep(scored: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Per threshold: rows with a score, rows flagged (score > t), flagged fraud rows."""
    s = F.col("anomaly_score")
    aggs = [F.count_if(_usable()).alias("rows_scored")]
    for k, t in enumerate(thresholds):
        hit = _usable() & (s > F.lit(float(t)))
        aggs.append(F.count_if(hit).alias(f"f{k}"))
        aggs.append(F.count_if(hit & (F.col("isFraud") == F.lit(1))).alias(f"ff{k}"))
    wide = scored.agg(*aggs)
    pairs = ", ".join(f"CAST({float(t)!r} AS DOUBLE), f{k}, ff{k}" for k, t in enumerate(thresholds))
    return wide.select(
        F.expr(f"stack({len(thresholds)}, {pairs}) AS (threshold, flagged, flagged_fraud)"),
        "rows_scored").select("threshold", "rows_scored", "flagged", "flagged_fraud")


def score_quantiles(scored: DataFrame, quantiles=DEFAULT_QUANTILES) -> DataFrame:
    """Approximate score quantiles (rank error within 1e-4 of the row count)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = scored.filter(_usable()).agg(
        F.percentile_approx("anomaly_score", qs, QUANTILE_ACCURACY).alias("v"))
    return values.select(F.posexplode("v").alias("i", "score")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("score"))


def detection_quality(scored: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of the flag against ``isFraud``."""
    labelled = scored.filter(F.col("isFraud").isNotNull())
    flagged = F.col("is_fraud_prediction")
    fraud = F.col("isFraud") == F.lit(1)
    normal = F.col("isFraud") == F.lit(0)
    counts = labelled.agg(
        F.count_if(flagged & fraud).alias("tp"), F.count_if(flagged & normal).alias("fp"),
        F.count_if(~flagged & fraud).alias("fn"), F.count_if(~flagged & normal).alias("tn"))
    ratio = lambda a, b: F.when((F.col(a) + F.col(b)) > 0, F.col(a) / (F.col(a) + F.col(b)))
    return counts.select("tp", "fp", "fn", "tn", ratio("tp", "fp").alias("precision"),
                         ratio("tp", "fn").alias("recall"))


def detection_quality_by(scored: DataFrame, key: str = "type") -> DataFrame:
    """Confusion counts, precision and recall per value of ``key`` (one grouped aggregation).

    The grouping key has few values (transaction types), and partial counts
    are merged map-side, so a hot type costs no more than its share of rows.
    """
    labelled = scored.filter(F.col("isFraud").isNotNull())
    flagged = F.col("is_fraud_prediction")
    fraud = F.col("isFraud") == F.lit(1)
    normal = F.col("isFraud") == F.lit(0)
    counts = labelled.groupBy(key).agg(
        F.count_if(flagged & fraud).alias("tp"), F.count_if(flagged & normal).alias("fp"),
        F.count_if(~flagged & fraud).alias("fn"), F.count_if(~flagged & normal).alias("tn"))
    ratio = lambda a, b: F.when((F.col(a) + F.col(b)) > 0, F.col(a) / (F.col(a) + F.col(b)))
    return counts.select(key, "tp", "fp", "fn", "tn", ratio("tp", "fp").alias("precision"),
                         ratio("tp", "fn").alias("recall"))


def calibrate_threshold(scored: DataFrame, version: str | None, q: float = 0.99) -> DataFrame:
    """A threshold at quantile ``q`` of the scores, with the number of scores."""
    usable = scored.filter(_usable())
    return usable.agg(F.count(F.lit(1)).alias("rows"),
                      F.percentile_approx("anomaly_score", F.lit(float(q)), QUANTILE_ACCURACY).alias("threshold")
                      ).select(F.lit(version).cast("string").alias("version"),
                               F.lit(float(q)).alias("q"), "rows", "threshold")


def _won_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each version in a partition sorted by score, and the pairs that its fraud rows win there."""
    totals: dict[str, list] = {}
    for batch in batches:
        versions = batch["version"].dictionary_encode()
        kind = versions.indices.to_numpy()
        normal, fraud = (batch[name].to_numpy() for name in ("normal", "fraud"))
        for number, version in enumerate(versions.dictionary.to_pylist()):
            normals, frauds = normal[kind == number], fraud[kind == number]
            found = totals.setdefault(version, [batch["part"][0].as_py(), version, 0, 0, 0.0])
            below = found[2] + np.cumsum(normals) - normals
            found[2] += int(normals.sum())
            found[3] += int(frauds.sum())
            found[4] += float((frauds * (below + normals / 2)).sum())
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*totals.values())],
                                         names=["part", "version", "normal", "fraud", "won"])


def separation(scored: DataFrame) -> DataFrame:
    """How well the scores of each ``version`` tell fraud from normal rows, at any threshold.

    ``auc`` is the share of pairs of a fraud and a normal row in which the fraud
    row scores higher, equal scores counting one half; null without such a pair.
    Equal scores are counted first.  The distinct ones are range-partitioned, so
    pairs within a partition need one running count, and pairs across partitions
    only their totals.  Partitions are sorted by the score alone, which is far
    cheaper than by version and score.
    """
    counts = (scored.where(_usable() & F.col("isFraud").isin(0, 1)).groupBy("version", "anomaly_score")
              .agg(F.count_if(F.col("isFraud") == 0).alias("normal"), F.count_if(F.col("isFraud") == 1).alias("fraud"))
              .repartitionByRange("anomaly_score").withColumn("part", F.spark_partition_id()))
    parts = counts.sortWithinPartitions("anomaly_score").mapInArrow(
        _won_pairs, "part long, version string, normal long, fraud long, won double")
    lower = Window.partitionBy("version").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("normal").over(lower), F.lit(0))
    totals = (parts.withColumn("won", F.col("won") + F.col("fraud") * below.cast("double")).groupBy("version")
              .agg(F.sum("normal").alias("normal_rows"), F.sum("fraud").alias("fraud_rows"), F.sum("won").alias("won")))
    pairs = F.col("normal_rows").cast("double") * F.col("fraud_rows")
    return totals.select("version", "normal_rows", "fraud_rows", F.when(pairs > 0, F.col("won") / pairs).alias("auc"))


def validation_loss(scored: DataFrame, version: str | None) -> DataFrame:
    """Mean score over the given (held-out) rows, with their count."""
    return scored.agg(F.count(F.lit(1)).alias("validation_rows"),
                      F.avg("anomaly_score").alias("validation_loss")
                      ).select(F.lit(version).cast("string").alias("version"), "validation_rows", "validation_loss")


def score_drift(scored: DataFrame, version: str, trained_at: _dt.datetime) -> DataFrame:
    """Scores of each day since ``trained_at`` against all scores before it.

    ``ks`` is the largest difference between the two cumulative distributions.
    Equal scores are counted first; the distinct ones are range-partitioned, so
    that running counts need only the totals of the lower partitions and no
    task sees a whole day.
    """
    spark = scored.sparkSession
    checkpoint_dir(spark)
    recent = F.col("created_at") >= F.lit(trained_at).cast("timestamp_ntz")
    # The baseline is the group without a day.
    counts = (scored.where(F.col("created_at").isNotNull())
              .groupBy(F.when(recent, F.to_date("created_at")).alias("day"),
                       F.when(_usable(), F.col("anomaly_score")).alias("score"))
              .agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange("score").withColumn("part", F.spark_partition_id()).checkpoint())
    has_score = F.col("score").isNotNull()
    totals = counts.groupBy("day").agg(F.coalesce(F.sum(F.when(has_score, F.col("n"))), F.lit(0)).alias("rows"),
                                       F.sum(F.col("score") * F.col("n")).alias("total"))
    totals = totals.select("day", "rows", (F.col("total") / F.nullif("rows", F.lit(0))).alias("mean"))
    before = totals.where(F.col("day").isNull()).agg(F.coalesce(F.max("rows"), F.lit(0)).alias("baseline_rows"),
                                                     F.max("mean").alias("baseline_mean"))
    baseline_rows, baseline_mean = before.first()

    # Running counts up to and below each score of a day, first within the partition.
    upto = Window.partitionBy("part").orderBy("score").rangeBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("part", "score")
    own = F.when(F.col("day").isNull(), F.col("n")).otherwise(0)
    points = (counts.where(has_score)
              .withColumn("base_upto", F.sum(own).over(upto)).withColumn("base_here", F.sum(own).over(same))
              .where(F.col("day").isNotNull())
              .withColumn("day_upto", F.sum("n").over(Window.partitionBy("part", "day").orderBy("score"))))
    # Then the totals of the lower partitions: one row for each partition and day.
    lower = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.where(has_score).groupBy("part", "day").agg(F.sum("n").alias("n"))
    base_lower = (parts.groupBy("part").agg(F.sum(own).alias("n"))
                  .select("part", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("base_lower")))
    day_lower = parts.where(F.col("day").isNotNull()).select(
        "part", "day", F.coalesce(F.sum("n").over(lower.partitionBy("day")), F.lit(0)).alias("day_lower"))
    days = totals.where(F.col("day").isNotNull()).withColumnRenamed("rows", "day_rows")
    base = F.lit(baseline_rows or None)
    base_upto, day_upto = F.col("base_lower") + F.col("base_upto"), F.col("day_lower") + F.col("day_upto")
    gap = F.greatest(
        F.abs(base_upto / base - day_upto / F.col("day_rows")),
        F.abs((base_upto - F.col("base_here")) / base - (day_upto - F.col("n")) / F.col("day_rows")))
    distance = (points.join(base_lower, "part").join(day_lower, ["part", "day"]).join(days, "day")
                .groupBy("day").agg(F.max(gap).alias("ks")))
    return days.join(distance, "day", "left").select(
        "day", F.lit(version).alias("version"), F.lit(baseline_rows).cast("long").alias("baseline_rows"), "day_rows",
        F.lit(baseline_mean).cast("double").alias("baseline_mean"), F.col("mean").alias("day_mean"), "ks")
