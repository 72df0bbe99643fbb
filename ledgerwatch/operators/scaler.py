"""Standard scaling fitted on the training rows of the history."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.network import DetectorModel, feature_column
from ledgerwatch.schemas import MONEY_FIELDS


@dataclass(frozen=True)
class ScalerStats:
    feature_names: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    rows: int


def fit_scaler(train: DataFrame, names: list[str]) -> ScalerStats:
    """Mean and population standard deviation of each feature over ``train``.

    Money features take one aggregation pass (partial sums merged map-side).
    Type indicators come from one grouped count of ``type``: an indicator
    with share p of the rows has mean p and deviation sqrt(p * (1 - p)), so
    the per-row work does not grow with the vocabulary.  A zero deviation
    becomes 1.0, and a feature with no rows gets mean 0 and scale 1.
    """
    from ledgerwatch.operators.network import TYPE_PREFIX
    money = [n for n in names if not n.startswith(TYPE_PREFIX)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for k, name in enumerate(money):
        x = feature_column(name)
        aggs.append(F.avg(x).alias(f"_m{k}"))
        aggs.append(F.stddev_pop(x).alias(f"_s{k}"))
    row = train.agg(*aggs).collect()[0]
    rows = int(row["_rows"])
    stats = {}
    for k, name in enumerate(money):
        stats[name] = (row[f"_m{k}"], row[f"_s{k}"])
    if len(money) < len(names):
        # One row per distinct type: the result is as small as the vocabulary.
        counts = {r["type"]: r["n"] for r in train.filter(F.col("type").isNotNull())
                  .groupBy("type").agg(F.count(F.lit(1)).alias("n")).collect()}
        for name in names:
            if name.startswith(TYPE_PREFIX):
                n = counts.get(name[len(TYPE_PREFIX):], 0)
                p = n / rows if rows else None
                stats[name] = (p, None if p is None else math.sqrt(p * (1.0 - p)))
    means, scales = [], []
    for name in names:
        m, sd = stats[name]
        means.append(0.0 if m is None else float(m))
        scales.append(1.0 if (sd is None or sd == 0.0) else float(sd))
    return ScalerStats(tuple(names), tuple(means), tuple(scales), rows)


def scaler_table(spark: SparkSession, stats: ScalerStats) -> DataFrame:
    rows = [(n, k + 1, stats.mean[k], stats.scale[k]) for k, n in enumerate(stats.feature_names)]
    return spark.createDataFrame(rows, "feature_name STRING, feature_index INT, mean DOUBLE, scale DOUBLE")


def scaled_array(names: list[str], mean, scale) -> Column:
    """z_k = (x_k - mean_k) / scale_k for every feature, indicators included.

    A null or NaN money value gives a null element.
    """
    cols = []
    for k, name in enumerate(names):
        x = feature_column(name)
        cols.append((x - F.lit(float(mean[k]))) / F.lit(float(scale[k])))
    return F.array(*cols)


def apply_scaler(df: DataFrame, model: DetectorModel, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """``keep`` columns plus ``z``, the model's scaled feature array."""
    return df.select(*keep, scaled_array(list(model.feature_names), model.scaler_mean,
                                         model.scaler_scale).alias("z"))
