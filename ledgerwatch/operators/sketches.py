"""The scores of each day as a mergeable sketch, to follow drift without scoring old rows again.

A sketch keeps some thousand values that stand for all scores of its day, however
many there are.  Sketches of several days merge into one of all of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranks read from a sketch of this size are off by about 0.15% of its rows.
SKETCH_SIZE = 2000
_POINTS = 1000


def day_sketches(scored: DataFrame, version: str, trained_at: _dt.datetime, size: int = SKETCH_SIZE) -> DataFrame:
    """``rows``, ``total`` and ``sketch`` of the scores of each day of ``created_at``.

    The day on which the version was trained has a row for each side of ``trained_at``.
    Null and NaN scores don't count; rows without a time are left out.
    """
    score = F.when(~F.isnan("anomaly_score"), F.col("anomaly_score"))
    is_recent = F.col("created_at") >= F.lit(trained_at).cast("timestamp_ntz")
    return (scored.where(F.col("created_at").isNotNull())
            .groupBy(F.lit(version).alias("version"), F.to_date("created_at").alias("day"), is_recent.alias("is_recent"))
            .agg(F.count(score).alias("rows"), F.sum(score).alias("total"),
                 F.kll_sketch_agg_double(score, F.lit(size)).alias("sketch")))


def sketched_drift(sketches: DataFrame, version: str) -> DataFrame:
    """Scores of each day since a version was trained against all before, from its ``day_sketches`` alone.

    Counts and means are exact.  ``ks``, the largest difference between the shares of
    scores up to any value, is off by less than 0.01 with sketches of the usual size.
    """
    middles = F.lit([(n + 0.5) / _POINTS for n in range(_POINTS)])
    sides = (sketches.where(F.col("version") == version).groupBy(F.when(F.col("is_recent"), F.col("day")).alias("day"))
             .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.kll_merge_agg_double("sketch").alias("sketch"))
             .select("day", "rows", (F.col("total") / F.nullif("rows", F.lit(0))).alias("mean"),
                     F.when(F.col("rows") > 0, F.kll_sketch_get_quantile_double("sketch", middles)).alias("points")))
    before = sides.where(F.col("day").isNull()).first()  # one row of _POINTS values
    baseline_rows, baseline_mean, baseline = before[1:] if before else (0, None, None)
    days = sides.where(F.col("day").isNotNull())

    point = lambda old, new: lambda x: F.struct(x.alias("score"), F.lit(old).alias("old"), F.lit(new).alias("new"))
    earlier = F.lit(baseline or []).cast("array<double>")
    upto = Window.partitionBy("day").orderBy("score")  # equal scores count together
    gap = F.abs(F.sum("old").over(upto) - F.sum("new").over(upto)) / _POINTS
    distances = (days.select("day", F.inline(F.concat(F.transform(earlier, point(1, 0)), F.transform("points", point(0, 1)))))
                 .select("day", gap.alias("gap")).groupBy("day").agg(F.max("gap").alias("ks")))
    return days.join(distances, "day", "left").select(
        "day", F.lit(version).alias("version"), F.lit(baseline_rows).cast("long").alias("baseline_rows"),
        F.col("rows").alias("day_rows"), F.lit(baseline_mean).cast("double").alias("baseline_mean"),
        F.col("mean").alias("day_mean"), F.when(F.lit(bool(baseline_rows)), F.col("ks")).alias("ks"))
