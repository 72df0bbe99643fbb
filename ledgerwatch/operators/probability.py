"""Fraud probabilities from anomaly scores: the best fit that never falls as the score rises.

Rows are counted by score and split into score ranges.  Each range pools neighbours
whose fraud rate falls, and the pools of all ranges are pooled once more; the result is
that of a single pass.  Ranges leave few pools: n rows have at most about n**(2/3)
different rising rates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.ordering import last_known

_POOLS = "score_from double, score_to double, fit_rows long, fit_fraud long"


def pooled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool neighbours, sorted by score, until the share of fraud rises from each to the next."""
    pools: list[list] = []
    for frame in frames:
        for low, high, rows, fraud in frame.itertuples(index=False):
            # Compared as whole numbers: a / b >= c / d.
            while pools and pools[-1][3] * rows >= fraud * pools[-1][2]:
                before = pools.pop()
                low, rows, fraud = before[0], before[2] + rows, before[3] + fraud
            pools.append([low, high, rows, fraud])
    yield pd.DataFrame(pools, columns=["score_from", "score_to", "fit_rows", "fit_fraud"])


def fraud_probability(scored: DataFrame, held_out: str = "held_out") -> DataFrame:
    """The probability of each range of scores, with the held-out rows that fall into it.

    ``scored`` has ``anomaly_score``, ``isFraud`` and a flag for held-out rows.  Rows
    with another label, or without a score, are left out.  Scores below the first range
    count to it.
    """
    usable = F.col("anomaly_score").isNotNull() & ~F.isnan("anomaly_score") & F.col("isFraud").isin(0, 1)
    counts = (scored.where(usable).groupBy(F.col(held_out).alias("held_out"), F.col("anomaly_score").alias("score"))
              .agg(F.count("*").alias("rows"), F.sum(F.col("isFraud").cast("long")).alias("fraud")))
    fit = counts.where("NOT held_out").select("score", F.col("score").alias("score_to"), "rows", "fraud")
    ranges = fit.repartitionByRange("score").sortWithinPartitions("score").mapInPandas(pooled, _POOLS)
    pools = ranges.repartition(1).sortWithinPartitions("score_from").mapInPandas(pooled, _POOLS)
    numbered = pools.select(F.monotonically_increasing_id().alias("block") + 1, *pools.columns).toDF("block", *pools.columns).checkpoint()

    # Each held-out score belongs to the last range that starts at or below it.
    none = F.lit(None).cast("long")
    points = numbered.select(F.col("score_from").alias("score"), F.lit(0).alias("turn"), "block", none.alias("rows"), none.alias("fraud"))
    points = points.unionByName(counts.where("held_out").select("score", F.lit(1).alias("turn"), none.alias("block"), "rows", "fraud"))
    placed = last_known(points.withColumn("all", F.lit(0)), "all", ["score", "turn"], "block", "range")
    found = placed.where("turn = 1").groupBy(F.coalesce("range", F.lit(1)).cast("long").alias("block")).agg(
        F.sum("rows").alias("heldout_rows"), F.sum("fraud").alias("heldout_fraud"))
    zero = F.lit(0).cast("long")
    return numbered.join(found, "block", "left").select(
        *numbered.columns, (F.col("fit_fraud") / F.col("fit_rows")).alias("probability"),
        F.coalesce("heldout_rows", zero).alias("heldout_rows"), F.coalesce("heldout_fraud", zero).alias("heldout_fraud"))
