"""Lasting changes in the rate of alerts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cut(flagged: np.ndarray, messages: np.ndarray, price: float = 10.0) -> list[int]:
    """Where to cut a series of counts into segments of constant rate: the start of each.

    A segment is worth the log-likelihood of its own rate less ``price``.  Starts that
    can't be part of a better cut any more are dropped, so a series with many changes
    takes time in proportion to its length.
    """
    k, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (flagged, messages))
    worth, before, starts = np.zeros(len(n)), np.zeros(len(n), np.int64), np.array([0])

    def part(x: np.ndarray, of: np.ndarray) -> np.ndarray:
        return x * np.log(np.where(x > 0, x, 1) / of)

    for end in range(1, len(n)):
        alerts, rows = k[end] - k[starts], n[end] - n[starts]
        likely = worth[starts] + part(alerts, rows) + part(rows - alerts, rows)
        best = int(np.argmax(likely))
        worth[end], before[end] = likely[best] - price, starts[best]
        starts = np.append(starts[likely >= worth[end]], end)
    cuts, end = [], len(n) - 1
    while end:
        end = int(before[end])
        cuts.append(end)
    return cuts[::-1]


def alert_rate_shifts(feed: DataFrame, price: float = 10.0) -> DataFrame:
    """Segments of constant alert rate of each ``type``, from its counts by clock hour.

    ``feed`` has ``type``, ``msg_ts`` and ``flagged``; rows without a type are left out.
    Hours are counted across the cluster first: a task gets one row for each hour of a type.
    """
    hours = (feed.where(F.col("type").isNotNull())
             .groupBy("type", F.date_trunc("hour", "msg_ts").cast("timestamp_ntz").alias("hour"))
             .agg(F.count("*").alias("messages"), F.count_if("flagged").alias("flagged")))

    def cut(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour")
        starts = best_cut(hours["flagged"].to_numpy(), hours["messages"].to_numpy(), price)
        segment = np.searchsorted(starts, np.arange(len(hours)), "right")
        found = hours.assign(segment=segment).groupby(["type", "segment"], as_index=False).agg(
            first_hour=("hour", "min"), last_hour=("hour", "max"), messages=("messages", "sum"), flagged=("flagged", "sum"))
        return found.assign(alert_rate=found["flagged"] / found["messages"])

    return hours.groupBy("type").applyInPandas(
        cut, "type string, segment int, first_hour timestamp_ntz, last_hour timestamp_ntz, messages long, flagged long, alert_rate double")
