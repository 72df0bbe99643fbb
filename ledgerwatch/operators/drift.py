"""How the transactions of a live topic differ from the history, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.json_fields import nan_to_null
from ledgerwatch.operators.network import TYPE_PREFIX
from ledgerwatch.operators.ordering import running_totals
from ledgerwatch.schemas import MONEY_FIELDS


def feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Row counts, means and the distance ``ks`` of each feature between two sets of transactions.

    ``ks`` is the largest difference between the shares of values up to any value.
    Features are the money fields and an indicator for each type on either side; null
    and NaN values don't count.  Equal values are counted first, and running counts
    continue across ranges of values, so no task sees all values of a feature.
    """
    sides = [history.select("type", *MONEY_FIELDS, F.lit(1).alias("old")), live.select("type", *MONEY_FIELDS, F.lit(0).alias("old"))]
    rows = sides[0].unionByName(sides[1])
    values = rows.select("old", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature_name"), nan_to_null(F.col(name)).alias("value")) for name in MONEY_FIELDS])))
    count = lambda side: F.count_if(F.col("old") == side)
    money = values.groupBy("feature_name", "value").agg(count(1).alias("history_n"), count(0).alias("live_n"))
    known = money.where(F.col("value").isNotNull())
    points = running_totals(known, "feature_name", ["value"], {"history_upto": "history_n", "live_upto": "live_n"})
    mean = lambda n: F.sum(F.when(F.col(n) > 0, F.col("value") * F.col(n))) / F.nullif(F.sum(n), F.lit(0))
    totals = money.groupBy("feature_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(n))), F.lit(0)).alias(f"{side}_rows")
          for side, n in (("history", "history_n"), ("live", "live_n"))])
    means = known.groupBy("feature_name").agg(mean("history_n").alias("history_mean"), mean("live_n").alias("live_mean"))
    share = lambda side: F.col(f"{side}_upto") / F.nullif(F.col(f"{side}_rows"), F.lit(0))
    distances = (points.join(F.broadcast(totals), "feature_name")  # one row for each money field
                 .groupBy("feature_name").agg(F.max(F.abs(share("history") - share("live"))).alias("ks")))
    fields = totals.join(means, "feature_name", "left").join(distances, "feature_name", "left")

    types = rows.where(F.col("type").isNotNull()).groupBy("type").agg(count(1).alias("history_n"), count(0).alias("live_n"))
    typed = [n or 0 for n in types.agg(F.sum("history_n"), F.sum("live_n")).first()]
    rate = lambda side: F.col(f"{side}_n") / F.nullif(f"{side}_rows", F.lit(0))
    indicators = types.select("*", *[F.lit(n).cast("long").alias(f"{side}_rows") for side, n in zip(("history", "live"), typed)]).select(
        F.concat(F.lit(TYPE_PREFIX), "type").alias("feature_name"), "history_rows", "live_rows",
        rate("history").alias("history_mean"), rate("live").alias("live_mean"),
        F.abs(rate("history") - rate("live")).alias("ks"))
    return fields.select(*indicators.columns).unionByName(indicators)
