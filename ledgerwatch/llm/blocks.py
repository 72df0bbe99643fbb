"""Comparing the rows of a group with one another, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(entries: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Cut groups of over ``most`` rows into blocks that are compared two at a time.

    Returns ``entries`` with ``block``, ``low`` and ``high``.  The rows of one
    (``key``, ``low``, ``high``) are one task's work: all pairs, if both blocks are
    the same, else the pairs across them.  So any two rows of a group are compared
    once, and no task holds many more than twice ``most`` rows.  A group of n blocks
    sends each of its rows to n tasks.
    """
    # Few groups can be large: at most one for every ``most`` entries.
    large = entries.groupBy(key).count().where(F.col("count") > most).select(
        key, F.ceil(F.col("count") / most).cast("int").alias("_blocks"))
    placed = entries.join(F.broadcast(large), key, "left").select(
        *entries.columns, F.coalesce("_blocks", F.lit(1)).alias("_blocks"))
    block = F.pmod(F.xxhash64(member, F.lit("block")), F.col("_blocks")).cast("int")
    spread = placed.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    return spread.select(*entries.columns, "block", F.least("block", "_other").alias("low"),
                         F.greatest("block", "_other").alias("high"))
