"""Whether balances continue from payment to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.json_fields import nan_to_null
from ledgerwatch.operators.ordering import last_known


def account_entries(history: DataFrame) -> DataFrame:
    """Both sides of each transaction: ``tx_id``, ``side``, ``account``, ``old_balance`` and ``new_balance``."""
    side = lambda turn, name, account, old, new: F.struct(
        F.lit(turn).alias("turn"), F.lit(name).alias("side"), F.col(account).alias("account"),
        F.col(old).alias("old_balance"), F.col(new).alias("new_balance"))
    sides = F.array(side(0, "sender", "nameOrig", "oldbalanceOrg", "newbalanceOrig"),
                    side(1, "receiver", "nameDest", "oldbalanceDest", "newbalanceDest"))
    return history.dropDuplicates(["tx_id"]).select("tx_id", F.inline(sides)).where(F.col("account").isNotNull())


def balance_gaps(history: DataFrame) -> DataFrame:
    """The balance before each entry of an account against the one its last entry left.

    ``last_balance`` is the newest earlier one that is a number; ``gap`` is null
    where either balance is missing.  Repeated rows count once.
    """
    entries = account_entries(history).withColumn("known", nan_to_null(F.col("new_balance")))
    matched = last_known(entries, "account", ["tx_id", "turn"], "known", "last_balance")
    return matched.select("tx_id", "side", "account", "old_balance", "last_balance",
                          (nan_to_null(F.col("old_balance")) - F.col("last_balance")).alias("gap"))
