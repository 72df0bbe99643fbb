"""Money that returns to its sender through a few accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_dir


def _ranked(payments: DataFrame) -> DataFrame:
    """Payments with the rank of both accounts: those with more payments rank higher."""
    accounts = payments.select(F.explode(F.array("sender", "receiver")).alias("account"))
    ranks = accounts.groupBy("account").count().select("account", F.struct("count", "account").alias("rank"))
    for side in ("sender", "receiver"):
        payments = payments.join(ranks.select(F.col("account").alias(side), F.col("rank").alias(f"{side}_rank")), side)
    return payments


def payment_rings(payments: DataFrame, most_payments: int = 4, most_steps: int = 24) -> DataFrame:
    """Rings of 2 to ``most_payments`` payments within ``most_steps`` hours, one row each.

    ``payments`` has a unique ``tx_id``, ``step``, ``sender``, ``receiver`` and
    ``amount``; rows without a step or account, and payments to oneself, are left out.
    In the order of step and tx_id, each receiver of a ring sends its next payment, the
    last receiver is the first sender, and no account sends twice.  ``ring`` joins the
    tx_ids in that order, ``accounts`` has their senders.

    A ring is searched from its busiest account, over less busy ones only.  So the many
    payments in and out of a hub are never combined with one another.
    """
    checkpoint_dir(payments.sparkSession)
    known = payments.dropna(subset=["tx_id", "step", "sender", "receiver"]).where("sender != receiver")
    ranked = _ranked(known).checkpoint()
    payment = F.struct("step", "tx_id", "sender", "amount")
    paths = ranked.where("receiver_rank < sender_rank").select(
        F.col("sender_rank").alias("start"), F.col("receiver").alias("end"), F.array(payment).alias("path"),
        F.col("step").alias("low"), F.col("step").alias("high"), F.lit(0).alias("turns"))
    # Times are met by spans of most_steps hours, so that an account's payments are not all combined.
    span = max(1, most_steps)
    spans = F.sequence(F.floor((F.col("high") - most_steps) / span), F.floor((F.col("low") + most_steps) / span))
    following = ranked.where("receiver_rank != sender_rank").select(
        F.col("sender").alias("end"), F.floor(F.col("step") / span).alias("span"), F.col("receiver").alias("next"),
        F.col("receiver_rank").alias("next_rank"), payment.alias("payment"))
    rings = None
    for _ in range(most_payments - 1):
        # The search starts anywhere in the ring, so time may turn back once on the way round.
        earlier = F.struct("payment.step", "payment.tx_id") < F.struct(
            F.element_at("path", -1)["step"].alias("step"), F.element_at("path", -1)["tx_id"].alias("tx_id"))
        longer = paths.withColumn("span", F.explode(spans)).join(following, ["end", "span"]).select(
            "start", F.col("next").alias("end"), "next_rank", F.concat("path", F.array("payment")).alias("path"),
            F.least("low", "payment.step").alias("low"), F.greatest("high", "payment.step").alias("high"),
            (F.col("turns") + earlier.cast("int")).alias("turns"))
        longer = longer.where((F.col("high") - F.col("low") <= most_steps) & (F.col("turns") <= 1)).checkpoint()
        closed = longer.where("next_rank = start")
        rings = closed if rings is None else rings.unionByName(closed)
        paths = longer.where((F.col("next_rank") < F.col("start"))
                             & ~F.exists("path", lambda p: p["sender"] == F.col("end"))).drop("next_rank")
    first, last = F.element_at("path", 1), F.element_at("path", -1)
    back = F.struct(first["step"].alias("step"), first["tx_id"].alias("tx_id")) < F.struct(
        last["step"].alias("step"), last["tx_id"].alias("tx_id"))
    whole = rings.where(F.col("turns") + back.cast("int") == 1).withColumn("path", F.array_sort("path"))
    amounts = F.filter(F.transform("path", lambda p: p["amount"]), lambda x: x.isNotNull() & ~F.isnan(x))
    return whole.select(F.array_join(F.transform("path", lambda p: p["tx_id"].cast("string")), "-").alias("ring"),
                        F.transform("path", lambda p: p["sender"]).alias("accounts"), F.col("low").alias("first_step"),
                        F.col("high").alias("last_step"), F.array_min(amounts).alias("smallest_amount"))
