"""How closely accounts are tied to known fraud: random walks that keep returning to fraud accounts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_dir

_STEPS_AT_ONCE = 4
_BLOCK_BITS = 17  # a block has up to 131,072 accounts
_LINKS_PER_SLICE = 1_000_000

_STATE = ("block", "slices", "degree", "is_seed", "share", "before")
_STATE_LAYOUT = "block long, slices int, degree binary, is_seed binary, share binary, before binary"
_STEP_LAYOUT = f"{_STATE_LAYOUT}, change double, total double"


def fraud_proximity(history: DataFrame, restart: float = 0.15, accuracy: float = 3e-4) -> DataFrame:
    """``account``, ``is_seed`` and ``risk`` of every account linked by a transaction.

    Seeds are the accounts on either side of a fraud.  A walk starts at a random seed;
    each step returns to one with chance ``restart``, else follows one of the account's
    transactions.  ``risk`` is the long-run share of steps spent at an account.  It is
    improved step by step until no value changes by more than ``accuracy`` of itself.

    Transactions without two different names are ignored, repeated rows count once.
    Accounts that no seed reaches have risk 0, all of them if there is no seed.

    Accounts are numbered and put into blocks, so that a step exchanges arrays of sums
    between blocks rather than a row for each link.  The links of a block are cut into
    slices, so that no task holds all links of a very busy account.
    """
    checkpoint_dir(history.sparkSession)
    payments = (history.dropDuplicates(["tx_id"]).where("nameOrig != nameDest")
                .select("nameOrig", "nameDest", "isFraud").checkpoint())
    accounts = (payments.select(F.explode(F.array("nameOrig", "nameDest")).alias("account"), "isFraud")
                .groupBy("account").agg(F.count("*").alias("degree"),
                                        F.coalesce(F.max(F.col("isFraud") == 1), F.lit(False)).alias("is_seed"))
                .withColumn("number", F.monotonically_increasing_id())
                .withColumn("block", F.shiftright("number", _BLOCK_BITS)).checkpoint())
    seeds = accounts.where("is_seed").count()
    if not seeds:
        return accounts.select("account", "is_seed", F.lit(0.0).alias("risk"))
    slices = accounts.groupBy("block").agg(F.ceil(F.sum("degree") / _LINKS_PER_SLICE).cast("int").alias("slices")).checkpoint()
    links = _packed_links(payments, accounts, slices).checkpoint()
    state = (accounts.join(F.broadcast(slices), "block").select("block", "slices", "number", "degree", "is_seed")
             .groupBy("block").applyInArrow(_first_state(restart / seeds), _STEP_LAYOUT))

    # Both directions of a link weigh the same, so steps may overshoot by a known factor and settle
    # (Chebyshev's iteration) in about a third of the steps that the walk itself would take.
    follow = 1 - restart
    overshoot = 2 / (2 - follow ** 2)
    while True:
        for _ in range(_STEPS_AT_ONCE):
            leaving = state.select(*_STATE, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
            sent = leaving.join(links, ["block", "slice"], "left").mapInArrow(
                _send, f"{_STATE_LAYOUT}, place binary, amount binary")
            state = sent.groupBy("block").applyInArrow(_step(follow, restart / seeds, overshoot), _STEP_LAYOUT)
            overshoot = 1 / (1 - follow ** 2 * overshoot / 4)
        state = state.checkpoint()
        largest, total = state.agg(F.max("change"), F.sum("total")).first()
        if largest <= accuracy:
            return (accounts.groupBy("block").cogroup(state.select("block", "share").groupBy("block"))
                    .applyInArrow(_risks(total), "account string, is_seed boolean, risk double"))


def _packed_links(payments: DataFrame, accounts: DataFrame, slices: DataFrame) -> DataFrame:
    """The links of each slice of a block as arrays, both directions of every payment."""
    numbers = accounts.select("account", "number").hint("shuffle_hash")
    for side in ("nameOrig", "nameDest"):
        payments = payments.join(numbers.withColumnsRenamed({"account": side, "number": f"{side}_number"}), side).drop(side)
    ends = lambda a, b: F.struct(F.col(f"{a}_number").alias("source"), F.col(f"{b}_number").alias("target"))
    links = payments.select(F.inline(F.array(ends("nameOrig", "nameDest"), ends("nameDest", "nameOrig"))))
    links = links.withColumn("block", F.shiftright("source", _BLOCK_BITS)).join(F.broadcast(slices), "block")
    return (links.select("block", F.pmod(F.xxhash64("source", "target"), "slices").cast("int").alias("slice"), "source", "target")
            .groupBy("block", "slice").applyInArrow(
                _pack, "block long, slice int, source binary, n binary, first binary, target binary")
            .repartition(slices.agg(F.sum("slices")).first()[0], "block", "slice").sortWithinPartitions("block", "slice"))


def _place(number: np.ndarray) -> np.ndarray:
    """Where in its block an account is."""
    return (number & ((1 << _BLOCK_BITS) - 1)).astype(np.int32)


def _bytes(*arrays: np.ndarray) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _pack(links: pa.Table) -> pa.Table:
    """One row: ``source`` places by target, ``n`` payments each, and the ``first`` of each distinct ``target``."""
    source, target = _place(links["source"].to_numpy()), links["target"].to_numpy()
    order = np.lexsort((source, target))
    source, target = source[order], target[order]
    pair = np.flatnonzero(np.r_[True, (source[1:] != source[:-1]) | (target[1:] != target[:-1])])
    n = np.diff(np.r_[pair, len(source)]).astype(np.int32)
    source, target = source[pair], target[pair]
    first = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
    return pa.table([*links.select(["block", "slice"]).slice(0, 1).columns, _bytes(source), _bytes(n), _bytes(first),
                     _bytes(target[first])], names=["block", "slice", "source", "n", "first", "target"])


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks themselves, and what their accounts pass on: summed by receiver, a row for each block of these."""
    for batch in batches:
        own = batch.filter(pc.equal(batch["slice"], 0)).select(_STATE)
        none = pa.nulls(len(own), pa.binary())
        yield pa.RecordBatch.from_arrays([*own.columns, none, none], names=[*_STATE, "place", "amount"])
        for row in np.flatnonzero(batch["source"].is_valid()):
            array = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), kind)
            passed = array("share", np.float64)[array("source", np.int32)] * array("n", np.int32)
            amount, target = np.add.reduceat(passed, array("first", np.int64)), array("target", np.int64)
            block, place = target >> _BLOCK_BITS, _place(target)
            cuts = np.flatnonzero(np.diff(block)) + 1
            parts = len(cuts) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[np.r_[0, cuts]]), *(pa.nulls(parts, kind) for kind in own.schema.types[1:]),
                 _bytes(*np.split(place, cuts)), _bytes(*np.split(amount, cuts))], names=[*_STATE, "place", "amount"])


def _state_row(fixed: list[pa.Array], share: np.ndarray, before: np.ndarray, change: float, total: float) -> pa.Table:
    return pa.table([*fixed, _bytes(share), _bytes(before), [change], [total]], names=[*_STATE, "change", "total"])


def _first_state(returned: float):
    """Lays the accounts of a block out as arrays; ``share`` is the risk of an account for each of its payments."""
    def lay_out(accounts: pa.Table) -> pa.Table:
        accounts = accounts.sort_by("number")
        degree, is_seed = accounts["degree"].to_numpy(), accounts["is_seed"].to_numpy()
        fixed = [*accounts.select(["block", "slices"]).slice(0, 1).columns, _bytes(degree), _bytes(is_seed)]
        return _state_row(fixed, is_seed * returned / degree, np.zeros(len(degree)), 1.0, 1.0)
    return lay_out


def _step(follow: float, returned: float, overshoot: float):
    """Adds up what arrived at the accounts of a block."""
    def step(rows: pa.Table) -> pa.Table:
        is_state = rows["place"].is_null()
        state, sent = rows.filter(is_state), rows.filter(pc.invert(is_state))
        degree, is_seed, share, before = (
            np.frombuffer(state[name][0].as_buffer(), kind) for name, kind in
            (("degree", np.int64), ("is_seed", np.bool_), ("share", np.float64), ("before", np.float64)))
        place, amount = (np.frombuffer(b"".join(sent[name].to_pylist()), kind)
                         for name, kind in (("place", np.int32), ("amount", np.float64)))
        arrived = (follow * np.bincount(place, amount, len(degree)) + is_seed * returned) / degree
        new = overshoot * (arrived - before) + before
        # An account that was only just reached has changed by all of its risk, so the search goes on beyond it.
        change, reached = np.abs(new - share) + np.abs(share - before), new != 0
        return _state_row(state.select(_STATE[:4]).columns, new, share,
                          float((change[reached] / np.abs(new[reached])).max(initial=0.0)), float(new @ degree))
    return step


def _risks(total: float):
    def name(accounts: pa.Table, state: pa.Table) -> pa.Table:
        share = np.frombuffer(state["share"][0].as_buffer(), np.float64)[_place(accounts["number"].to_numpy())]
        return accounts.select(["account", "is_seed"]).append_column(
            "risk", [share * accounts["degree"].to_numpy() / total])
    return name
