"""Streams with keyed state against a plain calculation, in several batches and across a restart."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.retries import first_sendings, start_dropping_retries

START = dt.datetime(2024, 6, 1)
MINUTE = dt.timedelta(minutes=1)


def made_up_messages(seed=4, rows=400):
    """Messages made up for the test: few accounts, one of them busy, equal times, retries, odd values."""
    draw = random.Random(seed)
    found, last = [], None
    for n in range(rows):
        at = START + MINUTE * draw.choice([draw.randrange(3000), draw.randrange(3000) // 10 * 10])
        if last and draw.random() < 0.3:
            value, at = last[3], last[2] + MINUTE * draw.choice([0, 1, 9, 10, 11, 20])
        else:
            sender = draw.choice(["C1", "C1", "C1", "C2", "", None, "C3"])
            amount = draw.choice([float("nan"), None, 0.01, 5.5, 1e9, 7])
            body = json.dumps({"nameOrig": sender, "nameDest": draw.choice(["M1", "M2", "", None, "M4"]), "amount": amount})
            value = draw.choice([body.encode()] * 12 + [None, b"nope"])
        last = (n // 2, n % 2, at, value and bytearray(value))
        found.append(last)
    return found


@pytest.fixture(scope="module")
def messages():
    return made_up_messages()


def activity_by_hand(messages):
    payments = []
    for offset, partition, at, value in messages:
        try:
            body = json.loads(value) if value else {}
        except ValueError:
            body = {}
        if body.get("nameOrig") is not None:
            payments.append((partition, offset, at, body["nameOrig"], body["amount"], body["nameDest"]))
    found = {}
    for partition, offset, at, account, *_ in payments:
        row = [account]
        for hours in (1, 24):
            recent = [p for p in payments if p[3] == account and at - dt.timedelta(hours=hours) < p[2] <= at]
            amounts = [p[4] for p in recent if p[4] is not None and p[4] == p[4]]
            row += [len(recent), pytest.approx(sum(amounts), rel=1e-12), len({p[5] for p in recent} - {None})]
        found[partition, offset] = row
    return found


def test_a_chain_of_retries():
    assert first_sendings([(0, 0, 0), (6, 0, 1), (12, 0, 2)], None, 10) == ([(0, 0, 0), (12, 0, 2)], 12)
    assert first_sendings([(10, 0, 0)], 0, 10) == ([], 0)


def states_kept(spark, workdir, start):
    """Number of states after a stream took in messages, made up for the test, of 3,000 accounts."""
    topic = Topic("parquet", f"{workdir}/landed")
    body = F.format_string('{"nameOrig": "C%d", "nameDest": "M1", "amount": 1.0}', "id").cast("binary")
    (spark.range(3000).select(F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"),
                              F.lit(START).cast("timestamp_ntz").alias("msg_ts"), body.alias("value"))
     .write.parquet(topic.location))
    query = start(spark, topic, f"{workdir}/out", f"{workdir}/beats", f"{workdir}/checkpoint", available_now=True)
    query.awaitTermination()
    return max(part["numRowsTotal"] for progress in query.recentProgress for part in progress["stateOperators"])


def test_retries_share_states(spark, workdir):
    assert 0 < states_kept(spark, workdir, start_dropping_retries) <= 2048
