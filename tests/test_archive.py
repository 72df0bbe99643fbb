"""The transaction archive: what it takes, what it refuses, and restarts."""

import os
from ledgerwatch.schemas import TOPIC_MESSAGE
from ledgerwatch.streaming.archive import archive_batch, judged_messages, read_archive, read_refused


def messages(spark, values):
    rows = [(n, 3, None, None if v is None else bytearray(v.encode())) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_limits_count_characters(spark):
    # Made-up messages: at the limits, beyond them, and not an object.
    values = ['{}', '{"other":1}', '{"type":"%s","nameOrig":"%s"}' % ("é" * 20, "😀" * 50), '{"type":"%s"}' % ("x" * 21),
              '{"nameOrig":"%s "}' % ("x" * 50), '{"nameDest":"%s"}' % ("é" * 51), '[1,2]', 'null', 'nope', '', None,
              '{"amount":NaN,"step":5}']
    got = {r["msg_offset"]: r["reason"] for r in judged_messages(messages(spark, values)).collect()}
    assert [n for n in sorted(got) if got[n] is None] == [0, 1, 2, 11]
    assert [got[n].split()[0] for n in range(3, 11)] == ["type", "nameOrig", "nameDest"] + ["not"] * 5


def test_replayed_batch_adds_nothing(spark, workdir):
    batch = messages(spark, ['{"type":"PAYMENT","amount":2}', "nope"])
    for _ in range(2):
        archive_batch(spark, batch, 0, f"{workdir}/kept", f"{workdir}/refused")
    row = read_archive(spark, f"{workdir}/kept").collect()
    assert [(r["msg_partition"], r["msg_offset"], r["type"], r["amount"], r["step"]) for r in row] == \
        [(3, 0, "PAYMENT", 2.0, None)]
    assert row[0]["transaction_id"] > 0 and row[0]["created_at"]
    assert [bytes(r["value"]) for r in read_refused(spark, f"{workdir}/refused").collect()] == [b"nope"]
