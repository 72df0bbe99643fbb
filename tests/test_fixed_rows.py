"""Jobs over small folders of made-up tables, with results worked out by hand."""

import datetime as dt
import json

import pytest

from ledgerwatch.operators import features as operators
from ledgerwatch.plans import features, inputs, ingest, scoring
from ledgerwatch.schemas import API_REQUEST, PAYMENT_HISTORY, TOPIC_MESSAGE

AT = dt.datetime(2024, 6, 1, 12)
NAN = float("nan")
# tx_id, step, type, amount, nameOrig, balances, nameDest, balances, isFraud, isFlaggedFraud, created_at
PAYMENTS = [
    (7, 1, "PAYMENT", 5.5, "C1", 10.0, 4.5, "M1", 0.0, 0.0, 0, 0, AT),
    (8, 1, "TRANSFER", NAN, "Cé\"1", 10.0, None, "", 0.0, 0.1, 1, 0, AT),
    (9, None, "payment", 1e16, None, 1.0, 1.0, "M1", 0.0, 0.0, None, None, AT),
    (7, 1, "PAYMENT", 5.5, "C1", 10.0, 4.5, "M1", 0.0, 0.0, 0, 0, AT),
]
FEED = [  # amount, anomaly_score, is_fraud_prediction
    '{"amount":1234.5,"anomaly_score":0.126,"is_fraud_prediction":true}', '{"amount":2,"anomaly_score":"0.5","is_fraud_prediction":false}',
    '{"anomaly_score":NaN,"is_fraud_prediction":true}', "cut sh"]


@pytest.fixture()
def folder(spark, workdir):
    spark.createDataFrame(PAYMENTS, PAYMENT_HISTORY).coalesce(1).write.parquet(f"{workdir}/payment_history.parquet")
    feed = [(n, 0, AT - dt.timedelta(seconds=n), bytearray(text.encode())) for n, text in enumerate(FEED)]
    spark.createDataFrame(feed, TOPIC_MESSAGE).write.parquet(f"{workdir}/prediction_feed.parquet")
    return workdir


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_feature_jobs(spark, folder):
    kept = [("7", "PAYMENT", "5.5", "10.0", "4.5", "0.0", "0.0")] * 2 + [
        ("8", "TRANSFER", "nan", "10.0", "None", "0.0", "0.1"), ("9", "payment", "1e+16", "1.0", "1.0", "0.0", "0.0")]
    assert sorted(tuple(map(str, row)) for row in features.select_features(spark, folder).collect()) == kept
    assert rows(features.normal_rows(spark, folder)) == [PAYMENTS[0], PAYMENTS[3]]
    # md5("42:7") begins with 1409445407, above a fifth of 2**32.
    assert rows(features.split_train_validation(spark, folder)) == [(7, False), (7, False)]
    assert [tuple(r)[:2] for r in features.type_vocabulary(spark, folder).collect()] == [("PAYMENT", 2), ("TRANSFER", 1), ("payment", 1)]


def test_a_broken_type_column_fails_clearly(spark, monkeypatch):
    monkeypatch.setattr(operators, "MOST_TYPES", 2)
    history = spark.createDataFrame([("a",), ("b",), ("a",)], "type string")
    assert operators.type_vocabulary(history) == ["a", "b"]
    with pytest.raises(ValueError, match="over 2 different types"):
        operators.type_vocabulary(history.unionByName(spark.createDataFrame([("c",)], "type string")))


def test_split_sides(spark):
    # The first eight hex digits of md5("42:" + key) for keys 0 to 9, as computed by md5sum.
    import hashlib
    keys = range(2000)
    held_out = {k for k in keys if int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) < 0.2 * 2 ** 32}
    history = spark.createDataFrame([(k, *PAYMENTS[0][1:]) for k in keys], PAYMENT_HISTORY)
    from ledgerwatch.operators.training import split_rows
    assert {r["tx_id"] for r in split_rows(history).where("is_validation").collect()} == held_out
    assert 350 < len(held_out) < 450


def test_replay(spark, folder):
    found = sorted((r["tx_id"], json.loads(r["value"])) for r in ingest.replay_history(spark, folder).collect() if r["tx_id"] > 7)
    base = dict(zip(PAYMENT_HISTORY.names, PAYMENTS[1]))
    assert found[0] == (8, base | {"amount": None, "created_at": "2024-06-01T12:00:00.000000"})
    assert found[1][1]["amount"] == 1e16 and found[1][1]["isFraud"] is None and len(found[1][1]) == 13
    assert ingest.replay_history(spark, folder).where("tx_id = 7").select("value").distinct().count() == 1


def test_scored_requests(spark, folder, sf001, monkeypatch):
    model = inputs.model(spark, sf001)
    monkeypatch.setattr(inputs, "model", lambda *_: model)
    good = dict(zip(PAYMENT_HISTORY.names[2:10], PAYMENTS[0][2:10]))
    bodies = [good, good, good | {"amount": None}, good | {"amount": "1e9", "isFraud": 1}, good | {"oldbalanceDest": NAN}]
    posted = [(n, AT, json.dumps(body)) for n, body in enumerate(bodies)]
    spark.createDataFrame(posted, API_REQUEST).write.parquet(f"{folder}/api_requests.parquet")
    found = {r["request_id"]: r for r in scoring.score_requests(spark, folder).collect()}
    assert sorted(found) == [0, 1, 3, 4]
    assert found[0]["step"] == 1 and found[3]["isFraud"] == 1 and found[3]["is_fraud_prediction"]
    assert found[0]["anomaly_score"] == found[1]["anomaly_score"] < found[3]["anomaly_score"]
    assert found[4]["anomaly_score"] is None and found[4]["is_fraud_prediction"] is False
