"""Decoding, encoding, validation and display formats on small made-up rows."""

import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.json_fields import decode_messages, encode_json
from ledgerwatch.operators.features import cast_money_fields
from ledgerwatch.operators.requests import validated_requests
from ledgerwatch.operators.scoring import flag_anomalies
from ledgerwatch.plans import ingest, inputs


def messages(spark, values):
    rows = [(0, i, None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_partition INT, msg_offset BIGINT, value BINARY")


def test_decode_follows_field_rules(spark):
    # Made-up messages, some deliberately malformed or truncated for the test.
    df = messages(spark, ['{"step":1,"type":"A","amount":5}', '{"step":1.0,"type":"A","amount":5}',
                          '{"step":"1","type":7,"amount":"5.5"}', '{"type":"A","amount":NaN,"x":1}',
                          '{"Step":2,"amount":1}', 'nope', None, '[1,2]', '{"step": 3, "type": "CAS'])
    got = {r["msg_offset"]: (r["step"], r["type"], r["amount"])
           for r in decode_messages(df).collect()}
    assert got[0] == (1, "A", 5.0)
    assert got[1] == (None, "A", 5.0)
    assert got[2] == (None, "7", None)
    assert got[3][0] is None and got[3][1] == "A" and math.isnan(got[3][2])
    assert got[4] == (None, None, 1.0)
    for k in (5, 6, 7, 8):
        assert got[k] == (None, None, None)
    assert len(got) == 9


def test_decode_is_strict_and_keeps_number_text(spark):
    # Made-up messages, several deliberately malformed for the test.
    df = messages(spark, ['{"step":1,"amount":5} trailing', "{'step':1}", '{"step":1},{"step":2}', '{"step":1}]',
                          '{"step":1,"amount":"NaN","oldbalanceOrg":"Infinity","newbalanceOrg":NaN}',
                          '{"type":1.50,"nameOrig":1e2 ,"nameDest":"\\"type\\": 7"}', '{"step":1,"x":1,"x":2}', ""])
    got = {r["msg_offset"]: r for r in decode_messages(df).collect()}
    assert len(got) == 8
    for k in (0, 1, 2, 3, 7):
        assert all(v is None for v in got[k][2:]), k
    assert got[4]["step"] == 1 and got[4]["amount"] is None and got[4]["oldbalanceOrg"] is None
    assert (got[5]["type"], got[5]["nameOrig"], got[5]["nameDest"]) == ("1.50", "1e2", '"type": 7')
    assert got[6]["step"] == 1


# Made-up texts that are no JSON object but could close whatever is put around them.
CLOSING_TEXTS = ['{"amount":1}],"closed":true,"x":[{}', '{"amount":1}],[{}', '{"amount":1},{}', '{"amount":1}]', '{"amount":1},{"x":[1',
                 '{"amount":1},{"end of text":1}]', '{"amount":1},{"end of text":1},{"x":{}', '{"amount":1', 'null', '{"amount":1},', '']


def test_no_text_passes_by_closing_what_surrounds_it(spark):
    assert {r["amount"] for r in decode_messages(messages(spark, CLOSING_TEXTS)).collect()} == {None}
    assert {r["amount"] for r in cast_money_fields(messages(spark, CLOSING_TEXTS)).collect()} == {None}
    bodies = [(n, json.dumps(BASE) + text.removeprefix('{"amount":1}')) for n, text in enumerate(CLOSING_TEXTS)
              if text.startswith('{"amount":1}')]
    judged = validated_requests(spark.createDataFrame(bodies, "request_id BIGINT, body STRING")).collect()
    assert len(judged) == 8 and {r["reason"] for r in judged} == {"not a JSON object"}


def test_flag_threshold_boundary(spark):
    df = spark.createDataFrame([(0.05,), (0.050001,), (float("nan"),), (None,)], "anomaly_score DOUBLE")
    assert [r[0] for r in flag_anomalies(df).select("is_fraud_prediction").collect()] == [False, True, False, False]


def test_encode_writes_nulls_and_non_finite_as_null(spark):
    df = spark.createDataFrame([(1, float("nan"), float("inf"), None, True)],
                               "id BIGINT, amount DOUBLE, score DOUBLE, version STRING, flag BOOLEAN")
    text = df.select(encode_json(df, ["id", "amount", "score", "version", "flag"])).first()[0]
    assert json.loads(text) == {"id": 1, "amount": None, "score": None, "version": None, "flag": True}


def test_cast_money_fields_parses_numeric_text_and_fails_on_other_text(spark):
    ok = messages(spark, ['{"amount":" 5.5 ","oldbalanceOrg":1,"newbalanceOrig":NaN}', "nope"])
    rows = cast_money_fields(ok).orderBy("msg_offset").collect()
    assert rows[0]["amount"] == 5.5 and rows[0]["oldbalanceOrg"] == 1.0
    assert math.isnan(rows[0]["newbalanceOrig"]) and rows[0]["oldbalanceDest"] is None
    assert rows[1]["amount"] is None
    for text in ("five", "5.5d", "0x1p3", ""):
        with pytest.raises(Exception):
            cast_money_fields(messages(spark, [json.dumps({"amount": text})])).collect()


BASE = {"type": "PAYMENT", "amount": 5.0, "nameOrig": "C1", "oldbalanceOrg": 1.0, "newbalanceOrig": 0.0,
        "nameDest": "M1", "oldbalanceDest": 0.0, "newbalanceDest": 0.0}


def _with(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_validation_rules(spark):
    # Made-up request bodies, several deliberately invalid for the test.
    bodies = {
        1: _with(),
        2: _with(amount="5.5", step=1.0, channel="app"),
        3: _with(step="3"),
        4: _with(amount=-2),
        5: _with(amount=math.nan),
        6: _with()[:-1] + ', "note": 1, "note": 2}',
        10: _with(type=KeyError),
        11: _with(nameOrig=None),
        12: _with(step=1.5),
        13: _with(type=7),
        14: _with(isFraud=None),
        15: "[1, 2]",
        16: "",
        17: "null",
        18: _with(amount="abc"),
        19: _with(amount="5d"),
        20: _with() + " trailing",
        21: None,
    }
    df = spark.createDataFrame(list(bodies.items()), "request_id BIGINT, body STRING")
    out = {r["request_id"]: r for r in validated_requests(df).collect()}
    for rid in (1, 2, 3, 4, 5, 6):
        assert out[rid]["accepted"], out[rid]["reason"]
    assert (out[1]["step"], out[1]["isFraud"], out[1]["isFlaggedFraud"]) == (1, 0, 0)
    assert out[2]["amount"] == 5.5 and out[2]["step"] == 1
    assert out[3]["step"] == 3
    for rid in (10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21):
        assert not out[rid]["accepted"] and out[rid]["reason"], rid
    assert "type" in out[10]["reason"] and "step" in out[12]["reason"]
    assert out[15]["reason"] == out[20]["reason"] == "not a JSON object"
    assert math.isnan(out[5]["amount"])


def test_ingest_publishes_in_order_and_quarantines_the_rest(spark, sf001, workdir):
    published = ingest.ingest_requests(spark, sf001, workdir)
    refused = ingest.read_quarantine(spark, f"{workdir}/quarantine")
    accepted = ingest.validate_requests(spark, sf001)
    assert refused.filter("reason = '' OR reason IS NULL").isEmpty() and not refused.isEmpty()
    assert published.count() + refused.count() == inputs.api_requests(spark, sf001).count()
    assert published.select("request_id").exceptAll(accepted.select("request_id")).isEmpty()
    spans = sorted(tuple(r) for r in published.groupBy(F.input_file_name()).agg(
        F.min("request_id").alias("low"), F.max("request_id").alias("high")).select("low", "high").collect())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    again = ingest.rejected_requests(spark, sf001, f"{workdir}/again")
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in refused.collect())
