"""Quantiles, thresholds, series and the training set on rows whose results are worked out by hand."""

import datetime as dt

import pytest

from ledgerwatch.operators.evaluation import calibrate_threshold, score_quantiles
from ledgerwatch.operators.training import fit_history_scaler, split_rows, training_set
from ledgerwatch.schemas import PAYMENT_HISTORY


def test_quantiles_of_a_hundred_scores(spark):
    scores = [float(n) for n in range(1, 101)] + [None, float("nan")]
    df = spark.createDataFrame([(s,) for s in scores], "anomaly_score DOUBLE")
    assert {r["q"]: r["score"] for r in score_quantiles(df, (0.05, 0.5, 0.99)).collect()} == {0.05: 5, 0.5: 50, 0.99: 99}
    assert tuple(calibrate_threshold(df, "v", 0.9).first()) == ("v", 0.9, 100, 90.0)


def test_training_set_is_scaled_by_its_training_side(spark):
    # Made-up payments; the fraud row and the one without an amount don't count.
    rows = [(n, 1, "PAYMENT", float(n), "C1", 5.0, 5.0, "M1", 0.0, 0.0, 0, 0, None) for n in range(50)]
    rows += [(50, 1, "PAYMENT", 1e9, "C1", 5.0, 5.0, "M1", 0.0, 0.0, 1, 0, None),
             (51, 1, "PAYMENT", None, "C1", 5.0, 5.0, "M1", 0.0, 0.0, 0, 0, None)]
    history = spark.createDataFrame(rows, PAYMENT_HISTORY)
    held_out = {r["tx_id"] for r in split_rows(history).where("is_validation").collect()}
    used = [n for n in range(50) if n not in held_out]
    mean = sum(used) / len(used)
    deviation = (sum((n - mean) ** 2 for n in used) / len(used)) ** 0.5
    got = {r["tx_id"]: r for r in training_set(history, fit_history_scaler(history)).collect()}
    assert sorted(got) == list(range(50))
    for n, row in got.items():
        assert row["is_validation"] == (n in held_out)
        assert row["z"][0] == pytest.approx((n - mean) / deviation)
        assert row["z"][1:] == [0.0] * 5
