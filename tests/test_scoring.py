"""Features, scaling and scoring: edge cases, plan shape and agreement with NumPy."""

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.operators.features import align_features, feature_names, indicator_array
from ledgerwatch.operators.network import DetectorModel, Layer
from ledgerwatch.operators.scaler import fit_scaler
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.plans import inputs
from ledgerwatch.schemas import TRANSACTION


def toy_model(threshold_types=("A", "B")):
    """A small made-up model with fixed weights (widths d-8-4-8-d)."""
    names = tuple(feature_names(list(threshold_types)))
    d = len(names)

    def w(n_in, n_out, layer):
        return tuple(((7 * i + 3 * j + 5 * layer) % 11 - 5) / 10 for i in range(n_in) for j in range(n_out))

    def b(n, layer):
        return tuple(((j + layer) % 3 - 1) / 10 for j in range(n))

    layers = (
        Layer("dense_tanh", d, 8, w(d, 8, 0), b(8, 0)),
        Layer("batch_norm", 8, 8, gamma=tuple(1 + j / 10 for j in range(8)), beta=tuple((j - 4) / 20 for j in range(8)),
              moving_mean=tuple((j % 3 - 1) / 10 for j in range(8)), moving_variance=tuple(0.5 + j / 10 for j in range(8)),
              epsilon=0.001),
        Layer("dense_tanh", 8, 4, w(8, 4, 1), b(4, 1)),
        Layer("dense_tanh", 4, 8, w(4, 8, 2), b(8, 2)),
        Layer("dense_linear", 8, d, w(8, d, 3), b(d, 3)),
    )
    mean = tuple(float(k) for k in range(d))
    scale = tuple(1.0 + k for k in range(d))
    return DetectorModel("toy", names, mean, scale, layers).validate()


def numpy_score(model, x):
    z = (np.array(x) - np.array(model.scaler_mean)) / np.array(model.scaler_scale)
    h = z
    for layer in model.layers:
        if layer.kind == "batch_norm":
            h = (np.array(layer.gamma) * (h - np.array(layer.moving_mean))
                 / np.sqrt(np.array(layer.moving_variance) + layer.epsilon) + np.array(layer.beta))
        else:
            out = h @ np.array(layer.weights).reshape(layer.n_in, layer.n_out) + np.array(layer.bias)
            h = np.tanh(out) if layer.kind == "dense_tanh" else out
    return float(np.mean((z - h) ** 2))


def transactions(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION)


def test_scores_match_numpy_and_null_money_gives_null_score(spark):
    model = toy_model()
    rows = [(1, "A", 10.0, "C1", 5.0, 0.0, "M1", 0.0, 0.0, 0, 0),
            (1, "B", 1e6, "C1", 5.0, 3.0, "M1", 2.0, 1.0, 0, 0),
            (1, "zz", 3.0, "C1", 5.0, 3.0, "M1", 2.0, 1.0, 0, 0),    # unseen type
            (1, None, 3.0, "C1", 5.0, 3.0, "M1", 2.0, 1.0, 0, 0),    # null type
            (1, "A", None, "C1", 5.0, 3.0, "M1", 2.0, 1.0, 0, 0),    # null money
            (1, "A", float("nan"), "C1", 5.0, 3.0, "M1", 2.0, 1.0, 0, 0)]
    scored = score_transactions(transactions(spark, rows), model, threshold=1.0).collect()
    assert len(scored) == len(rows)
    for row, src in zip(scored, rows):
        if src[2] is None or math.isnan(src[2]):
            assert row["anomaly_score"] is None and row["is_fraud_prediction"] is False
            continue
        x = [src[2], src[4], src[5], src[7], src[8], 1.0 if src[1] == "A" else 0.0, 1.0 if src[1] == "B" else 0.0]
        expected = numpy_score(model, x)
        assert abs(row["anomaly_score"] - expected) <= 1e-12 * max(1.0, expected)
        assert row["is_fraud_prediction"] == (expected > 1.0)


def test_filter_on_score_keeps_plan_small_and_equals_score_then_filter(spark):
    model = toy_model()
    rows = [(1, t, float(a), "C", 1.0, 2.0, "M", 3.0, 4.0, 0, 0) for a in range(50) for t in ("A", "B")]
    scored = score_transactions(transactions(spark, rows), model)
    filtered = scored.filter(F.col("anomaly_score") > 2.0)
    plan = filtered._jdf.queryExecution().optimizedPlan().toJSON()
    assert plan.count("Tanh") <= 20
    materialised = [r for r in scored.collect() if r["anomaly_score"] is not None and r["anomaly_score"] > 2.0]
    assert sorted(r["amount"] for r in filtered.collect()) == sorted(r["amount"] for r in materialised)
    physical = filtered._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in physical and "Python" not in physical


def test_align_features_full_width_for_one_type(spark):
    model = toy_model()
    rows = [(1, "A", 1.0, "C", 1.0, 1.0, "M", 1.0, 1.0, 0, 0), (1, "a", None, "C", 1.0, 1.0, "M", 1.0, 1.0, 0, 0)]
    df = transactions(spark, rows).withColumn("msg_partition", F.lit(0)).withColumn("msg_offset", F.lit(1))
    feats = [r["features"] for r in align_features(df, model).collect()]
    assert feats[0] == [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0]
    assert feats[1][0] is None and feats[1][5:] == [0.0, 0.0]


def test_one_hot_null_type_is_all_zero(spark):
    df = spark.createDataFrame([("A",), (None,), ("B",)], "type STRING")
    got = [r[0] for r in df.select(indicator_array(["A", "B"])).collect()]
    assert got == [[1.0, 0.0], [0.0, 0.0], [0.0, 1.0]]


def test_scaler_examples(spark):
    df = spark.createDataFrame([(1.0, 7.0, "A"), (2.0, 7.0, "A"), (3.0, 7.0, None)],
                               "amount DOUBLE, oldbalanceOrg DOUBLE, type STRING")
    stats = fit_scaler(df, ["amount", "oldbalanceOrg", "type_X"])
    assert stats.mean[0] == 2.0 and abs(stats.scale[0] - 0.816497) < 1e-6
    assert stats.scale[1] == 1.0
    assert (stats.mean[2], stats.scale[2]) == (0.0, 1.0)
    assert abs((3.0 - stats.mean[0]) / stats.scale[0] - 1.224745) < 1e-6


def test_stored_model_scores_messages_of_every_shape(spark, odd):
    model = inputs.model(spark, odd)
    scored = score_transactions(inputs.parsed_messages(spark, odd), model)
    total = scored.count()
    assert total == inputs.raw_messages(spark, odd).count()
    assert scored.filter(F.col("anomaly_score") < 0).count() == 0
