"""The autoencoder maths, early stopping and distributed training."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.split import is_held_out, split_hash
from ledgerwatch.operators.autoencoder import (PARAM_ORDER, TrainingConfig, TrainingState, forward,
                                               loss_and_gradients, run_epoch)
from ledgerwatch.operators.scaler import ScalerStats, scaled_array
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.operators.training import (_mean_error, _shard_trainer, epochs_without_gain, fit_autoencoder,
                                            stop_epoch, to_model)
from ledgerwatch.plans import inputs
from ledgerwatch.sources.model_store import load_model_from_store, save_model


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    config = TrainingConfig()
    params = TrainingState.fresh(6, config).params
    params["gamma"] = rng.uniform(0.5, 1.5, 8)
    params["beta"] = rng.normal(0, 0.1, 8)
    x = rng.normal(size=(16, 6))
    _, grads, _ = loss_and_gradients(params, x, config.bn_epsilon)
    eps = 1e-6
    for name in PARAM_ORDER:
        flat = params[name].ravel()
        for idx in rng.choice(flat.size, size=min(4, flat.size), replace=False):
            saved = flat[idx]
            flat[idx] = saved + eps
            up, _, _ = loss_and_gradients(params, x, config.bn_epsilon)
            flat[idx] = saved - eps
            down, _, _ = loss_and_gradients(params, x, config.bn_epsilon)
            flat[idx] = saved
            numeric = (up - down) / (2 * eps)
            assert abs(numeric - grads[name].ravel()[idx]) <= 1e-6 + 1e-4 * abs(numeric), name


def test_loss_falls_on_one_shard():
    rng = np.random.default_rng(0)
    config = TrainingConfig(batch_size=64)
    x = rng.normal(size=(2048, 6))
    state = TrainingState.fresh(6, config)
    first, n1 = run_epoch(state, x, rng.permutation(len(x)), config)
    for _ in range(5):
        last, n2 = run_epoch(state, x, rng.permutation(len(x)), config)
    assert last / n2 < first / n1


def test_state_vector_round_trip():
    config = TrainingConfig()
    state = TrainingState.fresh(7, config)
    back = TrainingState.from_vector(state.to_vector(), 7, config)
    assert np.array_equal(back.to_vector(), state.to_vector())
    r1, _ = forward(state.params, np.ones((2, 7)), 1e-3, (state.moving_mean, state.moving_variance))
    r2, _ = forward(back.params, np.ones((2, 7)), 1e-3, (back.moving_mean, back.moving_variance))
    assert np.array_equal(r1, r2)


def test_early_stopping_example():
    assert stop_epoch([0.5, 0.4, 0.45, 0.41]) == (4, 2)
    assert stop_epoch([0.5, 0.4, 0.3]) == (3, 3)
    assert epochs_without_gain([0.5, 0.4, 0.45, 0.41]) == 2


@pytest.fixture(scope="module")
def trained(spark, sf001):
    history = inputs.history(spark, sf001)
    config = TrainingConfig(batch_size=256, rows_per_shard=4000, epochs=3)
    return fit_autoencoder(spark, history, config, "vtest")


def test_distributed_training_keeps_best_epoch_and_reloads(spark, sf001, trained, workdir):
    result = trained
    assert 1 <= result.epochs_run <= 3
    kept = [r for r in result.history if r.kept]
    assert len(kept) == 1
    assert kept[0].validation_loss == min(r.validation_loss for r in result.history)
    assert all(np.isfinite(r.train_loss) and r.train_loss >= 0 for r in result.history)
    save_model(spark, result.model, workdir)
    reloaded = load_model_from_store(spark, workdir, "vtest")
    history = inputs.history(spark, sf001)
    a = score_transactions(history, result.model).select("tx_id", "anomaly_score")
    b = score_transactions(history, reloaded).select("tx_id", F.col("anomaly_score").alias("again"))
    joined = a.join(b, "tx_id").filter(F.col("anomaly_score").isNotNull())
    worst = joined.agg(F.max(F.abs(F.col("anomaly_score") - F.col("again")) / F.col("anomaly_score"))).first()[0]
    assert worst <= 1e-9
    with pytest.raises(Exception):
        save_model(spark, result.model, workdir)


def test_training_is_repeatable(spark, sf001, trained):
    history = inputs.history(spark, sf001)
    config = TrainingConfig(batch_size=256, rows_per_shard=4000, epochs=3)
    again = fit_autoencoder(spark, history, config, "vtest")
    assert [r.validation_loss for r in again.history] == pytest.approx([r.validation_loss for r in trained.history],
                                                                        rel=1e-9)


def test_more_rows_take_more_steps_on_as_many_shards(spark):
    # Made-up payments.
    def steps(rows):
        history = spark.range(rows).select(
            F.col("id").alias("tx_id"), F.lit(0).alias("isFraud"), F.lit("PAYMENT").alias("type"),
            *[(F.col("id") * k % 97).cast("double").alias(name) for k, name in enumerate(
                ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"], 1)])
        config = TrainingConfig(batch_size=50, rows_per_shard=500, max_shards=2, epochs=1)
        return fit_autoencoder(spark, history, config).history[0].batches

    assert steps(16000) == pytest.approx(4 * steps(4000), rel=0.1)


def test_a_shard_streams_in_as_arrow_batches():
    config, rows = TrainingConfig(batch_size=32), np.random.default_rng(3).normal(size=(100, 6))
    train = _shard_trainer(TrainingState.fresh(6, config).to_vector(), 6, 1, config)
    batch = pa.record_batch({"z": pa.array(rows.tolist(), pa.list_(pa.float64()))})
    whole, parts = next(train([batch])), next(train([batch.slice(0, 45), batch.slice(45)]))
    assert whole["rows"].to_pylist() == [100] and whole["batches"].to_pylist() == [4]
    assert parts.equals(whole)


def test_validation_error_is_the_mean_score(spark):
    # Made-up payments.
    names = ("amount", "oldbalanceOrg", "type_PAYMENT")
    stats, config = ScalerStats(names, (3.0, 20.0, 0.5), (2.0, 9.0, 0.5), 100), TrainingConfig()
    rows = spark.range(100, numPartitions=3).select(
        (F.col("id") % 7).cast("double").alias("amount"), (F.col("id") % 41).cast("double").alias("oldbalanceOrg"),
        F.when(F.col("id") % 2 == 0, "PAYMENT").alias("type"))
    state = TrainingState.fresh(3, config)
    state.moving_mean += 0.1
    scores = score_transactions(rows, to_model(state, stats, "v", config))
    found = _mean_error(rows.select(scaled_array(list(names), stats.mean, stats.scale).alias("z")), state, config)
    assert found == pytest.approx(scores.agg(F.avg("anomaly_score")).first()[0], rel=1e-12)
    assert _mean_error(rows.select(F.array(F.lit(0.0)).alias("z")).limit(0), state, config) is None


@pytest.mark.parametrize("fraction", [0.0, 1e-3, 0.2, 0.75, 1.0])
def test_held_out_keys_have_a_hash_below_the_fraction(spark, fraction):
    key = F.col("id")
    differing = spark.range(3000).where(is_held_out(key, fraction) != (split_hash(key) < fraction * 2 ** 32))
    assert differing.isEmpty()
