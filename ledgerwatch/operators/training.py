"""Distributed training of the detector on the payment history.

Steps, each a Spark job over the whole history:

1. the type vocabulary (a grouped count of ``type``);
2. the split of normal, complete rows into training and validation by a
   seeded hash of ``tx_id``;
3. the scaler (one aggregation over the training side);
4. the network, by local mini-batch Adam with parameter averaging: the
   training rows are hashed into shards of bounded size once and
   checkpointed; every epoch each shard starts from the shared state, runs
   its mini-batches in a ``mapInArrow`` task, and the states are averaged,
   weighted by rows, in a Spark aggregation; the validation loss is then the
   mean reconstruction error of the held-out rows under the averaged model;
5. early stopping on the validation loss, keeping the best epoch.

Only the vocabulary, the scaler, the model state (a few hundred numbers per
shard, averaged on the cluster) and one loss per epoch reach the driver.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.split import is_held_out
from ledgerwatch.operators.autoencoder import TrainingConfig, TrainingState, forward, run_epoch
from ledgerwatch.operators.features import (complete_money_rows, feature_names, normal_rows,
                                            type_vocabulary)
from ledgerwatch.operators.network import BATCH_NORM, DENSE_LINEAR, DENSE_TANH, DetectorModel, Layer
from ledgerwatch.operators.scaler import ScalerStats, fit_scaler, scaled_array


def split_rows(history: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Normal rows with ``is_validation`` from a seeded hash of ``tx_id``."""
    return normal_rows(history).withColumn("is_validation", is_held_out(F.col("tx_id"), fraction, seed))


def model_rows(history: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows the detector learns from: normal, all money fields present, with their side."""
    return complete_money_rows(split_rows(history, fraction, seed))


def fit_history_scaler(history: DataFrame, vocabulary: list[str] | None = None,
                       fraction: float = 0.2, seed: int = 42) -> ScalerStats:
    """Scaler fitted on the training side of the normal, complete history rows."""
    vocabulary = type_vocabulary(history) if vocabulary is None else vocabulary
    train = model_rows(history, fraction, seed).filter(~F.col("is_validation"))
    return fit_scaler(train, feature_names(vocabulary))


def training_set(history: DataFrame, stats: ScalerStats, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """tx_id, is_validation and the scaled feature array of every learning row."""
    rows = model_rows(history, fraction, seed)
    return rows.select("tx_id", "is_validation",
                       scaled_array(list(stats.feature_names), stats.mean, stats.scale).alias("z"))


def to_model(state: TrainingState, stats: ScalerStats, version: str | None, config: TrainingConfig) -> DetectorModel:
    p = state.params
    flat = lambda a: tuple(float(x) for x in np.asarray(a).ravel())
    d = len(stats.feature_names)
    h1, h2, h3 = config.hidden
    layers = (
        Layer(DENSE_TANH, d, h1, weights=flat(p["W0"]), bias=flat(p["b0"])),
        Layer(BATCH_NORM, h1, h1, gamma=flat(p["gamma"]), beta=flat(p["beta"]),
              moving_mean=flat(state.moving_mean), moving_variance=flat(state.moving_variance),
              epsilon=float(config.bn_epsilon)),
        Layer(DENSE_TANH, h1, h2, weights=flat(p["W1"]), bias=flat(p["b1"])),
        Layer(DENSE_TANH, h2, h3, weights=flat(p["W2"]), bias=flat(p["b2"])),
        Layer(DENSE_LINEAR, h3, d, weights=flat(p["W3"]), bias=flat(p["b3"])),
    )
    return DetectorModel(version, tuple(stats.feature_names), tuple(stats.mean), tuple(stats.scale), layers).validate()


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["z"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _shard_trainer(state_vec: np.ndarray, d: int, epoch: int, config: TrainingConfig):
    """The per-partition task: one epoch of mini-batch Adam over its rows as they stream in.

    Only the rows of one Arrow batch and an unfinished mini-batch are held.
    """
    def train(batches):
        state = TrainingState.from_vector(state_vec, d, config)
        waiting, rows, total, count = np.zeros((0, d)), 0, 0.0, 0

        def step(x):
            nonlocal rows, total, count
            loss, steps = run_epoch(state, x, np.arange(len(x)), config)
            rows, total, count = rows + len(x), total + loss, count + steps

        for batch in batches:
            if len(batch):
                waiting = np.concatenate([waiting, _matrix(batch, d)])
                full = len(waiting) // config.batch_size * config.batch_size
                if full:
                    step(waiting[:full])
                    waiting = waiting[full:]
        if len(waiting):
            step(waiting)
        if rows:
            yield pa.RecordBatch.from_pydict({"rows": [rows], "loss_sum": [total], "batches": [count],
                                              "state": [state.to_vector().tolist()]})
    return train


@dataclass
class EpochRecord:
    epoch: int
    train_loss: float
    validation_loss: float | None
    kept: bool = False
    batches: int = 0


@dataclass
class TrainingResult:
    model: DetectorModel
    stats: ScalerStats
    history: list[EpochRecord] = field(default_factory=list)
    train_rows: int = 0
    validation_rows: int = 0
    best_validation_loss: float | None = None

    @property
    def epochs_run(self) -> int:
        return len(self.history)


def stop_epoch(losses: list[float | None], patience: int = 2) -> tuple[int, int]:
    """Early stopping over a loss sequence: (epochs run, 1-based best epoch).

    Training stops once ``patience`` consecutive epochs bring no loss below
    the best so far; the best epoch is the first one with the lowest loss.
    """
    best, best_epoch, waited = math.inf, 0, 0
    for i, loss in enumerate(losses, start=1):
        value = math.inf if loss is None or math.isnan(loss) else loss
        if value < best:
            best, best_epoch, waited = value, i, 0
        else:
            waited += 1
            if waited >= patience:
                return i, max(best_epoch, 1)
    return len(losses), max(best_epoch, 1)


def fit_autoencoder(spark: SparkSession, history: DataFrame, config: TrainingConfig = TrainingConfig(),
                    version: str | None = None) -> TrainingResult:
    """Learn vocabulary, scaler and network from the history (see module notes)."""
    from ledgerwatch.session import checkpoint_dir
    checkpoint_dir(spark)
    vocabulary = type_vocabulary(history)
    stats = fit_history_scaler(history, vocabulary, seed=config.seed)
    if stats.rows == 0:
        raise ValueError("no training row remains after filtering the history")
    d = len(stats.feature_names)
    rows = training_set(history, stats, seed=config.seed)
    train_rows = stats.rows
    # The rows decide, not the cluster, so the same history gives the same model anywhere.
    shards = min(config.max_shards, max(1, math.ceil(train_rows / config.rows_per_shard)))
    # Hash rows into shards once and checkpoint them; every epoch then runs
    # over the same partitions with no further shuffle of the rows.
    train = (rows.filter(~F.col("is_validation")).select("tx_id", "z").repartition(shards, "tx_id")
             .checkpoint(eager=True))
    validation = rows.filter(F.col("is_validation")).select("z").persist()
    validation_rows = validation.count()
    if not validation_rows:
        validation.unpersist()
        raise ValueError("no row is held out for validation; early stopping needs some")
    state = TrainingState.fresh(d, config)
    records: list[EpochRecord] = []
    snapshots: list[TrainingState] = []
    try:
        for epoch in range(1, config.epochs + 1):
            trainer = _shard_trainer(state.to_vector(), d, epoch, config)
            # A new order for each epoch, sorted within the shards.
            shuffled = train.sortWithinPartitions(F.xxhash64(F.lit(config.seed + epoch), "tx_id"), "tx_id").select("z")
            per_shard = shuffled.mapInArrow(
                trainer, "rows BIGINT, loss_sum DOUBLE, batches BIGINT, state ARRAY<DOUBLE>")
            # Row-weighted average of the shard states, element by element.
            averaged = (per_shard.select("rows", "loss_sum", "batches", F.posexplode("state").alias("pos", "value"))
                        .groupBy("pos")
                        .agg((F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("value"),
                             F.sum(F.when(F.col("pos") == 0, F.col("loss_sum"))).alias("loss_sum"),
                             F.sum(F.when(F.col("pos") == 0, F.col("batches"))).alias("batches"))
                        .orderBy("pos").collect())
            vec = np.array([r["value"] for r in averaged], dtype=np.float64)
            loss_sum, batches = averaged[0]["loss_sum"], averaged[0]["batches"]
            state = TrainingState.from_vector(vec, d, config)
            val_loss = _mean_error(validation, state, config)
            records.append(EpochRecord(epoch, float(loss_sum / max(batches, 1)), val_loss, batches=int(batches)))
            snapshots.append(state)
            if epochs_without_gain([r.validation_loss for r in records]) >= config.patience:
                break
    finally:
        validation.unpersist()
    ran, best = stop_epoch([r.validation_loss for r in records], config.patience)
    records = records[:ran]
    records[best - 1].kept = True
    model = to_model(snapshots[best - 1], stats, version, config)
    return TrainingResult(model, stats, records, train_rows, validation_rows, records[best - 1].validation_loss)


def epochs_without_gain(losses: list[float | None]) -> int:
    """Epochs run since the first epoch with the lowest loss so far."""
    values = [math.inf if v is None or math.isnan(v) else v for v in losses]
    return len(values) - (values.index(min(values)) + 1)


def _mean_error(validation: DataFrame, state: TrainingState, config: TrainingConfig) -> float | None:
    """Mean reconstruction error of scaled rows: the mean score they would get from a model of this state.

    It is calculated like the training steps.  Scoring columns would have Spark generate
    and compile the whole network anew for the weights of each epoch.
    """
    moving = state.moving_mean, state.moving_variance

    def errors(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch, len(state.params["b3"]))
                reconstructed, _ = forward(state.params, x, config.bn_epsilon, moving)
                yield pa.RecordBatch.from_pydict({"rows": [len(x)],
                                                  "error": [float(np.square(reconstructed - x).mean(axis=1).sum())]})

    found = validation.mapInArrow(errors, "rows BIGINT, error DOUBLE").agg(F.sum("error") / F.sum("rows")).first()[0]
    return None if found is None else float(found)


def new_version_name(now: _dt.datetime | None = None) -> str:
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"v{now.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:6]}"
