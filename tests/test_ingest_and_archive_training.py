"""Continuous ingest and retraining from the archive."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.split import split_hash
from ledgerwatch.operators.autoencoder import TrainingConfig
from ledgerwatch.operators.training import fit_autoencoder, model_rows
from ledgerwatch.plans import features, ingest, inputs, models
from ledgerwatch.schemas import TRANSACTION_ARCHIVE
from ledgerwatch.sources.topics import Topic, read_messages

CONFIG = TrainingConfig(epochs=2, batch_size=256)


def test_ingest_stream_equals_batch_across_a_crash(spark, sf001, workdir):
    requests = inputs.api_requests(spark, sf001)
    low = requests.approxQuantile("request_id", [0.5], 0)[0]
    topic = Topic("json", f"{workdir}/topic")

    def run():
        ingest.start_ingesting(spark, f"{workdir}/landed", topic, f"{workdir}/refused", f"{workdir}/checkpoint",
                               available_now=True, max_per_trigger=1).awaitTermination()

    requests.where(F.col("request_id") <= low).repartition(3).write.parquet(f"{workdir}/landed")
    run()
    # A crash after the last batch was published but before the stream noted it: take its commit away.
    commits = f"{workdir}/checkpoint/commits"
    for name in ("2", ".2.crc"):
        os.rename(f"{commits}/{name}", f"{workdir}/aside-{name}")
    requests.where(F.col("request_id") > low).repartition(2).write.mode("append").parquet(f"{workdir}/landed")
    run()
    published = ingest.decode_messages(read_messages(spark, topic, ingest.REQUEST_KEY), keep=("request_id",))
    accepted, refused = ingest.validate_requests(spark, sf001), ingest.read_quarantine(spark, f"{workdir}/refused")
    assert published.count() == accepted.count() and published.exceptAll(accepted).isEmpty()
    assert refused.count() + published.count() == requests.count()
    assert refused.exceptAll(ingest.rejected_requests(spark, sf001)).isEmpty()


def test_archived_rows_are_held_out_by_their_place(spark, sf001):
    assert spark.range(1).select(split_hash(F.lit("0:7"))).first()[0] == 3510146840
    row = (8, 0, 7, 1, "PAYMENT", 5.0, "C1", 1.0, 1.0, "M1", 1.0, 1.0, 0, None)
    archived = spark.createDataFrame([row], TRANSACTION_ARCHIVE)
    both = models.history_and_archive(inputs.history(spark, sf001), archived)
    assert both.where("tx_id = '0:7'").count() == 1
    assert model_rows(both).where("tx_id = '0:7'").first()["is_validation"] is False


def test_the_number_of_cores_does_not_change_the_model(spark, sf001, monkeypatch):
    history = inputs.history(spark, sf001)
    config = TrainingConfig(epochs=1, batch_size=256, rows_per_shard=4000)
    first = fit_autoencoder(spark, history, config).model
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", property(lambda _: 1))
    second = fit_autoencoder(spark, history, config).model
    assert [layer.weights for layer in first.layers] == [pytest.approx(layer.weights) for layer in second.layers]


def test_nothing_is_saved_without_training_rows(spark, sf001, workdir, monkeypatch):
    nothing = features.normal_rows(spark, sf001).limit(0)
    monkeypatch.setattr(inputs, "history", lambda *_: nothing)
    with pytest.raises(ValueError):
        models.retrain_from_archive(spark, sf001, spark.createDataFrame([], TRANSACTION_ARCHIVE), f"{workdir}/store", CONFIG)
    assert not os.path.exists(f"{workdir}/store")
