"""Saved detector versions appear whole or not at all."""

import dataclasses

import pytest

from ledgerwatch.operators.network import ModelError
from ledgerwatch.plans import inputs
from ledgerwatch.sources import model_store
from ledgerwatch.sources.tables import read_table


def test_failed_save_leaves_nothing_and_can_be_repeated(spark, sf001, workdir, monkeypatch):
    model = inputs.model(spark, sf001)
    rows = model_store.model_rows

    def broken(*arguments):
        versions, layers = rows(*arguments)
        return versions.selectExpr("version", "raise_error('disk full') AS trained_at"), layers

    monkeypatch.setattr(model_store, "model_rows", broken)
    with pytest.raises(Exception, match="disk full"):
        model_store.save_model(spark, model, workdir)
    monkeypatch.undo()
    model_store.save_model(spark, model, workdir)
    assert model_store.load_model_from_store(spark, workdir) == model
    with pytest.raises(ModelError, match="already exists"):
        model_store.save_model(spark, model, workdir)


def test_each_missing_layer_is_refused(spark, sf001):
    versions, layers = (read_table(spark, sf001, t) for t in ("model_versions", "model_layers"))
    model = inputs.model(spark, sf001)
    for layer in range(5):
        with pytest.raises(ModelError):
            model_store.load_model(versions, layers.where(f"layer != {layer}"), model.version)
    with pytest.raises(ModelError):
        dataclasses.replace(model, layers=model.layers[:4]).validate()
