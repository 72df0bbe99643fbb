"""The model store: two tables holding every trained detector version.

``model_versions`` has one row per version (feature order and scaler) and
``model_layers`` one row per network layer.  Versions are immutable: saving
adds a folder ``version=<name>`` that holds its rows of both tables, published
by one rename, and never rewrites existing ones.  Only the handful of rows of the requested version ever reach the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.network import DetectorModel, Layer, ModelError
from ledgerwatch.schemas import MODEL_LAYERS, MODEL_VERSIONS
from ledgerwatch.sources import batches


def newest_version(versions: DataFrame) -> str:
    """Name of the most recently trained version."""
    row = (versions.select("version", "trained_at")
           .orderBy(F.desc("trained_at"), F.desc("version")).limit(1).collect())
    if not row:
        raise ModelError("the model store holds no version")
    return row[0]["version"]


def _tuple(values):
    return None if values is None else tuple(None if v is None else float(v) for v in values)


def load_model(versions: DataFrame, layers: DataFrame, version: str | None = None) -> DetectorModel:
    """Load and check one version; the newest by ``trained_at`` when none is named.

    Raises ``ModelError`` when the version is unknown, a layer is missing,
    or widths and scaler lengths disagree.
    """
    if version is None:
        version = newest_version(versions)
    head = versions.filter(F.col("version") == F.lit(version)).limit(2).collect()
    if not head:
        raise ModelError(f"unknown model version {version!r}")
    if len(head) > 1:
        raise ModelError(f"model version {version!r} is stored twice")
    meta = head[0]
    # Copies of a layer row are identical, so any one of them will do.
    rows = layers.filter(F.col("version") == F.lit(version)).dropDuplicates(["layer"]).collect()
    by_index = {r["layer"]: r for r in rows}
    if not by_index or sorted(by_index) != list(range(len(by_index))):
        raise ModelError(f"model version {version!r}: layers {sorted(by_index)} are not 0..n-1")
    built = []
    for index in range(len(by_index)):
        r = by_index[index]
        built.append(Layer(kind=r["kind"], n_in=r["n_in"], n_out=r["n_out"],
                           weights=_tuple(r["weights"]), bias=_tuple(r["bias"]),
                           gamma=_tuple(r["gamma"]), beta=_tuple(r["beta"]),
                           moving_mean=_tuple(r["moving_mean"]),
                           moving_variance=_tuple(r["moving_variance"]),
                           epsilon=None if r["epsilon"] is None else float(r["epsilon"])))
    model = DetectorModel(version=version,
                          feature_names=tuple(meta["feature_names"] or ()),
                          scaler_mean=_tuple(meta["scaler_mean"] or ()),
                          scaler_scale=_tuple(meta["scaler_scale"] or ()),
                          layers=tuple(built))
    return model.validate()


def read_store(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The two tables of a store kept as Parquet folders under ``location``."""
    # The version name comes back as a partition column, so the declared
    # column order is restored here.
    reader = spark.read.option("basePath", location)
    versions = reader.schema(MODEL_VERSIONS).parquet(f"{location}/version=*/model_versions")
    layers = reader.schema(MODEL_LAYERS).parquet(f"{location}/version=*/model_layers")
    return (versions.select(*[f.name for f in MODEL_VERSIONS.fields]),
            layers.select(*[f.name for f in MODEL_LAYERS.fields]))


def load_model_from_store(spark: SparkSession, location: str, version: str | None = None) -> DetectorModel:
    versions, layers = read_store(spark, location)
    return load_model(versions, layers, version)


def model_rows(spark: SparkSession, model: DetectorModel, trained_at: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The version row and layer rows of ``model`` as two small DataFrames."""
    version_row = [(model.version, trained_at, list(model.feature_names),
                    list(model.scaler_mean), list(model.scaler_scale))]
    layer_rows = []
    for index, layer in enumerate(model.layers):
        as_list = (lambda v: None if v is None else list(v))
        layer_rows.append((model.version, index, layer.kind, layer.n_in, layer.n_out,
                           as_list(layer.weights), as_list(layer.bias), as_list(layer.gamma),
                           as_list(layer.beta), as_list(layer.moving_mean),
                           as_list(layer.moving_variance), layer.epsilon))
    return (spark.createDataFrame(version_row, MODEL_VERSIONS),
            spark.createDataFrame(layer_rows, MODEL_LAYERS))


def save_model(spark: SparkSession, model: DetectorModel, location: str,
               trained_at: _dt.datetime | None = None) -> str:
    """Add ``model`` to the store at ``location`` as a new immutable version.

    Both parts appear together or not at all, so a save that fails part-way
    leaves nothing and can be repeated.  Saving a name that exists fails.
    """
    model.validate()
    if not model.version or not all(ch.isalnum() or ch in "._-" for ch in model.version):
        raise ModelError(f"version name {model.version!r} must be letters, digits, '.', '_' or '-'")
    if trained_at is None:
        trained_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    version_df, layer_df = model_rows(spark, model, trained_at)

    def write(path: str) -> None:
        layer_df.drop("version").coalesce(1).write.parquet(f"{path}/model_layers")
        version_df.drop("version").coalesce(1).write.parquet(f"{path}/model_versions")

    if not batches.publish(spark, location, f"version={model.version}", write):
        raise ModelError(f"model version {model.version!r} already exists")
    return model.version
