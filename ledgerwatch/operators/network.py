"""The detector model and its forward pass as Spark column expressions.

A model is a few hundred numbers (feature order, scaler and five small
layers), so it travels to executors as literals inside the plan.  Each layer
is one ``select`` whose outputs are plain columns; nesting layer expressions
inside each other would duplicate the whole network into every reference.
All arithmetic stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.json_fields import nan_to_null
from ledgerwatch.schemas import MONEY_FIELDS

DENSE_TANH = "dense_tanh"
DENSE_LINEAR = "dense_linear"
BATCH_NORM = "batch_norm"
TYPE_PREFIX = "type_"


class ModelError(ValueError):
    """A stored model version is missing or inconsistent."""


@dataclass(frozen=True)
class Layer:
    kind: str
    n_in: int
    n_out: int
    weights: tuple[float, ...] | None = None
    bias: tuple[float, ...] | None = None
    gamma: tuple[float, ...] | None = None
    beta: tuple[float, ...] | None = None
    moving_mean: tuple[float, ...] | None = None
    moving_variance: tuple[float, ...] | None = None
    epsilon: float | None = None

    def weight(self, i: int, j: int) -> float:
        return self.weights[i * self.n_out + j]


LAYER_KINDS = (DENSE_TANH, BATCH_NORM, DENSE_TANH, DENSE_TANH, DENSE_LINEAR)


def _complete(values: tuple | None, size: int) -> bool:
    return values is not None and len(values) == size and None not in values


@dataclass(frozen=True)
class DetectorModel:
    """Feature order, scaler and network of one detector version."""

    version: str | None
    feature_names: tuple[str, ...]
    scaler_mean: tuple[float, ...]
    scaler_scale: tuple[float, ...]
    layers: tuple[Layer, ...] = field(default_factory=tuple)

    @property
    def width(self) -> int:
        return len(self.feature_names)

    def validate(self) -> "DetectorModel":
        d = self.width
        if d == 0:
            raise ModelError(f"model {self.version!r} has no features")
        if not _complete(self.scaler_mean, d) or not _complete(self.scaler_scale, d):
            raise ModelError(f"model {self.version!r}: the scaler has no value for each of {d} features")
        if any(s == 0 or math.isnan(s) for s in self.scaler_scale):
            raise ModelError(f"model {self.version!r}: scaler scale must be non-zero")
        kinds = tuple(layer.kind for layer in self.layers)
        if kinds != LAYER_KINDS:
            raise ModelError(f"model {self.version!r} has the layers {kinds}, not {LAYER_KINDS}")
        if self.layers[0].n_in != d or self.layers[-1].n_out != d:
            raise ModelError(f"model {self.version!r}: network width differs from {d} features")
        previous = d
        for index, layer in enumerate(self.layers):
            if layer.n_in != previous or layer.n_out is None:
                raise ModelError(f"model {self.version!r}: layer {index} is {layer.n_in} to {layer.n_out} wide, "
                                 f"gets {previous}")
            if layer.kind in (DENSE_TANH, DENSE_LINEAR):
                if not _complete(layer.weights, layer.n_in * layer.n_out):
                    raise ModelError(f"model {self.version!r}: layer {index} weights have the wrong size")
                if not _complete(layer.bias, layer.n_out):
                    raise ModelError(f"model {self.version!r}: layer {index} bias has the wrong size")
            elif layer.kind == BATCH_NORM:
                if layer.n_in != layer.n_out:
                    raise ModelError(f"model {self.version!r}: batch norm {index} changes width")
                for part in (layer.gamma, layer.beta, layer.moving_mean, layer.moving_variance):
                    if not _complete(part, layer.n_out):
                        raise ModelError(f"model {self.version!r}: batch norm {index} is incomplete")
                if layer.epsilon is None:
                    raise ModelError(f"model {self.version!r}: batch norm {index} has no epsilon")
            else:
                raise ModelError(f"model {self.version!r}: unknown layer kind {layer.kind!r}")
            previous = layer.n_out
        return self


def feature_column(name: str) -> Column:
    """The raw value of one named feature: a money field (NaN read as null),
    an exact-match type indicator, or 0.0 for a feature the input lacks."""
    if name in MONEY_FIELDS:
        return nan_to_null(F.col(name).cast("double"))
    if name.startswith(TYPE_PREFIX):
        category = name[len(TYPE_PREFIX):]
        return F.when(F.col("type") == F.lit(category), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.lit(0.0)


def complete_money(model: DetectorModel) -> Column:
    """True when every money feature of the model is present and not NaN."""
    checks = [F.col(n).isNotNull() & ~F.isnan(F.col(n)) for n in model.feature_names if n in MONEY_FIELDS]
    out = F.lit(True)
    for c in checks:
        out = out & c
    return out


def _names(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{k}" for k in range(n)]


def sql_double(value: float) -> str:
    """A double literal that parses back to exactly ``value``."""
    value = float(value)
    if math.isnan(value) or math.isinf(value):
        return f"CAST('{value!r}' AS DOUBLE)".replace("'nan'", "'NaN'").replace("'inf'", "'Infinity'") \
            .replace("'-inf'", "'-Infinity'")
    return f"{value!r}D"


def add_scaled(df: DataFrame, model: DetectorModel, prefix: str = "_lw_z") -> tuple[DataFrame, list[str]]:
    """Append z_k = (x_k - mean_k) / scale_k for every feature, indicators included.

    A missing money value gives 0 here; rows with one are marked invalid by
    ``complete_money`` and get a null score, so the network itself runs on
    non-nullable values, which keeps the generated code small.
    """
    cols = []
    for k, name in enumerate(model.feature_names):
        x = feature_column(name)
        z = (x - F.lit(float(model.scaler_mean[k]))) / F.lit(float(model.scaler_scale[k]))
        cols.append(F.coalesce(z, F.lit(0.0)).alias(f"{prefix}{k}"))
    return df.select("*", *cols), _names(prefix, model.width)


def _dense_sql(inputs: list[str], layer: Layer, j: int) -> str:
    terms = " + ".join(f"{name} * {sql_double(layer.weight(i, j))}" for i, name in enumerate(inputs))
    return f"({terms}) + {sql_double(layer.bias[j])}"


def _layer_sql(inputs: list[str], layer: Layer, j: int) -> str:
    if layer.kind == DENSE_TANH:
        return f"tanh({_dense_sql(inputs, layer, j)})"
    if layer.kind == DENSE_LINEAR:
        return _dense_sql(inputs, layer, j)
    denom = math.sqrt(float(layer.moving_variance[j]) + float(layer.epsilon))
    return (f"{sql_double(layer.gamma[j])} * ({inputs[j]} - {sql_double(layer.moving_mean[j])})"
            f" / {sql_double(denom)} + {sql_double(layer.beta[j])}")


def add_reconstruction(df: DataFrame, model: DetectorModel, inputs: list[str],
                       prefix: str = "_lw_h") -> tuple[DataFrame, list[str]]:
    """Run the network on the ``inputs`` columns, one ``inline`` per layer.

    Each layer is a single ``selectExpr`` of SQL expressions, so building the
    plan costs one call per layer rather than one per arithmetic node.  Spark
    generates a method of its own for what follows an ``inline``.  As plain
    projections, all layers end up in one method, which is too large for the
    JVM to compile unless it is told to, and runs several times slower.
    Returns the frame with the last layer's outputs appended (earlier hidden
    columns are dropped) and the names of those outputs.
    """
    current = list(inputs)
    for index, layer in enumerate(model.layers):
        names = _names(f"{prefix}{index}_", layer.n_out)
        hidden = set(current) - set(inputs)
        keep = [f"`{c}`" for c in df.columns if c not in hidden]
        outputs = ", ".join(f"{_layer_sql(current, layer, j)} AS {names[j]}" for j in range(layer.n_out))
        df = df.selectExpr(*keep, f"inline(array(struct({outputs})))")
        current = names
    return df, current


def squared_error_sql(z: list[str], r: list[str]) -> str:
    """(1/d) * sum_k (z_k - r_k)^2 as SQL text."""
    terms = " + ".join(f"({zk} - {rk}) * ({zk} - {rk})" for zk, rk in zip(z, r))
    return f"({terms}) / {sql_double(len(z))}"


def squared_error_mean(z: list[str], r: list[str]) -> Column:
    return F.expr(squared_error_sql(z, r))
