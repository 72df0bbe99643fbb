"""A second detector: an isolation forest over the unscaled features.

Each tree splits its own random rows at random values until they stand alone.
Unusual rows are reached after few splits, so a short mean path gives a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators.features import raw_feature_array

_HUGE = 1e300  # infinite amounts count as this


@dataclass(frozen=True)
class Tree:
    """Nodes of a tree; leaves have feature -1 and their path length as ``value``."""

    feature: np.ndarray
    value: np.ndarray
    below: np.ndarray
    above: np.ndarray


@dataclass(frozen=True)
class LinkedTree:
    """A tree whose node above a split follows the one below it; a leaf leads to itself."""

    feature: np.ndarray
    limit: np.ndarray
    below: np.ndarray
    path: np.ndarray
    splits: int


def link(tree: Tree) -> LinkedTree:
    """Number the nodes level by level, so that every row can take the same steps."""
    nodes, below, level, splits = [0], [], [0], 0
    while level:
        children = []
        for node in level:
            is_leaf = tree.feature[node] < 0
            below.append(len(below) if is_leaf else len(nodes) + len(children))
            children += [] if is_leaf else [tree.below[node], tree.above[node]]
        nodes += children
        level, splits = children, splits + bool(children)
    feature, value = tree.feature[nodes], tree.value[nodes]
    is_leaf = feature < 0
    return LinkedTree(np.where(is_leaf, 0, feature).astype(np.intp), np.where(is_leaf, np.inf, value),
                      np.array(below, np.intp), np.where(is_leaf, value, 0.0), splits)


def usual_path(rows: int) -> float:
    """Mean number of splits that separate one of so many random rows from the others."""
    if rows < 2:
        return 0.0
    return 2 * float((1 / np.arange(1, rows)).sum()) - 2 * (rows - 1) / rows


def grow_tree(rows: np.ndarray, most_splits: int, draw: np.random.Generator) -> pd.DataFrame:
    """One random tree over ``rows``, a node to each row of the result."""
    nodes: list[list] = []

    def grow(part: np.ndarray, depth: int) -> int:
        at = len(nodes)
        low, high = part.min(axis=0), part.max(axis=0)
        varying = np.flatnonzero(low < high)
        if depth == most_splits or not len(varying):
            nodes.append([-1, depth + usual_path(len(part)), -1, -1])
            return at
        feature = draw.choice(varying)
        value = low[feature] + draw.random() * (high[feature] - low[feature])
        value = value if value < high[feature] else low[feature]
        nodes.append([feature, value, -1, -1])
        is_above = part[:, feature] > value
        nodes[at][2:] = grow(part[~is_above], depth + 1), grow(part[is_above], depth + 1)
        return at

    grow(rows, 0)
    return pd.DataFrame(nodes, columns=["feature", "value", "below", "above"])


def _matrix(features: pa.Array, width: int) -> np.ndarray:
    return np.clip(features.flatten().to_numpy(zero_copy_only=False).reshape(-1, width), -_HUGE, _HUGE)


@dataclass(frozen=True)
class IsolationForest:
    feature_names: tuple[str, ...]
    trees: tuple[Tree, ...]
    rows_per_tree: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        n = len(rows)
        columns, every = np.ascontiguousarray(rows.T).ravel(), np.arange(n)
        total, value, limit = np.zeros(n), np.empty(n), np.empty(n)
        place, following = np.empty(n, np.intp), np.empty(n, np.intp)
        # All indexes are valid; "clip" only spares NumPy a copy of each result.
        take = lambda source, at, out: np.take(source, at, out=out, mode="clip")
        for tree in self._linked:
            starts, node = tree.feature * n, np.zeros(n, np.intp)
            for _ in range(tree.splits):
                take(columns, np.add(take(starts, node, place), every, out=place), value)
                is_above = value > take(tree.limit, node, limit)
                np.add(take(tree.below, node, following), is_above, out=following)
                node, following = following, node
            total += tree.path[node]
        return 2.0 ** (-total / len(self.trees) / max(usual_path(self.rows_per_tree), 1.0))

    @cached_property
    def _linked(self) -> list[LinkedTree]:
        return [link(tree) for tree in self.trees]


def fit_isolation_forest(train: DataFrame, names: list[str], key: str = "tx_id", trees: int = 100,
                         rows_per_tree: int = 256, most_splits: int = 8, seed: int = 42) -> IsolationForest:
    """Grow ``trees`` random trees in parallel, each over ``rows_per_tree`` random training rows.

    They draw from a pool of ``trees * rows_per_tree`` rows, chosen by a hash of ``key``
    over all of ``train``, so the order of rows doesn't matter.
    """
    width = len(names)
    chosen = (train.select(F.xxhash64(F.lit(seed), key).alias("place"), raw_feature_array(names).alias("features"))
              .orderBy("place", "features").limit(trees * rows_per_tree).select("features").toArrow().combine_chunks())
    if not len(chosen):
        raise ValueError("no training row remains after filtering the history")
    pool = _matrix(chosen["features"].chunk(0), width)
    size = min(rows_per_tree, len(pool))

    def grow(numbers: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree in (tree for frame in numbers for tree in frame["id"]):
            draw = np.random.default_rng([seed, tree])
            nodes = grow_tree(pool[draw.choice(len(pool), size, replace=False)], most_splits, draw)
            yield nodes.assign(tree=tree, node=range(len(nodes)))

    grown = train.sparkSession.range(trees).mapInPandas(
        grow, "feature int, value double, below int, above int, tree int, node int").toPandas()
    ordered = (nodes.sort_values("node") for _, nodes in sorted(grown.groupby("tree"), key=lambda item: item[0]))
    return IsolationForest(tuple(names), tuple(
        Tree(*(nodes[name].to_numpy() for name in ("feature", "value", "below", "above"))) for nodes in ordered), size)


def isolation_scores(rows: DataFrame, forest: IsolationForest, keep: tuple[str, ...] = ("tx_id",)) -> DataFrame:
    """``keep`` columns and ``isolation_score`` of every row, null where a money field is null or NaN."""
    width = len(forest.feature_names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(len(batch), np.nan)
            known = batch["features"].is_valid().to_numpy(zero_copy_only=False)
            if known.any():
                found[known] = forest.scores(_matrix(batch["features"].filter(pa.array(known)), width))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), pa.array(found, mask=~known)],
                                             names=[*keep, "isolation_score"])

    features = raw_feature_array(list(forest.feature_names))
    usable = F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x))
    layout = T.StructType([*(rows.schema[name] for name in keep), T.StructField("isolation_score", T.DoubleType())])
    return rows.select(*keep, F.when(usable, features).alias("features")).mapInArrow(work, layout)
