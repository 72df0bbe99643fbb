"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots) in order.  Near
vectors see the pivots in nearly the same order, so they share most of the first
ones.  The inverted lists are kept for sets of ``shared`` pivots: a list holds the
vectors that have all of the set among their nearest.  Within a list the pivots that
two vectors share are tallied, which leaves each pair to one list, and the cosine of
the pairs is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.blocks import paired_blocks
from ledgerwatch.llm.components import components
from ledgerwatch.llm.tables import durable

_LIST_ROWS = 2048


def directions(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, padded with zeros to ``width``."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    rows = np.zeros((len(vectors), width))
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows[np.repeat(np.arange(len(lengths)), lengths), place] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_points(rows: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the rows, each the farthest from those before it."""
    chosen, nearest = [0], rows @ rows[0]
    while len(chosen) < min(most, len(rows)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that have a direction."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0))


def posting_lists(vectors: DataFrame, pivots: np.ndarray, nearest: int, shared: int) -> DataFrame:
    """One row for each vector and set of ``shared`` pivots among its ``nearest``; ``list`` names the set."""
    count, width = pivots.shape
    choices = np.array(list(combinations(range(nearest), shared)))
    weights = count ** np.arange(shared)[::-1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                closeness = directions(batch["embedding"], width) @ pivots.T
                order = np.sort(np.argsort(-closeness, axis=1, kind="stable")[:, :nearest], axis=1)
                for choice in choices:
                    key = (order[:, choice] * weights).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key, pa.int64()), pa.array(order.astype(np.int16).tolist(), pa.list_(pa.int16())),
                         batch["node"], batch["copies"], batch["embedding"]],
                        names=["list", "near", "node", "copies", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("node", "copies", "embedding").mapInArrow(
        work, f"list long, near array<smallint>, node long, copies long, embedding {kind}")


def _linked(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest place that each of ``size`` places reaches over the links (a, b)."""
    root = np.arange(size)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if np.array_equal(lower, root):
            return root
        root = lower


def links_in_list(threshold: float, pivots: int, width: int, shared: int):
    """Task that finds the links within one block of a list, or between two."""
    def work(group: pa.Table) -> pa.Table:
        group = group.sort_by("node").combine_chunks()
        rows = directions(group["embedding"].chunk(0), width)
        node, copies, block = (group[name].to_numpy() for name in ("node", "copies", "block"))
        own = np.stack(group["near"].to_numpy())
        # Pairs are left to the list of the first pivots they share.
        last = group["list"][0].as_py() % pivots
        member = np.zeros((len(rows), last + 1), np.float32)
        at, pivot = np.nonzero(own <= last)
        member[at, own[at, pivot]] = 1
        low, high = (np.flatnonzero(block == group[name][0].as_py()) for name in ("low", "high"))
        tally = member[low] @ member[high].T
        a, b = np.nonzero((tally == shared) & (rows[low] @ rows[high].T >= threshold))
        a, b = low[a], high[b]
        a, b = a[a != b], b[a != b]
        # Within a block both orders of a pair were found.
        links = np.bincount(a, copies[b], len(rows))
        if group["low"][0] != group["high"][0]:
            links += np.bincount(b, copies[a], len(rows))
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found].astype(np.int64),
                         "first": node[_linked(a, b, len(rows))[found]]})
    return work


def near_embeddings(embeddings: DataFrame, threshold: float = 0.95, pivots: int = 256, nearest: int = 6,
                    shared: int = 2, sample: int = 4096) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of (vec_id, embedding).

    Vectors link if their cosine is at least ``threshold``.  ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks the vector that has this id.  Equal vectors are searched as one and
    counted each.  Vectors that are null, empty or zero or hold a null or non-finite
    component link with nothing.  Shorter vectors count as padded with zeros.  Ids must
    be unique; other columns are ignored.

    The ``pivots`` are far-apart members of a sample of ``sample`` vectors chosen by a
    hash; all vectors are indexed.  Pairs sharing fewer than ``shared`` of their
    ``nearest`` pivots are missed: in 64 dimensions, about 4 in 1,000 at a cosine of
    0.95 and fewer above.
    """
    # Two hashes of the content stand for it, 96 bits in all.
    content = [F.xxhash64("embedding").alias("hash"), F.hash("embedding").alias("check")]
    usable = usable_vectors(embeddings)
    vectors = durable(usable.select("*", *content).groupBy("hash", "check").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    sampled = vectors.orderBy(F.xxhash64("node", F.lit("pivot")), "node").limit(sample).select("embedding").toArrow()
    alone = embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    if not len(sampled):
        return alone
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    points = spread_points(directions(sampled["embedding"].combine_chunks(), width), pivots)
    nearest, shared = min(nearest, len(points)), min(shared, len(points))
    lists = paired_blocks(posting_lists(vectors, points, nearest, shared), "list", "node", _LIST_ROWS)
    found = durable(lists.groupBy("list", "low", "high").applyInArrow(
        links_in_list(threshold, len(points), width, shared), "node long, links long, first long"))
    joined = components(found.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    known = (vectors.select("hash", "check", "node", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(joined, "node", "left")
             .select("hash", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = usable.select("vec_id", *content).join(known.where("n_links > 0"), ["hash", "check"]).drop("hash", "check")
    return embeddings.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
