"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry.

Vectors become integers, so that every sum is exact and the result doesn't depend on
how rows are spread.  The distinct parts are sorted once across the cluster.  Read in
that order they form a trie: walking it depth first, the distances to all entries are
summed once for each common prefix, and every leaf takes the nearest entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import stored

_LARGEST = 1 << 28  # squares of differences still add up in 64 bits
_ORDERED = np.int64(1 << 31)  # makes the bytes of signed numbers sort as the numbers do


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each of the sorted, distinct ``parts`` (ties: the first) and its squared distance."""
    width = parts.shape[1]
    code, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)

    def finish(rows: np.ndarray, sums: np.ndarray) -> None:
        code[rows] = sums.argmin(axis=1)
        error[rows] = sums.min(axis=1)

    waiting = [(0, len(parts), 0, np.zeros(len(entries), np.int64))] if len(parts) else []
    while waiting:
        first, last, depth, sums = waiting.pop()
        values = parts[first:last, depth]
        starts = np.append(0, np.flatnonzero(np.diff(values)) + 1)
        below = sums + (values[starts, None] - entries[:, depth]) ** 2
        sizes = np.diff(np.append(starts, last - first))
        # A child with a single leaf has no more prefixes to share.
        single = np.flatnonzero(sizes == 1)
        leaves = first + starts[single]
        rest = parts[leaves, None, depth + 1:] - entries[None, :, depth + 1:]
        finish(leaves, below[single] + (rest ** 2).sum(axis=2))
        for child in np.flatnonzero(sizes > 1):
            waiting.append((first + starts[child], first + starts[child] + sizes[child], depth + 1, below[child]))
    return code, error


def sorted_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, the place of each row among them, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1)) if len(parts) else np.zeros(0, bool)
    place = np.zeros(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place, minlength=int(new.sum()))


def whole_numbers(vectors: pa.Array, scale: int, parts: int, width: int) -> np.ndarray:
    """floor(scale * x) of each component, as an array of (vector, part, component)."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    rows = np.zeros((len(vectors), parts * width), np.int64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    scaled = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(scaled) and np.abs(scaled).max() > _LARGEST:
        raise ValueError(f"a component lies beyond {_LARGEST // scale}")
    rows[np.repeat(np.arange(len(lengths)), lengths), place] = scaled
    return rows.reshape(len(rows), parts, width)


def _distinct_parts(vectors: DataFrame, scale: int, parts: int, width: int) -> DataFrame:
    """``part``, its numbers as sortable ``bytes``, and ``n`` vectors that have it; sorted within partitions."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["embedding"], scale, parts, width)
            for part in range(parts):
                distinct, _, counts = sorted_parts(numbers[:, part])
                data = (distinct + _ORDERED).astype(">u4").tobytes()
                keys = pa.Array.from_buffers(pa.binary(4 * width), len(distinct), [None, pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), part, np.int32)), keys.cast(pa.binary()),
                                                  pa.array(counts, pa.int64())], names=["part", "bytes", "n"])

    found = vectors.select("embedding").mapInArrow(work, "part int, bytes binary, n long")
    return (found.groupBy("part", "bytes").agg(F.sum("n").alias("n"))
            .repartitionByRange("part", "bytes").sortWithinPartitions("part", "bytes"))


def _sums_by_entry(distinct: DataFrame, books: np.ndarray) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """For each (part, entry): how many vectors chose it, and the sums of their components."""
    parts, size, width = books.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in batches:
            part, n = batch["part"].to_numpy(), batch["n"].to_numpy()
            data = b"".join(batch["bytes"].to_pylist())
            numbers = np.frombuffer(data, ">u4").astype(np.int64).reshape(-1, width) - _ORDERED
            for own in np.unique(part):
                rows = part == own
                code, _ = nearest_entries(numbers[rows], books[own])
                np.add.at(counts[own], code, n[rows])
                np.add.at(sums[own], code, numbers[rows] * n[rows, None])
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(used[:, 0], pa.int32()), "entry": pa.array(used[:, 1], pa.int32()),
            "n": pa.array(counts[tuple(used.T)], pa.int64()),
            "sums": pa.array(sums[tuple(used.T)].tolist(), pa.list_(pa.int64()))})

    found = distinct.mapInArrow(work, "part int, entry int, n long, sums array<long>")
    total = found.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
    return {(row[0], row[1]): (row[2], list(row[3:])) for row in total.collect()}


def fit_codebooks(vectors: DataFrame, scale: int, parts: int, width: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of (part, entry, component), refined from the vectors with the smallest ids."""
    first = vectors.select("vec_id", "embedding").orderBy("vec_id").limit(entries).toArrow().combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, width), np.int64)
    books = whole_numbers(first["embedding"].chunk(0), scale, parts, width).transpose(1, 0, 2).copy()
    distinct = stored(_distinct_parts(vectors, scale, parts, width), "vector-parts")
    for _ in range(rounds):
        for (part, entry), (n, sums) in _sums_by_entry(distinct, books).items():
            books[part, entry] = [total // n for total in sums]
    return books


def compress_vectors(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` and ``error`` of every usable vector, and the codebooks.

    Components count as floor(``scale`` * x).  Vectors are cut into ``parts`` equal
    parts.  The codebook of a part starts with the vectors of the smallest ids and is
    refined ``rounds`` times: every part goes to its nearest entry, and each entry moves
    to the mean of its parts, rounded down.  ``codes`` has the final entry of each part,
    ``error`` the sum of their squared distances.

    Vectors that are null or hold a null or non-finite component are dropped.  Shorter
    vectors are padded with zeros, all of them up to a multiple of ``parts``.  Fewer
    vectors than ``entries`` give smaller codebooks.  Repeated rows count again, and
    other columns are ignored.  A component whose whole number is beyond 2**28 fails the job.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.select("vec_id", "label", "embedding").where(finite)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    books = fit_codebooks(vectors, scale, parts, width, entries, rounds)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["embedding"], scale, parts, width)
            codes, errors = np.zeros((len(batch), parts), np.int64), np.zeros(len(batch), np.int64)
            for part in range(parts):
                distinct, place, _ = sorted_parts(numbers[:, part])
                code, error = nearest_entries(distinct, books[part])
                codes[:, part] = code[place]
                errors += error[place]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes.tolist(), pa.list_(pa.int32())),
                                              pa.array(errors, pa.int64())], names=["vec_id", "label", "codes", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(work, f"vec_id long, label {label}, codes array<int>, error long"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
