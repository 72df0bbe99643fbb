"""Shards of near-equal size by histogram sort.

Every document gets a 64-bit sort key whose upper 40 bits hash its text and
whose lower 24 bits hash its id, so that equal texts lie side by side but a huge
group of copies can still be cut.  Spark counts the exact bytes below a grid of
candidate keys, the grid is refined around each wanted boundary, and after a few
counts every boundary is within tolerance.  Only then are the rows exchanged,
once, each straight to its final piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerwatch.llm.tables import durable

ID_BITS = 24
KEY_BITS = 62
_ADDED = {"size", "text_crc32", "sort_key", "piece", "place", "offset", "shard", "slot"}


def with_sort_key(documents: DataFrame) -> DataFrame:
    """Add ``size`` (bytes of text plus 16), ``text_crc32`` and the sort key."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - (KEY_BITS - ID_BITS))
    low = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("within a text")), 64 - ID_BITS)
    return documents.withColumns({
        "size": (F.octet_length(text) + 16).cast("long"), "text_crc32": F.crc32(text),
        "sort_key": F.shiftleft(high, ID_BITS).bitwiseOR(low)})


def _bytes_between(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact rows and bytes in each interval that the sorted probes cut, from one pass over the keys."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            at = np.searchsorted(probes, np.asarray(batch["sort_key"]), side="right")
            np.add.at(total[0], at, 1)
            np.add.at(total[1], at, np.asarray(batch["size"]))
        full = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[0][full]), pa.array(total[1][full])],
                                         names=["interval", "n_rows", "n_bytes"])

    counted = (keys.select("sort_key", "size").mapInArrow(count, "interval long, n_rows long, n_bytes long")
               .groupBy("interval").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")))
    out = np.zeros((2, len(probes) + 1), np.int64)
    for row in counted.collect():  # one row for each interval at most
        out[:, row["interval"]] = row["n_rows"], row["n_bytes"]
    return out


def find_splitters(keys: DataFrame, pieces: int, tolerance: float = 0.002,
                   probes_each: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """``pieces`` - 1 keys that cut the bytes evenly, and the rows of each piece.

    A boundary is settled once the bytes below it are within ``tolerance`` of a
    piece's share, or a single row or key lies between its neighbours.  Each round splits the
    interval around every open boundary into ``probes_each`` parts.
    """
    low = np.zeros(pieces - 1, np.int64)
    high = np.full(pieces - 1, 1 << KEY_BITS, np.int64)
    chosen = high.copy()
    open_ = np.ones(pieces - 1, bool)
    while open_.any():
        steps = np.arange(1, probes_each, dtype=np.int64)
        width = np.maximum((high - low) // probes_each, 1)
        grid = low[open_, None] + width[open_, None] * steps
        probes = np.unique(np.concatenate([np.minimum(grid, high[open_, None]).ravel(), low[open_], high[open_]]))
        rows_below, below = np.cumsum(_bytes_between(keys, probes), axis=1)  # of keys smaller than each probe
        total = below[-1]
        target = total * np.arange(1, pieces) // pieces
        for i in np.flatnonzero(open_):
            first, last = np.searchsorted(probes, [low[i], high[i]])
            counts = below[first:last + 1]
            after = int(np.searchsorted(counts, target[i]))
            after = min(max(after, 1), len(counts) - 1)
            near = after if abs(counts[after] - target[i]) < abs(counts[after - 1] - target[i]) else after - 1
            chosen[i] = probes[first + near]
            low[i], high[i] = probes[first + after - 1], probes[first + after]
            between = rows_below[first + after] - rows_below[first + after - 1]
            open_[i] = (abs(counts[near] - target[i]) > tolerance * total / pieces
                        and between > 1 and high[i] - low[i] > 1)
    chosen = np.maximum.accumulate(chosen)
    return chosen, _bytes_between(keys, chosen)[0]


def assign_shards(documents: DataFrame, shards: int, keep: list[str] | None = None) -> DataFrame:
    """Give every document a shard of near-equal bytes and a gapless slot within it.

    Shards and slots follow the sort key, then ``doc_id``.  ``keep`` names the
    columns of ``documents`` to carry along (all by default).  Null texts count
    as empty, repeated rows are placed one by one, and an empty table gives an
    empty result.  A shard can exceed its share by one document at most, beside
    the tolerance of the boundaries.  Columns of ``documents`` that are named as
    one of the results give way to it.
    """
    spark = documents.sparkSession
    carried = [c for c in keep or documents.columns if c not in _ADDED]
    keyed = with_sort_key(documents).select(*carried, "size", "text_crc32", "sort_key")
    keys = durable(keyed.select("sort_key", "size"))
    parts = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    splitters, rows = find_splitters(keys, shards * parts)
    before = np.concatenate([[0], np.cumsum(rows)[:-1]])
    offset = before - np.repeat(before[::parts], parts)  # rows of the same shard in earlier pieces
    pieces = spark.createDataFrame([(i, i // parts, int(offset[i])) for i in range(shards * parts)],
                                   "piece int, shard int, offset long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece = np.searchsorted(splitters, np.asarray(batch["sort_key"]), side="right")
            yield batch.append_column("piece", pa.array(piece, pa.int32()))

    schema = StructType([*keyed.schema.fields, StructField("piece", IntegerType())])
    within = Window.partitionBy("piece").orderBy("sort_key", "doc_id")
    return (keyed.mapInArrow(place, schema).withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(pieces), "piece")
            .withColumn("slot", F.col("offset") + F.col("place")).drop("piece", "offset", "place", "sort_key"))
