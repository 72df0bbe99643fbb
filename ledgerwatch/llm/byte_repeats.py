"""Remove byte strings that an earlier document already has, with sharded suffix arrays.

Every window of the wanted length is represented by one short span in it, the one
with the lowest hash, so equal windows have equal representatives.  Those that occur
in one document only are dropped.  The text around the others is cut into segments
and dealt to shards by representative: equal windows always meet.  Each shard sorts
its suffixes, and neighbours in that order with a common prefix of the full length
are the same string.  Equal segments are one entry, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrow_text import hash_spans, slices, text_bytes
from ledgerwatch.llm.repeats import exact_copies, sha256_hex, sliding
from ledgerwatch.llm.suffix_array import common_with_previous, suffix_array
from ledgerwatch.llm.tables import stored

SPAN = 18
SHARD_BYTES = 2 << 20
SLICE_BYTES = 1 << 20  # a task holds some hundred bytes for each of these


def _representatives(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one representative: row, first start, last start, its place and hash."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    start = np.arange(len(data) - SPAN + 1)
    hashes = hash_spans(data, start, start + SPAN)
    # The place in the lower half lets the leftmost of equal hashes win.
    ranked = hashes >> np.uint64(32) << np.uint64(32) | start.astype(np.uint64)
    place = (sliding(np.minimum, ranked, length - SPAN + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    whole = np.flatnonzero(offsets[row + 1] - np.arange(len(place)) >= length)
    new = np.ones(len(whole), bool)
    new[1:] = (place[whole][1:] != place[whole][:-1]) | (row[whole][1:] != row[whole][:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(whole))[:len(first)] - 1
    at = place[whole[first]]
    return row[whole[first]], whole[first], whole[last], at, hashes[at]


def representatives(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, at, key) of the spans that stand for the windows of every text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                data, offsets = text_bytes(part["text"])
                row, _, _, at, key = _representatives(data, offsets, length)
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row)), pa.array(at - offsets[row], pa.int32()),
                                                  pa.array(key.view(np.int64))], names=["doc_id", "at", "key"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, at int, key long")


def segments(marked: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, key, segment): the text of all windows whose representative is one of ``places``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                data, offsets = text_bytes(part["text"])
                row, first, last, at, key = _representatives(data, offsets, length)
                places = part["places"]
                wanted = np.asarray(places.flatten(), np.int64) + np.repeat(offsets[:-1], np.asarray(places.value_lengths()))
                known = np.zeros(len(data) + 1, bool)
                known[wanted] = True
                keep = np.flatnonzero(known[at])
                row, first, last, key = row[keep], first[keep], last[keep], key[keep]
                text = data.tobytes()
                cut = [text[a:b] for a, b in zip(first.tolist(), (last + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(first - offsets[row], pa.int32()),
                     pa.array(key.view(np.int64)), pa.array(cut, pa.binary())], names=["doc_id", "start", "key", "segment"])

    return marked.select("doc_id", "text", "places").mapInArrow(work, "doc_id long, start int, key long, segment binary")


def _shard_matches(shard: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of windows in the segments of a shard, with the first document that has them."""
    pieces = shard["segment"].to_pylist()
    sizes = np.array([len(p) + 1 for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), sizes)
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    text = data.astype(np.uint16) + 2
    text[begin + sizes - 1] = 1
    order = suffix_array(np.append(text, 0))[1:]
    fits = np.repeat(begin + sizes - 1 - length, sizes) >= np.arange(len(data))
    order = order[fits[order]]
    shared = common_with_previous(data, order, length)
    first, last = np.asarray(shard["first"]), np.asarray(shard["last"])
    starts = np.flatnonzero(~shared)
    earliest = np.full(len(data), np.iinfo(np.int64).max)
    earliest[order] = np.repeat(np.minimum.reduceat(first[owner[order]], starts), np.diff(np.append(starts, len(order))))
    at = np.flatnonzero(earliest < last[owner])
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (earliest[at][1:] != earliest[at][:-1]) | (owner[at][1:] != owner[at][:-1])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(at)))
    piece = owner[at[head]]
    return pa.RecordBatch.from_arrays(
        [shard["key"].combine_chunks().take(pa.array(piece)), shard["content"].combine_chunks().take(pa.array(piece)),
         pa.array(at[head] - begin[piece], pa.int32()), pa.array(count, pa.int32()), pa.array(earliest[at[head]])],
        names=["key", "content", "skip", "n", "first"])


def matches(distinct: DataFrame, length: int) -> DataFrame:
    """(key, content, skip, n, first): windows of each distinct segment and the first document with them.

    Rows come sorted by key; shards of about ``SHARD_BYTES`` end between two keys.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            keys = np.asarray(batch["key"])
            taken = 0
            ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if waiting and len(keys) and waiting[-1]["key"][-1].as_py() != keys[0]:
                ends = np.concatenate([[0], ends])
            total = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(batch["segment"])))])
            for end in ends:
                if size + total[end] - total[taken] >= SHARD_BYTES:
                    waiting.append(batch.slice(taken, end - taken))
                    yield _shard_matches(pa.Table.from_batches(waiting), length)
                    waiting, size, taken = [], 0, end
            if taken < len(keys):
                waiting.append(batch.slice(taken))
                size += total[-1] - total[taken]
        if waiting:
            yield _shard_matches(pa.Table.from_batches(waiting), length)

    return (distinct.repartition("key").sortWithinPartitions("key")
            .mapInArrow(work, "key long, content long, skip int, n int, first long"))


def without_bytes(marked: DataFrame, length: int) -> DataFrame:
    """Drop the bytes of all windows that ``runs`` names by first start and number, or of all windows if ``copied``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                data, offsets = text_bytes(part["text"])
                runs = part["runs"]
                sizes = np.asarray(runs.value_lengths().fill_null(0))
                flat = runs.flatten()
                start = np.asarray(flat.field("at"), np.int64) + np.repeat(offsets[:-1], sizes)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + np.asarray(flat.field("n")) - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                whole = np.asarray(part["copied"].fill_null(False)) & (np.diff(offsets) >= length)
                gone |= np.repeat(whole, np.diff(offsets))
                rows = []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    own = gone[a:b]
                    left = data[a:b][~own].tobytes()
                    spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    rows.append((int(b - a), int(own.sum()), spans, left, sha256_hex(left)))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return marked.select("doc_id", "text", "runs", "copied").mapInArrow(
        work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def remove_shared_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts in a document with a smaller id.

    Strings are judged on the input and never cross documents.  Returns ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), the ``kept`` bytes and their
    SHA-256 for every document; null texts count as empty.  ``doc_id`` has to be unique.
    """
    documents = documents.select("doc_id", "text")
    copies = exact_copies(documents)
    originals = documents.join(copies, "doc_id", "left_anti")
    spans = representatives(originals, length)
    repeated = stored(spans.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                       .where("a < b").select("key"), "repeated-spans")
    places = stored(spans.join(repeated, "key").groupBy("doc_id").agg(F.collect_list("at").alias("places")), "shared-spans")
    found = stored(segments(originals.join(places, "doc_id"), length)
                   .withColumn("content", F.xxhash64("segment")), "shared-segments")
    distinct = found.groupBy("key", "content", "segment").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    windows = stored(matches(distinct, length), "shared-windows")
    runs = (found.select("doc_id", "start", "key", "content").join(windows, ["key", "content"]).where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_list(F.struct((F.col("start") + F.col("skip")).alias("at"), "n")).alias("runs")))
    marked = documents.join(stored(runs, "removed-runs"), "doc_id", "left").join(copies, "doc_id", "left")
    return without_bytes(marked, length)
