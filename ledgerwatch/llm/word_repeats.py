"""Remove passages that repeat anywhere in the corpus, by level-wise doubling.

Short windows are counted first.  Only where one repeats can a window of twice the
length repeat as well, so only those are looked at on the next level, until the wanted
length is reached or no candidate is left.  Most text drops out on the first level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrow_text import find_words, hash_spans, hash_words, mix, repeats, row_windows, slices, text_bytes
from ledgerwatch.llm.repeats import chosen_spans, covered, exact_copies, places_by_document, sha256_hex
from ledgerwatch.llm.tables import stored


def _doc_ids(part: pa.RecordBatch, row: np.ndarray) -> pa.Array:
    return part["doc_id"].take(pa.array(row))


def window_lengths(window: int, shortest: int) -> list[int]:
    """Lengths of all levels up to ``window``, halved down to no less than ``shortest``, but at least once."""
    lengths = [window, window // 2]
    while lengths[-1] >= 2 * shortest:
        lengths.append(lengths[-1] // 2)
    return lengths[::-1]


def short_windows(documents: DataFrame, length: int, window: int) -> DataFrame:
    """(doc_id, at, key) of the windows of ``length`` words that stand for those of ``window`` words they lie in."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                words = find_words(data, offsets)
                start = np.arange(max(0, len(words.row) - length + 1))
                keys = hash_spans(hash_words(data, words), start, start + length)
                whole = np.zeros(len(keys), bool)
                whole[row_windows(words, window)] = True
                at = chosen_spans(keys, whole, window - length + 1)
                row = words.row[at]
                first = (np.cumsum(words.per_row) - words.per_row)[row]
                yield pa.RecordBatch.from_arrays([_doc_ids(part, row), pa.array(at - first, pa.int32()),
                                                  pa.array(keys[at].view(np.int64))], names=["doc_id", "at", "key"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, at int, key long")


def _at_places(part: pa.RecordBatch, per_row: np.ndarray) -> np.ndarray:
    """The words that ``places`` names, counted over all rows of the part."""
    places = part["places"]
    sizes = np.asarray(places.value_lengths().fill_null(0))
    return np.asarray(places.flatten(), np.int64) + np.repeat(np.cumsum(per_row) - per_row, sizes)


def longer_windows(marked: DataFrame, length: int, window: int) -> DataFrame:
    """The windows of ``window`` words around those of ``length`` words at the ``places`` of a text.

    ``key`` and ``check`` identify the words together; ``again`` marks a window that an earlier place of the same text has.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                words = find_words(data, offsets)
                near = np.zeros(len(words.row) + window, bool)
                found = _at_places(part, words.per_row)
                for back in range(window - length + 1):
                    near[np.maximum(found - back, 0)] = True
                start = row_windows(words, window)
                start = start[near[start]]
                row = words.row[start]
                first = (np.cumsum(words.per_row) - words.per_row)[row]
                keys = [hash_spans(hash_words(data, words, v), start, start + window, v) for v in (0, 1)]
                _, again = repeats(mix(keys[0] + row.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays([_doc_ids(part, row), pa.array(start - first, pa.int32()),
                                                  *(pa.array(k.view(np.int64)) for k in keys), pa.array(again)],
                                                 names=["doc_id", "at", "key", "check", "again"])

    return marked.select("doc_id", "text", "places").mapInArrow(work, "doc_id long, at int, key long, check long, again boolean")


def without_words(marked: DataFrame, window: int) -> DataFrame:
    """Drop the words of all windows that start at ``places``, or of all windows if the text is ``copied``.

    The rest is joined by single spaces.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                words = find_words(data, offsets)
                gone = covered(_at_places(part, words.per_row), window, len(words.row))
                gone |= (np.asarray(part["copied"].fill_null(False)) & (words.per_row >= window))[words.row]
                removed = np.bincount(words.row[gone], minlength=len(part))
                last = np.cumsum(words.per_row)
                texts = []
                for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    own = data[a:b].tobytes().split()
                    if removed[row]:
                        own = [own[i] for i in np.flatnonzero(~gone[last[row] - len(own):last[row]])]
                    texts.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words.per_row, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(texts, pa.binary()).cast(pa.string()), pa.array(map(sha256_hex, texts), pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return marked.select("doc_id", "text", "places", "copied").mapInArrow(
        work, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


def candidate_windows(documents: DataFrame, window: int, shortest: int) -> DataFrame | None:
    """All windows of ``window`` words that may repeat, or None once a level leaves no candidate."""
    length, *longer = window_lengths(window, shortest)
    windows, identity = short_windows(documents, length, window), ["key"]
    for wanted in longer:
        repeated = stored(windows.groupBy(*identity).count().where("count > 1").select(*identity), f"repeated-{length}-words")
        if repeated.isEmpty():
            return None
        marked = documents.join(places_by_document(windows.join(repeated, identity)), "doc_id")
        windows, identity = stored(longer_windows(marked, length, wanted), f"windows-{wanted}-words"), ["key", "check"]
        length = wanted
    return windows


def remove_repeated_passages(documents: DataFrame, window: int = 20, shortest: int = 10) -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same one.
    Windows are judged on the input.  Returns ``n_words``, ``n_removed``,
    ``kept_text`` and its SHA-256 for every document; null texts count as empty.
    ``doc_id`` has to be unique.  The search starts with windows of ``shortest`` to
    twice as many words; the result doesn't depend on it.
    """
    documents = documents.select("doc_id", "text")
    copies = exact_copies(documents)
    windows = candidate_windows(documents.join(copies, "doc_id", "left_anti"), window, shortest)
    if windows is None:
        places = documents.select("doc_id", F.lit(None).cast("array<int>").alias("places")).limit(0)
    else:
        shared = stored(windows.groupBy("key", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .where("first < last").drop("last"), "shared-windows")
        later = windows.where("not again").join(shared, ["key", "check"]).where("doc_id > first").select("doc_id", "at")
        places = stored(places_by_document(later.unionByName(windows.where("again").select("doc_id", "at"))), "removed-windows")
    return without_words(documents.join(places, "doc_id", "left").join(copies, "doc_id", "left"), window)
