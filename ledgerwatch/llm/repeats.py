"""Finding repeated windows without counting all of them.

Of the short spans in a window, those with the lowest hash stand for it.  Equal
windows choose equal spans, so whatever repeats as a window also repeats as a
chosen span, while only about two in ``width`` spans are ever chosen.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import stored


def sliding(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``function`` over every run of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = function(values[:-done], values[done:])
        done *= 2
    return function(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def chosen_spans(hashes: np.ndarray, whole: np.ndarray, width: int) -> np.ndarray:
    """Places of the spans chosen by a window of ``width`` neighbouring spans.

    ``hashes`` has one value for each span; ``whole`` marks the places at which a
    window starts that lies in one text.  Ties are all chosen.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    lowest = np.where(whole[:len(hashes) - width + 1], sliding(np.minimum, hashes, width), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    highest = sliding(np.maximum, np.concatenate([edge, lowest, edge]), width)
    return np.flatnonzero((highest == hashes) & (hashes > 0))


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Flags of the places that lie in a run of ``width`` from any of ``starts``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, size), -1)
    return np.cumsum(change[:-1]) > 0


def exact_copies(documents: DataFrame) -> DataFrame:
    """``doc_id`` of every text that a document with a smaller id has as well, and ``copied``, always true.

    Copies need no search: all they hold is there already.  Leaving them out keeps
    large groups of copies from filling the steps that follow.
    """
    digests = stored(documents.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("digest")),
                     "text-digests")
    first = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "copied-texts")
    return stored(digests.join(first, "digest").where("doc_id > first").select("doc_id", F.lit(True).alias("copied")), "copies")


def places_by_document(found: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``places`` from rows of (doc_id, at)."""
    return found.groupBy("doc_id").agg(F.collect_list("at").alias("places"))


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
