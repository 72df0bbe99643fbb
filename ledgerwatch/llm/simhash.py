"""SimHash near-duplicates by an inverted index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``distance`` bits share at least
8 - ``distance`` of their 8 bytes by position.  So every fingerprint enters the
index once for each choice of that many positions, under the bytes it has there:
whoever meets in a posting list has reached the guaranteed count of shared
positional bytes, and everybody within the distance meets.  A list holds at most
256**``distance`` fingerprints, however many documents there are, as equal
fingerprints are one entry.  The bit distance is then verified, and the links are
joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrow_text import slices
from ledgerwatch.llm.components import components
from ledgerwatch.llm.tables import durable

SEED = 42
_UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text; 0 if it has no word."""
    words = text.translate(_UPPER_TO_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    start = [0, *accumulate(len(word) + 1 for word in words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in zip(start, start[size:])), np.uint64)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text; null counts as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [text_fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", shingle_words)
                         for text in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.int64())],
                                                 names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, fingerprint long")


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) with a < b between the nodes of (node, fingerprint) within ``distance`` bits."""
    masks = []
    for positions in combinations(range(8), 8 - distance):
        mask = sum(0xFF << 8 * p for p in positions)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    lists = (distinct.select("node", "fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
             .groupBy("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
             .agg(F.collect_list(F.struct("node", "fingerprint")).alias("posted"))
             .where(F.size("posted") > 1))
    partners = F.expr(f"""filter(posted, other -> other.node > entry.node
        and bit_count(other.fingerprint ^ entry.fingerprint) <= {distance})""")
    return (lists.select("posted", F.explode("posted").alias("entry"))
            .select(F.col("entry.node").alias("a"), F.explode(partners).alias("other"))
            .select("a", F.col("other.node").alias("b")).distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Texts are compared by the SimHash of their lower-cased shingles of
    ``shingle_words`` words (all words, if there are fewer).  Fingerprints link
    within ``distance`` bits.  Texts without words, null ones too, have the
    fingerprint 0 and link like any other.  Every row of ``documents`` is returned.
    """
    found = durable(fingerprints(documents, shingle_words))
    distinct = durable(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    joined = components(near_links(distinct, distance))
    by_fingerprint = durable(distinct.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")))
    return found.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")
