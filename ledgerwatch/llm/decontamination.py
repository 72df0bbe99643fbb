"""Benchmark decontamination: find training documents that contain test items.

The test items form a BM25 inverted index.  Every passage of every document is a
query against it.  Weights are scaled so that an item found whole scores 1, and
block-max WAND retrieves all items above a threshold: it skips items whose terms,
or whose blocks of postings, cannot reach it.  What it retrieves is verified by
the word overlap of the item's question and of its answer with the passage, or of
the whole item, so that an edited word in a short answer doesn't hide a copy.
Items too short for that are found by the hash of all their words in order.  In
scripts without spaces every character counts as a word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrow_text import Words, find_words, hash_spans, hash_words, row_windows, slices, text_bytes
from ledgerwatch.llm.tables import durable

SHINGLE = 5
BLOCK = 16
_BETWEEN_WORDS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_ANSWER = re.compile(r"^(.*[.!?:\n。！？：])\s*(\S.*)$", re.DOTALL)
_WIDE_PUNCTUATION = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def lower_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of the texts in lower case, with spaces around characters of scripts that have none."""
    lower = pc.utf8_lower(column)
    data, offsets = text_bytes(lower)
    if not (data >= 0xE0).any():  # the first byte of a character in these scripts
        return data, offsets
    lower = pc.replace_substring_regex(lower.cast(pa.large_string()), _WIDE_PUNCTUATION, " ")
    return text_bytes(pc.replace_substring_regex(lower, _UNSPACED, r" \1 "))


def words_of(text: str) -> list[bytes]:
    data, offsets = lower_bytes(pa.array([text], pa.string()))
    found = find_words(data, offsets, _BETWEEN_WORDS)
    return [data[a:b].tobytes() for a, b in zip(found.start, found.end)]


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: its last sentence or line answers the rest."""
    parts = _ANSWER.match(text.strip())
    return (parts[1], parts[2]) if parts else (text, "")


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's five-word shingles (all of it, if shorter) that the passage has; 1 if it is empty."""
    size = min(SHINGLE, len(part))
    if not size:
        return 1.0
    wanted = {tuple(part[i:i + size]) for i in range(len(part) - size + 1)}
    return len(wanted & {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}) / len(wanted)


class ItemFigures(NamedTuple):
    """What BM25 needs to know of all items: how many there are, their lengths, and how many have each term."""

    count: int
    average: float
    longest: int
    spread: dict[bytes, int]


class ItemIndex:
    """Postings of test items by term, with the highest weight of each term and of each block.

    ``figures`` are those of all items, if ``items`` are only a part of them.
    """

    def __init__(self, items: list[tuple[int, str, str]], figures: ItemFigures | None = None, k1: float = 1.2, b: float = 0.75):
        self.ids = [item for item, _, _ in items]
        self.questions = [words_of(question) for _, question, _ in items]
        self.answers = [words_of(answer) for _, _, answer in items]
        lengths = [len(q) + len(a) for q, a in zip(self.questions, self.answers)]
        counts = [Counter(q + a) for q, a in zip(self.questions, self.answers)]
        figures = figures or ItemFigures(len(items), sum(lengths) / max(len(lengths), 1), max(lengths, default=0),
                                         Counter(term for count in counts for term in count))
        self.longest, spread = figures.longest, figures.spread
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for number, count in enumerate(counts):
            weights = {term: log(1 + (figures.count - spread[term] + 0.5) / (spread[term] + 0.5)) * n * (k1 + 1)
                       / (n + k1 * (1 - b + b * lengths[number] / figures.average)) for term, n in count.items()}
            whole = sum(weights.values())
            for term, weight in weights.items():
                postings.setdefault(term, []).append((number, weight / whole))
        terms = list(postings)
        data, offsets = text_bytes(pa.array([term.decode(errors="replace") for term in terms], pa.string()))
        hashes = hash_words(data, find_words(data, offsets, _BETWEEN_WORDS))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = [np.array([n for n, _ in postings[terms[i]]], np.int64) for i in order]
        self.weights = [np.array([w for _, w in postings[terms[i]]]) for i in order]
        self.highest = np.array([w.max() for w in self.weights])
        self.block_highest = [[float(w[i:i + BLOCK].max()) for i in range(0, len(w), BLOCK)] for w in self.weights]

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word's term; -1 if no item has it."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Block-max WAND: every item whose BM25 score for the distinct ``terms`` reaches ``threshold``."""
        cursors = [[int(self.items[t][0]), int(t), 0] for t in terms]  # item, term, place in its postings
        found = []

        def advance(cursor: list[int], item: int) -> None:
            own = self.items[cursor[1]]
            cursor[2] += int(np.searchsorted(own[cursor[2]:], item))
            cursor[0] = int(own[cursor[2]]) if cursor[2] < len(own) else len(self.ids)

        while True:
            cursors = sorted(c for c in cursors if c[0] < len(self.ids))
            reach, pivot = 0.0, None
            for cursor in cursors:
                reach += self.highest[cursor[1]]
                if reach >= threshold:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return found
            before = [c for c in cursors if c[0] <= pivot]
            for cursor in before:
                advance(cursor, pivot)
            there = [c for c in before if c[0] == pivot]
            if sum(self.block_highest[t][place // BLOCK] for _, t, place in there) >= threshold:
                score = sum(float(self.weights[t][place]) for _, t, place in there)
                if score >= threshold:
                    found.append((pivot, score))
            for cursor in there:
                advance(cursor, pivot + 1)


class ShortItems:
    """Items of fewer than five words, by length and hash of their whole word sequence."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        found: dict[int, dict[int, list[int]]] = {}
        for item, own in items:
            data, offsets = text_bytes(pa.array([b" ".join(own).decode()]))
            hashes = hash_words(data, find_words(data, offsets, _BETWEEN_WORDS))
            key = int(hash_spans(hashes, np.array([0]), np.array([len(own)]))[0])
            found.setdefault(len(own), {}).setdefault(key, []).append(item)
        self.items = found
        self.keys = {size: np.array(sorted(own), np.uint64) for size, own in found.items()}

    def search(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Row and item of every item that a row has."""
        for size, keys in self.keys.items():
            start = row_windows(words, size)
            own = hash_spans(hashes, start, start + size)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            there = keys[at] == own
            for pair in np.unique(words.row[start[there]] * len(keys) + at[there]):
                for item in self.items[size][int(keys[pair % len(keys)])]:
                    yield int(pair // len(keys)), item


class RareTerms:
    """A quick upper bound for many passages at once.

    The terms that few items have are summed exactly; an item's other terms are
    taken as found.  Passages below the threshold even so need no search.
    """

    def __init__(self, index: ItemIndex, threshold: float, max_items: int = 4):
        rare = np.array([len(items) <= max_items for items in index.items])
        self.count = np.where(rare, [len(items) for items in index.items], 0)
        self.first = np.concatenate([[0], np.cumsum(self.count)])[:-1]
        lists = [i for i in range(len(rare)) if rare[i]]
        self.items = np.concatenate([index.items[i] for i in lists] or [np.zeros(0, np.int64)])
        self.weights = np.concatenate([index.weights[i] for i in lists] or [np.zeros(0)])
        exact = np.bincount(self.items, self.weights, len(index.ids))
        self.needed = threshold - (1 - exact) - 1e-9

    def candidates(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Passages in which some item can reach the threshold."""
        if (self.needed <= 0).any():
            return np.unique(passage)
        count = self.count[term]
        total = np.repeat(np.cumsum(count) - count, count)
        at = np.arange(len(total)) - total + np.repeat(self.first[term], count)
        key = np.repeat(passage, count) * len(self.needed) + self.items[at]
        order = np.argsort(key)
        key = key[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
        sums = np.add.reduceat(self.weights[at][order], starts) if len(key) else np.zeros(0)
        possible = key[starts][sums >= self.needed[key[starts] % len(self.needed)]]
        return np.unique(possible // len(self.needed))


def item_terms(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``text``, its number of words ``length`` and its different words ``terms``; items without words are left out."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(question) + words_of(answer) for question, answer in map(split_item, batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], batch["text"], pa.array(map(len, words), pa.int64()),
                 pa.array([sorted(set(own)) for own in words], pa.list_(pa.binary()))], names=["item_id", "text", "length", "terms"])

    usable = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    return usable.mapInArrow(work, "item_id long, text string, length long, terms array<binary>").where("length > 0")


def _search_block(documents: DataFrame, items: list[tuple[int, str, str]], figures: ItemFigures, threshold: float,
                  min_overlap: float) -> DataFrame:
    sized = [(item, words_of(question) + words_of(answer)) for item, question, answer in items]
    short = ShortItems([(item, own) for item, own in sized if len(own) < SHINGLE])
    index = ItemIndex([parts for parts, (_, own) in zip(items, sized) if len(own) >= SHINGLE], figures)
    rare = RareTerms(index, threshold) if index.ids else None
    step = index.longest  # a passage is two steps long, so that each item lies whole in one

    def search_long(part: pa.RecordBatch, data: np.ndarray, words: Words, hashes: np.ndarray) -> list[tuple]:
        term = index.terms_of(hashes)
        steps = -(-words.per_row // step)
        base = np.concatenate([[0], np.cumsum(steps)])
        word_base = np.concatenate([[0], np.cumsum(words.per_row)])
        passage = base[words.row] + (np.arange(len(term)) - word_base[words.row]) // step
        known = term >= 0
        follows = known & (passage > base[words.row])  # words also belong to the passage begun a step before
        both = np.concatenate([passage[known], passage[follows] - 1])
        rows = []
        for number in rare.candidates(both, np.concatenate([term[known], term[follows]])):
            row = int(np.searchsorted(base, number, side="right")) - 1
            first = int(word_base[row] + (number - base[row]) * step)
            last = min(first + 2 * step, int(word_base[row + 1]))
            own = np.unique(term[first:last])
            hits = index.search(own[own >= 0], threshold)
            if hits:
                text = [data[a:b].tobytes() for a, b in zip(words.start[first:last], words.end[first:last])]
                for item, score in hits:
                    shares = overlap(index.questions[item], text), overlap(index.answers[item], text)
                    whole = index.questions[item] + index.answers[item]
                    if min(shares) >= min_overlap or overlap(whole, text) >= min_overlap:
                        rows.append((part["doc_id"][row].as_py(), index.ids[item], score, *shares))
        return rows

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = lower_bytes(part["text"])
                words = find_words(data, offsets, _BETWEEN_WORDS)
                hashes = hash_words(data, words)
                rows = [(part["doc_id"][row].as_py(), item, 1.0, 1.0, 1.0) for row, item in short.search(words, hashes)]
                if rare:
                    rows += search_long(part, data, words, hashes)
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")


def find_contamination(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, min_overlap: float = 0.8,
                       items_at_once: int = 20_000) -> DataFrame:
    """One row for each document and test item that it contains, with the best score and overlaps.

    ``benchmark`` has ``item_id`` and ``text``; the last sentence counts as the
    answer.  The corpus is searched once for each block of about ``items_at_once``
    items, so the index in memory is bounded whatever the number of items.  Items
    of fewer than five words have to be there whole.  Items that are null or have
    no word are not searched.  Words are weighed by all items, so the scores don't
    depend on the blocks.  Null and empty documents match nothing, repeated ones
    count once.
    """
    usable = durable(item_terms(benchmark))
    long = usable.where(F.col("length") >= SHINGLE)
    spread = durable(long.select(F.explode("terms").alias("term")).groupBy("term").count())
    count, average, longest = long.agg(F.count("*"), F.avg("length"), F.max("length")).first()
    blocks = max(1, -(-usable.count() // items_at_once))
    found = None
    for block in range(blocks):
        own = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        items = [(r["item_id"], *split_item(r["text"])) for r in own.select("item_id", "text").orderBy("item_id", "text").collect()]
        if items:
            terms = own.select(F.explode("terms").alias("term")).distinct().join(spread, "term").collect()
            figures = ItemFigures(count, average or 1.0, longest or 0, {bytes(r["term"]): r["count"] for r in terms})
            part = _search_block(documents, items, figures, threshold, min_overlap)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return documents.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    return found.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")))
