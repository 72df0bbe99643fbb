"""Spelling variants in a corpus: near words by a bit-sliced position index.

The index has one bitset over the words for each position and letter.  A search
reads its word letter by letter and keeps four sets, all words at a time: those
that agree so far, and those that agree but for one replaced, one extra or one
missing letter, the last two read with positions shifted by one.

Two words that differ by one letter agree in their first or their last letters.
So words are dealt to indexes by either half of their letters, and each pair is
looked for in only one of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrow_text import slices
from ledgerwatch.llm.blocks import paired_blocks
from ledgerwatch.llm.tables import durable

_RUN = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_HELD_WORDS = 500_000


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all runs of letters (A-Z, a-z and U+00C0 to U+00FF), A-Z lower-cased."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()),
                                                "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return batch

        for batch in batches:
            for part in slices(batch):
                for text in part["text"]:
                    if text.is_valid:
                        found.update(_RUN.findall(text.as_buffer().to_pybytes().translate(_LOWER).decode()))
                if len(found) > _HELD_WORDS:
                    yield counted()
        yield counted()

    return documents.select("text").mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bitsets over ``words`` by position and letter; bit i stands for word i."""

    def __init__(self, words: list[str]):
        self.every = (1 << len(words)) - 1
        places: dict[tuple[int, str], list[int]] = {}
        lengths: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            lengths.setdefault(len(word), []).append(i)
            for place in enumerate(word):
                places.setdefault(place, []).append(i)
        self.has = {place: bitset(found) for place, found in places.items()}
        self.length = {length: bitset(found) for length, found in lengths.items()}

    def near(self, word: str, half: int = 0) -> tuple[int, int]:
        """Words that differ from ``word`` by one letter, and those that agree in the first ``half`` letters."""
        has, size = self.has.get, len(word)
        exact, replaced, longer, shorter, begins = self.every, 0, 0, 0, self.every
        for i, letter in enumerate(word):
            here = has((i, letter), 0)
            shorter = shorter & has((i - 1, letter), 0) | exact
            longer = (longer | exact) & has((i + 1, letter), 0)
            replaced = replaced & here | exact & ~here
            exact &= here
            if i + 1 == half:
                begins = exact
        length = self.length.get
        return (replaced & length(size, 0) | (longer | exact) & length(size + 1, 0) | shorter & length(size - 1, 0)), begins


def bitset(places: list[int]) -> int:
    """An integer with these bits set."""
    flags = bytearray(max(places, default=0) // 8 + 1)
    for place in places:
        flags[place >> 3] |= 1 << (place & 7)
    return int.from_bytes(flags, "little")


def _near_in_group(group: pa.Table) -> pa.Table:
    """How many near words each word has in one group of ``near_words``, and the best of them."""
    group = group.sort_by([("n", "descending"), ("word", "ascending")])  # the lowest bit is the best word
    words, counts, blocks = (group[name].to_pylist() for name in ("word", "n", "block"))
    shorter, by_end, low, high = (group[name][0].as_py() for name in ("shorter", "by_end", "low", "high"))
    index = PositionIndex(words)
    of_block = {block: bitset([i for i, own in enumerate(blocks) if own == block]) for block in (low, high)}
    rows = []
    for word, block in zip(words, blocks):
        found, begins = index.near(word, shorter // 2)
        found &= of_block[high if block == low else low] & (~begins if by_end else begins)
        if len(word) > shorter:  # two longer words are compared in the groups of their own length
            found &= index.length.get(shorter, 0)
        if found:
            best = (found & -found).bit_length() - 1
            rows.append({"word": word, "found": found.bit_count(), "minus_n": -counts[best], "best": words[best]})
    return pa.Table.from_pylist(rows, pa.schema([("word", pa.string()), ("found", pa.int64()),
                                                 ("minus_n", pa.int64()), ("best", pa.string())]))


def near_words(words: DataFrame, index_words: int = 20_000) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` for all of (word, n) with a near word.

    ``form`` is the near word with the largest n, of equals the smallest.  An index
    holds about ``index_words`` words.
    """
    size = F.char_length("word")
    # A word meets longer ones in the groups of its own length, and shorter ones in those of one letter less.
    entries = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter"))
    entries = entries.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    letters = F.when(F.col("by_end"), F.substring("word", half - F.col("shorter"), F.col("shorter") - half)).otherwise(
        F.substring("word", F.lit(1), half))
    parts = -(-words.count() // index_words)
    place = F.pmod(F.xxhash64(letters, F.lit("index")), F.lit(parts))
    entries = entries.select("*", F.struct("shorter", "by_end", place.alias("place")).alias("index"))
    groups = paired_blocks(entries, "index", "word", index_words)
    found = groups.groupBy("index", "low", "high").applyInArrow(
        _near_in_group, "word string, found long, minus_n long, best string")
    best = F.min(F.struct("minus_n", "best"))
    return found.groupBy("word").agg(F.sum("found").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.best").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Every frequent word with the commoner word it may be a misspelling of.

    Words are runs of letters of the column ``text``, A-Z lower-cased, with at least
    ``min_length`` letters and ``min_count`` occurrences (``n``).  Two words are near if
    one letter is inserted, deleted or replaced.  ``form`` is the near word with the
    largest n (ties: the smallest in code-point order), if that is at least ``ratio``
    times the word's own n, else null; ``root`` is the last word reached by following
    forms.  ``n_near`` counts the near words, ``form_n`` is the form's n.

    Null and empty texts have no words, repeated rows count again, and other columns
    are ignored.  Without frequent words the result is empty.
    """
    words = durable(word_counts(documents).where((F.col("n") >= min_count) & (F.char_length("word") >= min_length)))
    near = near_words(words)
    is_form = F.col("form_n") >= F.lit(ratio) * F.col("n")
    linked = durable(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")).withColumn("root", F.coalesce("form", "word")))
    # Counts grow by ``ratio`` from form to form, so a few rounds of following roots reach the last one.
    while True:
        further = linked.where("root != word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        if linked.join(further, "root", "left_semi").isEmpty():
            break
        linked = durable(linked.join(further, "root", "left").withColumn("root", F.coalesce("further", "root")).drop("further"))
    return linked.select("word", "form", "root", "n", "n_near", "form_n")
