"""Quality filter: text statistics judged by a learned, readable decision list.

Sequential covering learns rules for poor documents from labelled statistics.
One rule at a time, thresholds are added to a conjunction while they raise its
FOIL gain on two thirds of the sample; conditions that don't help on the last
third are pruned; the examples it covers are set aside and the next rule is
grown.  The list comes out as one ordered Spark CASE expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrow_text import find_words, hash_spans, hash_words, mix, repeats, row_sums, row_windows, slices, text_bytes
from ledgerwatch.llm.tables import durable, hashed_sample

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
STATISTICS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Rates that rules may test, so that a threshold means the same at any length.
RATES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_100_words": "100 * n_dup_lines / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def _statistics(doc_id: pa.Array, text: pa.Array) -> pa.RecordBatch:
    data, offsets = text_bytes(text)
    words = find_words(data, offsets)
    word_at = np.concatenate([[0], np.cumsum(words.per_row)])
    is_char = (data & 0xC0) != 0x80
    in_words = is_char & ~((data == 32) | ((data >= 9) & (data <= 13)))

    first = row_windows(words, 3)
    shingles = hash_spans(hash_words(data, words), first, first + 3)
    repeated, _ = repeats(mix(shingles + words.row[first].astype(np.uint64)))
    covered = np.zeros(len(words.start), bool)
    for shift in range(3):
        covered[first[repeated] + shift] = True

    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    row = np.sort(np.concatenate([np.arange(len(text)), np.searchsorted(offsets, breaks, side="right") - 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end, row = begin[has_word], end[has_word], row[has_word]
    _, later = repeats(mix(hash_spans(data, begin, end) + row.astype(np.uint64)))
    columns = [words.per_row, row_sums(in_words, offsets), row_sums(_IS_SYMBOL[data], offsets),
               np.bincount(row[later], minlength=len(text)), row_sums(covered, word_at)]
    return pa.RecordBatch.from_arrays([doc_id.cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                                      names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words"])


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts of each whole text: words, their code points, symbols, repeated lines and repeated words."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _statistics(part["doc_id"], part["text"])

    return documents.select("doc_id", "text").mapInArrow(work, STATISTICS)


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.rate]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        rate = F.expr(RATES[self.rate])
        return rate > self.threshold if self.above else rate <= self.threshold


def _covers(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, max_conditions: int, steps: int) -> list[Condition]:
    rule: list[Condition] = []
    held = np.ones(len(poor), bool)
    while len(rule) < max_conditions and (held & ~poor).any():
        before = np.log2(max((held & poor).sum(), 1e-9) / held.sum())
        best, gain = None, 1e-6
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[held], np.linspace(0, 1, steps))):
                for above in (True, False):
                    option = Condition(name, above, float(threshold))
                    now = held & option.holds(values)
                    hits = (now & poor).sum()
                    if hits and (found := hits * (np.log2(hits / now.sum()) - before)) > gain:
                        best, gain = option, found
        if best is None:
            break
        rule.append(best)
        held &= best.holds(values)
    return rule


def _prune(rule: list[Condition], values: dict[str, np.ndarray], poor: np.ndarray) -> list[Condition]:
    def worth(conditions: list[Condition]) -> float:
        held = _covers(conditions, values, len(poor))
        return ((held & poor).sum() - (held & ~poor).sum()) / max(held.sum(), 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, max_rules: int = 8, max_conditions: int = 4,
                min_precision: float = 0.9, min_covered: int = 5, steps: int = 33) -> list[list[Condition]]:
    """Rules for poor documents, the first that matches deciding.

    Stops when a rule is less precise than ``min_precision`` on the pruning
    third or covers fewer than ``min_covered`` rows there.
    """
    rules: list[list[Condition]] = []
    left = np.arange(len(poor))
    while len(rules) < max_rules:
        grow, prune = left[left % 3 != 0], left[left % 3 == 0]
        if not poor[grow].any() or not poor[prune].any():
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, poor[grow], max_conditions, steps)
        if not rule:
            break
        rule = _prune(rule, {k: v[prune] for k, v in values.items()}, poor[prune])
        held = _covers(rule, {k: v[prune] for k, v in values.items()}, len(prune))
        if held.sum() < min_covered or poor[prune][held].mean() < min_precision:
            break
        rules.append(rule)
        left = left[~_covers(rule, {k: v[left] for k, v in values.items()}, len(left))]
    return rules


def rule_number(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that matches, from 1; 0 if none does."""
    verdict = F.lit(0)
    for number in range(len(rules), 0, -1):
        matched = F.lit(True)
        for condition in rules[number - 1]:
            matched = matched & condition.column()
        verdict = F.when(matched, number).otherwise(verdict)
    return verdict


def judge_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated three-word windows.  The other documents are kept unless
    a rule learned from ``labels`` (doc_id, quality 0 or 1) matches; ``rule`` is
    its number.  About ``sample_rows`` labelled rows, chosen by a hash of the
    key, train the rules.  A null or empty text has no words and fails; without
    usable labels there are no rules.  Repeated rows are judged one by one.
    """
    statistics = durable(text_statistics(documents)).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    sample = (statistics.where("not base_failed").join(hashed_sample(known, "doc_id", sample_rows), "doc_id")
              .select("doc_id", "quality", *(F.expr(rate).alias(name) for name, rate in RATES.items()))
              .toPandas().sort_values("doc_id"))
    rules = learn_rules({name: sample[name].to_numpy(float) for name in RATES}, sample["quality"].to_numpy() == 0)
    judged = statistics.withColumn("rule", F.when(~F.col("base_failed"), rule_number(rules)).otherwise(0))
    return judged.select(*statistics.columns, (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule")
