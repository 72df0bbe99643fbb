"""Language identification by a small convolutional network over bytes.

Each filter sees 2, 3 or 4 neighbouring bytes.  As the input is one-hot, a
filter is a sum of table rows, one for each byte it sees.  Its highest response
in a fixed-length window is kept (max pooling), and a softmax layer turns the
responses into languages.  The network is trained in NumPy on labelled windows;
tasks then run it over every window of every text and average by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm.arrow_text import slices, text_bytes
from ledgerwatch.llm.tables import key_remainder

WINDOW = 128
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``tables[k][j]``: 256 x filters, the response of width ``WIDTHS[k]`` to its byte ``j``."""

    languages: list[str]
    tables: list[list[np.ndarray]]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], filters: int, seed: int) -> ByteNetwork:
        random = np.random.default_rng(seed)
        tables = [[random.normal(0, 0.3, (256, filters)).astype(np.float32) for _ in range(width)] for width in WIDTHS]
        size = filters * len(WIDTHS)
        return cls(languages, tables, np.zeros(size, np.float32),
                   random.normal(0, 0.1, (size, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter in each window, and where it stands."""
        values, places = [], []
        for tables in self.tables:
            span = windows.shape[1] - len(tables) + 1
            response = tables[0][windows[:, :span]]
            for shift, table in enumerate(tables[1:], 1):
                response += table[windows[:, shift:shift + span]]
            place = response.argmax(axis=1)
            places.append(place)
            values.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
        return np.concatenate(values, axis=1) + self.bias, np.concatenate(places, axis=1)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """The pooled responses alone, without the places that only training needs."""
        values = []
        for tables in self.tables:
            span = windows.shape[1] - len(tables) + 1
            response = tables[0][windows[:, :span]]
            for shift, table in enumerate(tables[1:], 1):
                response += table[windows[:, shift:shift + span]]
            values.append(response.max(axis=1))
        return np.concatenate(values, axis=1) + self.bias

    def probabilities(self, responses: np.ndarray) -> np.ndarray:
        logits = np.maximum(responses, 0) @ self.dense + self.dense_bias
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.1,
              seed: int = 5) -> None:
        """Plain gradient steps on the cross entropy; only pooled positions receive a gradient."""
        random = np.random.default_rng(seed)
        filters = self.tables[0][0].shape[1]
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            for rows in np.array_split(random.permutation(len(windows)), max(1, len(windows) // batch)):
                part = windows[rows]
                responses, places = self.pooled(part)
                error = self.probabilities(responses)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.dense.T) * (responses > 0)
                self.dense -= step * np.maximum(responses, 0).T @ error
                self.dense_bias -= step * error.sum(axis=0)
                self.bias -= step * back.sum(axis=0)
                for k, tables in enumerate(self.tables):
                    own = slice(k * filters, (k + 1) * filters)
                    for shift, table in enumerate(tables):
                        seen = part[np.arange(len(rows))[:, None], places[:, own] + shift]
                        np.subtract.at(table, (seen, np.arange(filters)), step * 8 * back[:, own])


def windows_at(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Windows of bytes from each ``start``, padded with zero bytes from ``end`` on."""
    at = start[:, None] + np.arange(WINDOW)
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    return padded[np.where(at < end[:, None], at, len(data))]


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, and each window's row."""
    per_row = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(per_row)), per_row)
    first = np.concatenate([[0], np.cumsum(per_row)])[:-1]
    return windows_at(data, offsets[row] + (np.arange(len(row)) - first[row]) * WINDOW, offsets[row + 1]), row


def training_windows(labelled: DataFrame, shares: dict[str, float], each: int, seed: int) -> pa.Table:
    """``lang`` and ``window`` of up to ``each`` windows from every sampled text, in an order that is always the same.

    Texts are sampled by a hash of their content, a share of each language, and their
    windows are drawn from the whole text.
    """
    place = F.xxhash64("text", F.lit(seed))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    sampled = labelled.select("lang", "text", place.alias("place")).where(
        F.pmod("place", F.lit(1 << 30)) < share * (1 << 30))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                chosen = [np.random.default_rng([seed, place % (1 << 63)]).permutation(-(-size // WINDOW))[:each]
                          for place, size in zip(part["place"].to_pylist(), np.diff(offsets))]
                row = np.repeat(np.arange(len(part)), [len(own) for own in chosen])
                number = np.concatenate([*chosen, np.zeros(0, np.int64)]).astype(np.int64)
                windows = windows_at(data, offsets[row] + number * WINDOW, offsets[row + 1])
                yield pa.RecordBatch.from_arrays(
                    [part["lang"].take(pa.array(row)), part["place"].take(pa.array(row)), pa.array(number),
                     pa.array([window.tobytes() for window in windows], pa.binary())], names=["lang", "place", "number", "window"])

    found = sampled.mapInArrow(work, "lang string, place long, number long, window binary").toArrow()
    return found.sort_by([(name, "ascending") for name in ("place", "number", "lang")])


def fit_language_network(labelled: DataFrame, sample_rows: int = 4_000, filters: int = 16, epochs: int = 6,
                         seed: int = 3) -> ByteNetwork | None:
    """Train on (text, lang) from at most about ``sample_rows`` rows, as many of each language.

    Up to 8 windows of each sampled text are used, half of them cut short so
    that the network also learns from a few words.  None without labelled text.
    """
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    if not counts:
        return None
    languages = sorted(counts)
    each = sample_rows / len(languages)
    sample = training_windows(labelled, {name: min(1.0, each / n) for name, n in counts.items()}, 8, seed)
    windows = np.frombuffer(b"".join(sample["window"].to_pylist()), np.uint8).reshape(-1, WINDOW).copy()
    labels = np.searchsorted(languages, np.array(sample["lang"].to_pylist(), str))
    random = np.random.default_rng(seed)
    length = np.where(random.random(len(windows)) < 0.5, WINDOW, random.integers(12, WINDOW, len(windows)))
    windows[np.arange(WINDOW) >= length[:, None]] = 0
    network = ByteNetwork.fresh(languages, filters, seed)
    network.train(windows, labels, epochs)
    return network


def _average(network: ByteNetwork, text: pa.Array, block: int = 2048) -> np.ndarray:
    windows, row = cut_windows(*text_bytes(text))
    found = np.concatenate([network.probabilities(network.strongest(windows[i:i + block]))
                            for i in range(0, len(windows), block)] or [np.zeros((0, len(network.languages)))])
    total = np.zeros((len(text), len(network.languages)))
    for language in range(total.shape[1]):
        total[:, language] = np.bincount(row, found[:, language], len(text))
    return total / np.maximum(np.bincount(row, minlength=len(text)), 1)[:, None]


def predict_language(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents``: the average over all windows of the whole text.

    Null texts and texts without a letter are undetermined (``und``, score 0),
    and so is every text without a network.  Columns of the same names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "has_letter")]
    source = documents.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                known = np.asarray(part["has_letter"])
                names, score = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
                if network:
                    average = _average(network, part["text"])
                    names = np.where(known, np.array(network.languages, object)[average.argmax(axis=1)], UNDETERMINED)
                    score = np.where(known, average.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in kept), pa.array(names, pa.string()), pa.array(score)],
                    names=[*kept, "lang_pred", "score"])

    fields = [f for f in source.schema if f.name != "has_letter"]
    return source.mapInArrow(work, T.StructType([*fields, T.StructField("lang_pred", T.StringType()),
                                                 T.StructField("score", T.DoubleType())]))


def learned_languages(documents: DataFrame) -> ByteNetwork | None:
    """A network learned from the ``lang`` column.

    Documents whose key's crc32 leaves 1 modulo 3 are held out of training.
    """
    taught = documents.where("lang is not null and text is not null").where(
        (key_remainder(F.col("doc_id"), 3) != 1) & F.col("text").rlike(r"\p{L}"))
    return fit_language_network(taught.select("lang", "text"))


def identify_languages(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Predict every document's language by a network learned from the ``lang`` column (see ``learned_languages``)."""
    return predict_language(documents.select(*keep), learned_languages(documents))
