"""SentencePiece encoding and decoding by a streaming Viterbi search.

The best segmentation of a text into pieces is found from left to right.  Only
positions within one maximum piece length can still matter, so the search keeps
no more than that; as soon as the paths to all of them run through one boundary,
everything before it is final and its ids leave the window.  Memory therefore
doesn't grow with the text, however long it is.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # how pieces write a space
CACHED_WORDS = 1_000_000
# If no piece holds a space after another character, a text can be cut before each run of spaces.
_UNIT = re.compile(r" *[^ ]+| +")
_seen: dict[int, dict[str, tuple[int, ...]]] = {}  # ids of words by model, kept from task to task


class PieceModel:
    """Pieces with log probabilities, and byte pieces for whatever no piece covers.

    Models trained by merging store the rank of each merge instead of a
    probability; as frequencies fall about as one over the rank, the logarithm of
    the rank serves as the cost.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], byte_cost: float = 25.0):
        self.byte_ids, self.byte_cost = byte_ids, byte_cost
        self.text = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for value, number in enumerate(byte_ids):
            self.text[number] = bytes([value])
        special = {*byte_ids}
        self.costs = {piece.replace(SPACE, " "): (number, -score) for number, (piece, score)
                      in enumerate(zip(pieces, scores)) if number not in special and score < 0}
        self.longest = max(map(len, self.costs), default=1)
        self.one_word = not any(" " in piece.lstrip(" ") for piece in self.costs)
        # Pieces by character: a node holds the nodes after it and its piece's id (-1: none) and cost.
        self.root: dict = {}
        for piece in sorted(self.costs, key=len):
            nodes = self.root
            for n, character in enumerate(piece, 1):
                nodes = nodes.setdefault(character, ({}, *self.costs.get(piece[:n], (-1, 0.0))))[0]
        self.key = zlib.crc32("\n".join(pieces).encode())

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces, scores = [model.id_to_piece(i) for i in range(size)], [model.get_score(i) for i in range(size)]
        if min(scores) < -1000:  # ranks, not log probabilities
            first = min(i for i, score in enumerate(scores) if score < 0)
            scores = [-log(i - first + 2) - 1 if score < 0 else 0.0 for i, score in enumerate(scores)]
        return cls(pieces, scores, [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])

    def stream(self, chunks: Iterator[str]) -> Iterator[int]:
        """Ids of the cheapest segmentation of a text that comes in chunks, each as soon as it is certain."""
        root, longest, byte_cost = self.root, self.longest, self.byte_cost
        window = ""  # characters from the last committed boundary on
        best: list[float] = [0.0]  # cost up to each boundary in the window
        start: list[int] = [0]  # boundary before it on the cheapest path
        piece: list[int] = [-1]  # id of the piece between them; -1: the bytes of a character
        done = 0  # boundaries whose outgoing pieces are all known
        source, ended = iter(chunks), False
        while not ended or done < len(window):
            while not ended and len(window) - done < longest:
                more = next(source, None)
                if more is None:
                    ended = True
                else:
                    window += more
                    best += [float("inf")] * len(more)
                    start += [0] * len(more)
                    piece += [-1] * len(more)
            # Pieces that begin near the end of the window may go on in the next chunk.
            for done in range(done, len(window) if ended else len(window) - longest + 1):
                here, end, nodes = best[done], done, root
                if here + byte_cost < best[done + 1]:
                    best[done + 1], start[done + 1], piece[done + 1] = here + byte_cost, done, -1
                for character in window[done:done + longest]:
                    node = nodes.get(character)
                    if node is None:  # no piece begins like this
                        break
                    nodes, number, cost = node
                    end += 1
                    if number >= 0 and here + cost < best[end]:
                        best[end], start[end], piece[end] = here + cost, done, number
            done = len(window) if ended else len(window) - longest + 1
            if not ended and done >= 4 * longest:  # look for a boundary that all surviving paths share
                alive = {i for i in range(done, len(best)) if best[i] < float("inf")}
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(start[last])
                shared = alive.pop()
                if shared:
                    yield from self._path(window, start, piece, shared)
                    window, done = window[shared:], done - shared
                    base = best[shared]
                    best = [cost - base for cost in best[shared:]]
                    start = [max(0, boundary - shared) for boundary in start[shared:]]
                    piece = piece[shared:]
        yield from self._path(window, start, piece, len(window))

    def _path(self, window: str, start: list[int], piece: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end:
            if piece[end] >= 0:
                ids.append(piece[end])
            else:
                ids += [self.byte_ids[b] for b in reversed(window[start[end]:end].encode())]
            end = start[end]
        return ids[::-1]

    def encode(self, text: str, known: dict[str, tuple[int, ...]] | None = None) -> list[int]:
        """Ids of a text; ``known`` keeps those of words seen before."""
        known = {} if known is None else known
        ids: list[int] = []
        text = f" {text}" if text else ""
        for unit in _UNIT.findall(text) if self.one_word else [text]:
            found = known.get(unit)
            if found is None:
                found = tuple(self.stream(unit[i:i + 64] for i in range(0, len(unit), 64)))
                if len(unit) <= 32:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[unit] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids)).decode(errors="replace")[1:]


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and whether decoding gives back the whole text.

    Null texts have null ids; empty texts have none.  Repeated rows are encoded one by one.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _seen.setdefault(model.key, {})
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids, restored = [], []
                for text in part["text"].to_pylist():
                    found = None if text is None else model.encode(text, known)
                    restored.append(None if text is None else model.decode(found) == text)
                    ids.append(None if text is None else np.array(found, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.list_(pa.int32())),
                     pa.array([None if x is None else len(x) for x in ids], pa.int64()), pa.array(restored, pa.bool_())],
                    names=["doc_id", "piece_ids", "n_pieces", "restored"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, piece_ids array<int>, n_pieces long, restored boolean")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``piece_ids``; null ids give a null text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch["piece_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(work, "doc_id long, text string")
