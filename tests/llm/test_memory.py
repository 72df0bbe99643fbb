"""Memory that a task needs for a large batch of texts."""

import random
import tracemalloc

import pyarrow as pa

from ledgerwatch.llm import byte_repeats
from ledgerwatch.llm.arrow_text import slices, text_bytes


def test_shared_strings_are_searched_in_small_slices():
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefgh ", k=20_000)) for _ in range(200)]  # made up for the test
    batch = pa.record_batch({"text": texts})
    tracemalloc.start()
    for part in slices(batch, max_bytes=byte_repeats.SLICE_BYTES):
        byte_repeats._representatives(*text_bytes(part["text"]), 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20, peak >> 20
