"""Seeded, order-independent hold-out split by a hash of the row key."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def _hex_digits(key: Column, seed: int) -> Column:
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8)


def split_hash(key: Column, seed: int = 42) -> Column:
    """First eight hex digits of md5('<seed>:' || key) as an unsigned integer."""
    return F.conv(_hex_digits(key, seed), 16, 10).cast("bigint")


def is_held_out(key: Column, fraction: float = 0.2, seed: int = 42) -> Column:
    """True for the rows that go to validation: hash below ``fraction * 2^32``.

    The same key always lands on the same side, whatever the row order or
    partitioning, so copies of a row stay together.  Hex digits of equal length
    sort like their numbers, which spares a conversion for each row.
    """
    limit = max(0, math.ceil(fraction * _TWO_32))
    digits = _hex_digits(key, seed)
    return digits < F.lit(f"{limit:08x}") if limit < _TWO_32 else digits.isNotNull()
