"""Suffix arrays by induced sorting, one bucket at a time in NumPy.

A suffix is smaller (S) or larger (L) than the next one.  The leftmost S suffix of
each run (LMS) starts a substring that ends at the next of its kind.  Sorted LMS
suffixes place all others: a scan over the buckets from the left puts every L
suffix behind its successor's, a scan from the right the S suffixes.  The order of
the LMS suffixes itself comes from naming their substrings by rank and then, level
by level, naming pairs of names, until no two are equal.
"""

from __future__ import annotations

import numpy as np

from ledgerwatch.llm.arrow_text import hash_spans


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S; equal symbols take the type of the next suffix."""
    differs = np.flatnonzero(text[:-1] != text[1:])
    runs = np.diff(differs, prepend=-1, append=len(text) - 1)
    return np.repeat(np.append(text[differs] < text[differs + 1], True), runs)


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    out = np.full(len(text), -1, lms.dtype)
    head, tail = ends - sizes, ends.copy()
    by_symbol = lms[np.argsort(text[lms], kind="stable")]
    edges = np.searchsorted(text[by_symbol], np.arange(len(sizes) + 1))

    def put(found: np.ndarray, forward: bool) -> None:
        """Append suffixes, in the order given, to the front or back parts of their buckets."""
        symbols = text[found]
        order = np.argsort(symbols, kind="stable")
        found, symbols = found[order], symbols[order]
        starts = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        count = np.diff(np.append(starts, len(found)))
        rank = np.arange(len(found)) - np.repeat(starts, count)
        if forward:
            out[head[symbols] + rank] = found
            head[symbols[starts]] += count
        else:
            out[tail[symbols] - 1 - rank] = found
            tail[symbols[starts]] -= count

    for symbol in np.flatnonzero(sizes):
        done = ends[symbol] - sizes[symbol]
        while done < head[symbol]:  # the bucket may grow while it is read
            part = out[done:head[symbol]]
            done = head[symbol]
            before = part[part > 0] - 1
            before = before[~smaller[before]]
            if len(before):
                put(before, True)
        before = by_symbol[edges[symbol]:edges[symbol + 1]]
        before = before[before > 0] - 1
        if len(before):
            put(before, True)
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = ends[symbol]
        while done > tail[symbol]:
            part = out[tail[symbol]:done][::-1]
            done = tail[symbol]
            before = part[part > 0] - 1
            before = before[smaller[before]]
            if len(before):
                put(before, False)
        larger = out[ends[symbol] - sizes[symbol]:head[symbol]][::-1]
        before = larger[larger > 0] - 1
        before = before[smaller[before]]
        if len(before):
            put(before, False)
    return out


def _break_ties(rank: np.ndarray, tied: np.ndarray) -> None:
    """Order the suffixes of a text of ``tied`` names in place.

    A rank is the number of smaller names, so those of a group of equals leave room
    to tell them apart.  Each level compares names twice as far on, among the tied only.
    """
    reach = 1
    while len(tied):
        group = rank[tied]
        further = rank[tied + reach]  # the last name is the only one of its kind, so no tie reaches it
        order = np.argsort(group * len(rank) + further)
        tied, group, further = tied[order], group[order], further[order]
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new = new_group | np.concatenate([[True], further[1:] != further[:-1]])
        place = np.arange(len(tied))
        heads = np.maximum.accumulate(np.where(new, place, 0))
        rank[tied] = group + heads - np.maximum.accumulate(np.where(new_group, place, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order; the last symbol has to be the only smallest one."""
    highest = text.max(initial=0)
    if highest < 1 << 16:  # these are sorted by radix
        text = text.astype(np.uint8 if highest < 1 << 8 else np.uint16)
    if len(text) < 3:
        return np.argsort(text, kind="stable")
    smaller = _smaller_than_next(text)
    is_lms = np.concatenate([[False], smaller[1:] & ~smaller[:-1]])
    lms = np.flatnonzero(is_lms).astype(np.int32 if len(text) < 1 << 31 else np.int64)
    last = len(text) - 1
    # The final symbol is no one's predecessor, so the scan from the right cannot place it.
    def induced(order: np.ndarray) -> np.ndarray:
        found = _induce(text, smaller, order)
        found[0] = last
        return found

    rough = induced(lms)
    number = np.zeros(len(text), lms.dtype)
    number[lms] = np.arange(len(lms))
    ordered = number[rough[is_lms[rough]]]
    contents = hash_spans(text, lms, np.minimum(np.append(lms[1:], last) + 1, len(text)))[ordered]
    new = np.concatenate([[True], contents[1:] != contents[:-1]])
    rank = np.zeros(len(lms), np.int64)
    rank[ordered] = np.maximum.accumulate(np.where(new, np.arange(len(lms)), 0))
    _break_ties(rank, ordered[~(new & np.append(new[1:], True))])
    sorted_lms = np.empty_like(lms)
    sorted_lms[rank] = lms
    return induced(sorted_lms)


def common_with_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares its first ``length`` symbols (bytes) with the one before it.

    Read as eight-symbol blocks; only pairs equal so far are compared further.  The last
    block comes first, since neighbours mostly differ there if anywhere.
    """
    blocks = np.concatenate([text, np.zeros(7, text.dtype)]).astype(np.uint64)
    for width in (1, 2, 4):
        blocks = blocks[:-width] << np.uint64(8 * width) | blocks[width:]
    furthest = blocks[order + (length - 8)]
    equal = np.flatnonzero(furthest[1:] == furthest[:-1]) + 1
    for at in range(0, length - 8, 8):
        equal = equal[blocks[order[equal] + at] == blocks[order[equal - 1] + at]]
    shared = np.zeros(len(order), bool)
    shared[equal] = True
    return shared
