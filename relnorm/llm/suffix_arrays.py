"""Suffix arrays by induced sorting, and permuted common prefixes, on whole blocks of bytes at a time.

Suffixes are either smaller (S) or larger (L) than the next one. Those that are
smaller and follow a larger one are leftmost smaller; the text from one to the
next is a leftmost-smaller substring. Once these are in order, one pass over
the buckets of first bytes places all L suffixes and another all S suffixes.
"""

from __future__ import annotations

import numpy as np


def smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is larger than the empty one."""
    step = np.flatnonzero(text[1:] != text[:-1])
    out = np.zeros(len(text), bool)
    following = np.searchsorted(step, np.arange(len(text) - 1))
    real = following < len(step)
    out[:-1][real] = (text[1:] > text[:-1])[step[following[real]]]
    return out


def induce(text: np.ndarray, is_smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    order = np.full(len(text), -1, np.int64)
    heads, tails = ends - sizes, ends.copy()

    def place(found: np.ndarray, forward: bool) -> None:
        codes = text[found]
        by = np.argsort(codes, kind="stable")
        counts = np.bincount(codes, minlength=256)
        codes = codes[by]
        rank = np.arange(len(codes)) - (np.cumsum(counts) - counts)[codes]
        if forward:
            order[heads[codes] + rank] = found[by]
            heads[:] += counts
        else:
            order[tails[codes] - 1 - rank] = found[by]
            tails[:] -= counts

    place(np.array([len(text) - 1]), True)
    seeded = np.split(seeds, np.cumsum(np.bincount(text[seeds], minlength=256))[:-1])
    for code in np.flatnonzero(sizes):
        done = ends[code] - sizes[code]
        while done < heads[code]:
            before = order[done:heads[code]] - 1
            done = heads[code]
            before = before[before >= 0]
            place(before[~is_smaller[before]], True)
        place(seeded[code][seeded[code] > 0] - 1, True)
    for code in np.flatnonzero(sizes)[::-1]:
        done = ends[code]
        while done > tails[code]:
            before = order[tails[code]:done][::-1] - 1
            done = tails[code]
            before = before[before >= 0]
            place(before[is_smaller[before]], False)
        before = order[ends[code] - sizes[code]:heads[code]][::-1] - 1
        before = before[before >= 0]
        place(before[is_smaller[before]], False)
    return order


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes agree from each place in ``a`` and its partner in ``b``."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        x, y = a[open_] + length[open_], b[open_] + length[open_]
        room = np.minimum(8, len(text) - np.maximum(x, y))
        differ = words[np.minimum(x, len(text))] ^ words[np.minimum(y, len(text))]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, (np.frexp(low.astype(np.float64))[1] - 1) // 8)
        length[open_] += np.minimum(same, room)
        open_ = open_[(same == 8) & (room == 8)]
    return length


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of all suffixes of the bytes, in order of their first ``depth`` bytes at least."""
    is_smaller = smaller(text)
    leftmost = np.flatnonzero(is_smaller[1:] & ~is_smaller[:-1]) + 1
    if len(leftmost) < 2:
        return induce(text, is_smaller, leftmost)
    by_byte = leftmost[np.argsort(text[leftmost], kind="stable")]
    first = induce(text, is_smaller, by_byte)
    number = np.full(len(text), -1, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    ranked = number[first]
    ranked = ranked[ranked >= 0]
    # Equal substrings get equal names, in order.
    sizes = np.diff(leftmost, append=len(text)) + 1
    a, b = ranked[:-1], ranked[1:]
    same = sizes[a] == sizes[b]
    same[same] = common_prefix(text, leftmost[a[same]], leftmost[b[same]]) >= sizes[a[same]]
    names = np.zeros(len(leftmost) + 1, np.int64)
    names[ranked] = 1 + np.concatenate([[0], np.cumsum(~same)])
    # Ties are settled by the names that follow, twice as many each time; a substring advances two bytes at least.
    ahead = 1
    while names.max() < len(leftmost) and 2 * ahead <= depth + 2:
        pair = names[:-1] * (len(names) + 1)
        pair[:max(0, len(pair) - ahead)] += names[ahead:-1]
        names[:-1] = np.unique(pair, return_inverse=True)[1] + 1
        ahead *= 2
    ordered = leftmost[np.argsort(names[:-1], kind="stable")]
    return induce(text, is_smaller, ordered[np.argsort(text[ordered], kind="stable")])


def repeated_starts(text: np.ndarray, allowed: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each allowed place also start at another allowed place.

    Common prefixes with the neighbour in suffix order are worked out in text
    order: where both move on together, the prefix shrinks by one.
    """
    order = suffix_array(text, length)
    order = order[allowed[order]]
    out = np.zeros(len(text), bool)
    if len(order) < 2:
        return out
    partner = np.full(len(text), -1, np.int64)
    partner[order[1:]] = order[:-1]
    places = np.flatnonzero(partner >= 0)
    other = partner[places]
    moves = np.zeros(len(places), bool)
    moves[1:] = (places[1:] == places[:-1] + 1) & (other[1:] == other[:-1] + 1) & (text[places[1:] - 1] == text[other[1:] - 1])
    heads = np.flatnonzero(~moves)
    prefix = common_prefix(text, places[heads], other[heads])
    head = np.cumsum(~moves) - 1
    long_enough = prefix[head] - (places - places[heads[head]]) >= length
    out[places[long_enough]] = out[other[long_enough]] = True
    return out
