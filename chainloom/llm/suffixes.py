"""Equal strings of a text found by sorting its suffixes, one bucket at a time.

Suffixes are sorted by their first ``PERIOD`` bytes. Longer ties are resolved
by ranks that are worked out beforehand for a difference cover: the positions
whose remainder by ``PERIOD`` is in ``COVER``. For any two positions there is a
step of less than ``PERIOD`` that takes both to covered ones, and the ranks of
those decide. Memory is bounded by the ranks, a fifth of the positions, and by
the bucket of suffixes being sorted.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
#: Every remainder by 31 but 0 is the difference of exactly one pair of these.
COVER = np.array([1, 5, 11, 24, 25, 27])
BUCKET = 1 << 18


def _steps() -> np.ndarray:
    covered = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    both = [[covered[a : a + PERIOD] & covered[b : b + PERIOD] for b in range(PERIOD)] for a in range(PERIOD)]
    return np.argmax(np.array(both), axis=2)


#: The least step from two remainders to covered ones.
STEP = _steps()


def _cover_ranks(words: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Ranks of the covered positions by at least their first ``depth`` bytes; 0 elsewhere and past the end."""
    at = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    ranks = np.zeros(size + 2 * (depth + PERIOD), np.int64)
    order = np.lexsort((words[at + 24] >> np.uint64(8), words[at + 16], words[at + 8], words[at]))
    own = at[order]
    new = np.zeros(len(own), bool)
    for skip in (0, 8, 16):
        new[1:] |= words[own[1:] + skip] != words[own[:-1] + skip]
    new[1:] |= words[own[1:] + 24] >> np.uint64(8) != words[own[:-1] + 24] >> np.uint64(8)
    ranks[own] = np.cumsum(new) + 1
    known = PERIOD
    while known < depth:
        # The position one known stretch further is covered too.
        pairs = ranks[at] * (len(at) + 2) + ranks[at + known]
        ranks[at] = np.unique(pairs, return_inverse=True)[1] + 1
        known *= 2
    return ranks


def _resolve(own: np.ndarray, tied: np.ndarray, ranks: np.ndarray) -> None:
    """Sort the positions ``own`` within each run that ``tied`` (to the one before) marks, in place."""
    group = np.cumsum(~tied)
    slots = np.arange(len(own))
    while True:
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else group
        held = np.diff(np.append(first, len(group)))
        several = np.repeat(held > 1, held)
        if not several.any():
            return
        slots, group = slots[several], group[several]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        held = np.diff(np.append(first, len(group)))
        at = own[slots]
        pivot = np.repeat(at[first + held // 2], held)
        step = STEP[at % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[at + step] - ranks[pivot + step])
        part = np.repeat(np.arange(len(held)), held) * 3 + side + 1
        order = np.argsort(part, kind="stable")
        own[slots] = at[order]
        group = part[order]
        apart = group % 3 != 1
        slots, group = slots[apart], group[apart]


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether its ``length`` bytes of ``data`` are also those of another start.

    ``data`` holds bytes, ``length`` is at least 32, and all starts are distinct
    and have ``length`` bytes after them.
    """
    padded = np.concatenate([data, np.zeros(2 * PERIOD + 8, np.uint8)])
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8")[:, 0].astype(np.uint64)
    ranks = _cover_ranks(words, len(data), length)
    found = np.zeros(len(data), bool)
    leading = words[starts]
    buckets = len(starts) // BUCKET + 1
    cuts = np.unique(np.quantile(leading, np.arange(1, buckets) / buckets, method="nearest")) if buckets > 1 else leading[:0]
    of = np.searchsorted(cuts, leading, "right")
    for bucket in range(len(cuts) + 1):
        own = starts[of == bucket]
        keys = (words[own + 24] >> np.uint64(8), words[own + 16], words[own + 8], words[own])
        order = np.lexsort(keys)
        own = own[order]
        tied = np.zeros(len(own), bool)
        tied[1:] = np.logical_and.reduce([key[order][1:] == key[order][:-1] for key in keys])
        _resolve(own, tied, ranks)
        left, right = own[:-1][tied[1:]], own[1:][tied[1:]]
        for skip in [*range(24, length - 8, 8), length - 8]:
            same = words[left + skip] == words[right + skip]
            left, right = left[same], right[same]
        found[left] = found[right] = True
    return found[starts]
