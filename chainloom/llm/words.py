"""Words and word shingles of many texts as 64-bit hashes, on flat byte buffers.

A word is a run of bytes other than space, tab, LF, VT, FF and CR. Those six
never occur inside a UTF-8 character, so words are found on bytes. A word's
hash is a polynomial over random values of its bytes, taken from one running
sum over the buffer; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
    return _powers[0][:n], _powers[1][:n]


def flat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and their ``n + 1`` offsets; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the ``n + 1`` bounds of each text's words."""
    inside = ~_SPACE[data]
    full = offsets[:-1] < offsets[1:]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets[:-1][full]] = True
    edge[-1] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside
    closes[:-1] &= opens[1:] | _SPACE[data[1:]]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; ``lower`` reads A-Z as a-z."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the bounds of each text's words."""
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends, lower), bounds


def line_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets of all lines, line feeds included, and the ``n + 1`` bounds of each text's lines."""
    starts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    return starts, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words, and the bounds of each text's runs.

    A text with fewer words gives one run of all its words; without words, none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    out = np.concatenate([[0], np.cumsum(runs)])
    of = np.repeat(np.arange(len(counts)), runs)
    first = bounds[:-1][of] + np.arange(out[-1]) - out[:-1][of]
    size = np.minimum(counts[of], width)
    value = size.astype(np.uint64)
    for k in range(width):
        held = size > k
        if held.all():
            value = mix(value * np.uint64(_BASE) + hashes[first + k])
        else:
            value[held] = mix(value[held] * np.uint64(_BASE) + hashes[first[held] + k])
    return value, out
