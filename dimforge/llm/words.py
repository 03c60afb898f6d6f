"""Words and word shingles of text columns as 64-bit fingerprints.

All texts of an Arrow batch are hashed together with numpy, so a task spends
a few nanoseconds per byte. A word is a run of bytes other than ASCII white
space (space, tab, line feed, vertical tab, form feed, carriage return);
letters A-Z count as a-z. Texts are taken whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about so many bytes, which bounds memory.
GROUP_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables = (_powers(_BASE, GROUP_BYTES + 1), _powers(_BASE_INVERSE, GROUP_BYTES + 1))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n < len(_tables[0]):
        return _tables
    return _powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1)


def text_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups of neighbouring texts.

    Yields the row number of the group's first text, its bytes, and the
    offsets of its texts in them (one more than texts). NULL texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + GROUP_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_bounds(data: np.ndarray, ends: np.ndarray, between: np.ndarray = _SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after it. `between` says for each
    of the 256 bytes whether it parts words."""
    n = len(data)
    inside = ~between[data]
    cut = np.zeros(n + 1, bool)
    cut[ends] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | cut[1:n]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def word_hashes(data: np.ndarray, ends: np.ndarray, between: np.ndarray = _SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word, and the offsets of each text's words."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    begin, stop = word_bounds(data, ends, between)
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=total[1:])
    return mix((total[stop] - total[begin]) * inverse[begin]), np.searchsorted(begin, ends)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct fingerprints (63 bits) of its runs
    of `size` words. A text with fewer words has one run, all of it; a text
    without words, or NULL, has none."""
    factors = mix(np.arange(1001, 1001 + size, dtype=np.uint64)) | np.uint64(1)
    for _, data, ends in text_groups(column):
        words, at = word_hashes(data, ends)
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * factors[k]
        runs = mix(runs) >> np.uint64(1)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= size:
                own = np.sort(runs[a:b - size + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64, keepdims=True)
                yield mix(short + np.uint64(b - a)) >> np.uint64(1)
            else:
                yield np.zeros(0, np.uint64)
