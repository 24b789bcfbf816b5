"""Words of many texts as 64-bit hashes, straight from Arrow's text buffers.

A batch is cut into groups of about a megabyte, and each group is hashed with
a few NumPy passes over its bytes; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are worked on at once.
GROUP_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(_ODD)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_ODD, GROUP_BYTES + 1)
_DOWN = _powers(pow(_ODD, -1, 1 << 64), GROUP_BYTES + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a text column in groups: (first row, bytes, row offsets).

    Null texts are empty.  A text longer than a group is a group of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are spaces or controls from tab to carriage return."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased, other bytes unchanged."""
    return data + ((data - np.uint8(65)) < 26) * np.uint8(32)


def _hash_piece(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _UP, _DOWN
    if len(data) >= len(up):  # one word longer than a group
        up, down = _powers(_ODD, len(data) + 1), _powers(pow(_ODD, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the number of words before it (one more at the end)."""
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(is_space(data), out=word[1:-1])
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here = word[1:] & ~word[:-1]
    ends_here = word[:-1] & ~word[1:]
    # a word that runs up to the next text ends there
    touching = inner[word[inner] & word[inner + 1]]
    starts_here[touching] = True
    ends_here[touching] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    hashes, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + GROUP_BYTES, "right")))
        hashes[done:upto] = _hash_piece(data[base:ends[upto - 1]], starts[done:upto] - base, ends[done:upto] - base)
        done = upto
    return hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words of one text."""
    out = np.full(max(len(hashes) - size + 1, 0), np.uint64(size))
    for k in range(size):
        out = mixed(out * _MULTIPLIER + hashes[k:k + len(out)])
    return out
