"""Hash the words of many texts at once, on the UTF-8 bytes of an Arrow column.

Words are runs of bytes other than white space (0x20, 0x09-0x0D), with A-Z taken as
a-z. A word's hash is a polynomial over its bytes, read off running sums of the whole
block, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64; the last size asked for is kept."""
    if n in _known_powers:
        return _known_powers[n]
    _known_powers.clear()
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    _known_powers[n] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _known_powers[n]


def byte_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into blocks of whole rows of about ``block_bytes``; a longer text is a
    block of its own. Yields (first row, bytes, row bounds within them). Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a block, in order, and each row's bounds in that list."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~IS_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (cut[:n] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | np.concatenate((~inside[1:], [True])))) + 1
    size = 1 << max(20, (n - 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and each row's bounds in that
    list. A row of fewer words, but not none, has one shingle of all of them."""
    counts = np.diff(bounds)
    full = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        full = full * np.uint64(_BASE) + words[i:i + len(full)]
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(lengths)))
    shingles = np.empty(out[-1], np.uint64)
    long = np.flatnonzero(counts >= size)
    where = np.repeat(bounds[long] - out[long], lengths[long])
    into = np.repeat(counts >= size, lengths)
    at = np.flatnonzero(into)
    shingles[at] = full[at + where]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = int(counts[row])
        for word in words[bounds[row]:bounds[row + 1]].tolist():
            value = (value * _BASE + word) & _MASK
        shingles[out[row]] = value
    return mixed(shingles), out
