"""Words of whole Arrow text columns as 64-bit hashes, computed without a
Python loop over words.

A word is a run of bytes other than space and the controls 9 to 13; A to Z
count as a to z. Equal words always hash alike; two given different words do
so with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; keeps the 8-byte intermediates of a block small.
BLOCK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_values = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, np.uint64)
_BYTE = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.roll(_values, -32), _values)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; no word runs on from one text into the next."""
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the n + 1 bounds of each text's words."""
    data, offsets = text_bytes(texts)
    begin, end = word_spans(data, offsets)
    bounds = np.searchsorted(begin, offsets)
    out = np.empty(len(begin), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(begin, np.arange(0, len(data), BLOCK)), len(begin)))
    longest = max((end[j - 1] - begin[i] for i, j in zip(cuts[:-1], cuts[1:])), default=0) + 1
    up, down = _powers(_BASE, longest), _powers(_INVERSE, longest)
    for i, j in zip(cuts[:-1], cuts[1:]):
        a, b = begin[i], end[j - 1]
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE[data[a:b]] * up[: b - a], out=total[1:])
        out[i:j] = (total[end[i:j] - a] - total[begin[i:j] - a]) * down[begin[i:j] - a]
    return mix(out), bounds


def prefix_hashes(texts: pa.Array, n: int) -> np.ndarray:
    """Hash of the first n bytes of each word, in the order of `word_hashes`."""
    data, offsets = text_bytes(texts)
    begin, end = word_spans(data, offsets)
    up, out = _powers(_BASE, n), np.zeros(len(begin), np.uint64)
    for k in range(n):
        out += np.where(begin + k < end, _BYTE[data[np.minimum(begin + k, end - 1)]] * up[k], np.uint64(0))
    return mix(out + np.uint64(n))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions have none."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = mix(out) + words[k : len(words) - n + 1 + k]
    return mix(out)


def slices(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows whose lengths add up to less than `most` besides the first one."""
    groups = np.cumsum(lengths) // most
    cuts = np.append(0, np.flatnonzero(np.diff(groups)) + 1).tolist() if len(lengths) else []
    yield from map(slice, cuts, [*cuts[1:], len(lengths)])
