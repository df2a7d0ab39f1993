"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy inside tasks.

A word is a run of bytes that are neither a space nor one of the control characters 9 to 13. All
functions work on slices of bounded size, so that one very long text costs no more scratch memory
than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes outside words of letters, digits and non-ASCII characters.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_VALUES = _BYTE_VALUES.copy()
LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_UP = _powers(_BASE, SLICE_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)


class Words(NamedTuple):
    """Words of a batch of texts; those of text i are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray  # uint64, equal for equal words
    starts: np.ndarray  # byte offsets into ``data``
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray  # uint8, the texts one after another
    text_bounds: np.ndarray  # byte offsets of the texts in ``data``


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte spans that lie within one slice."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _UP[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _DOWN[starts]


def _hash_long_word(data: np.ndarray, values: np.ndarray) -> np.uint64:
    """Hash of one word longer than a slice."""
    total = np.uint64(len(data))
    for at in range(0, len(data), SLICE_BYTES):
        part = data[at : at + SLICE_BYTES]
        total = mix(np.array([total]))[0] + (values[part] * _UP[: len(part)]).sum(dtype=np.uint64)
    return total


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of byte spans given in ascending order, equal for equal bytes."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + SLICE_BYTES, side="right"))
        if to <= at:
            hashes[at] = _hash_long_word(data[base : ends[at]], values)
            at += 1
            continue
        hashes[at:to] = _hash_spans(data[base : ends[to - 1]], starts[at:to] - base, ends[at:to] - base, values)
        at = to
    return mix(hashes + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = _SPACE) -> Words:
    """Split and hash the words of every text; with ``lower``, letters A to Z count as a to z."""
    data, text_bounds = text_bytes(texts)
    values = LOWER_VALUES if lower else _BYTE_VALUES
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = text_bounds[(text_bounds > 0) & (text_bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hashes(data, starts, ends, values)
    bounds = np.searchsorted(starts, text_bounds)
    return Words(hashes, starts, ends, bounds, data, text_bounds)


def bounded_slices(batch: pa.RecordBatch, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of ``text`` each, or one longer text."""
    _, bounds = text_bytes(batch.column("text"))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values; entry i covers ``hashes[i:i + size]``.

    Runs are taken over the whole array; callers leave out those that cross two texts.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs ``hashes[start:end]`` of any length, equal for equal runs."""
    up, down = _powers(_BASE, len(hashes) + 1), _powers(pow(_BASE, -1, 1 << 64), len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
