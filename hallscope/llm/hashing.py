"""Hashes of words and word shingles, computed with numpy over whole Arrow string buffers.

A word is a maximal run of bytes other than space and the control bytes 0x09-0x0D;
A-Z count as a-z.  Every word gets a 64-bit hash; a shingle's hash combines those of
its words in order.  Equal hashes are taken as equal words (a chance collision has a
probability near 2^-60 a pair).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STEP_BYTES = 4 << 20      # texts are hashed in steps of about this many bytes
_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20240901).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_SALTS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_BASE_INVERSE, _BLOCK)


def text_steps(texts: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into steps: (first row, bytes, offsets of its rows and the end).

    A null text has no bytes.  A text longer than a step makes a step of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()) if len(texts) else pa.array([], pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + step_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def words(data: np.ndarray, offsets: np.ndarray,
          separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a step: (starts, ends, hashes, first word of each row and the end).

    ``separator`` tells for each byte value whether it separates words.
    """
    solid = ~separator[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    begins[edge] = solid[edge]
    starts = np.flatnonzero(begins)
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = solid
    stops[1:-1] &= ~solid[1:]
    inner = offsets[1:]
    inner = inner[inner > 0]
    stops[inner] = solid[inner - 1]
    ends = np.flatnonzero(stops)
    return starts, ends, slice_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """The hash of every slice; slices are in order and do not overlap.  ``codes`` gives each byte value's number."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        up, down = (_UP, _DOWN) if hi - lo <= _BLOCK else (_powers(_BASE, hi - lo), _powers(_BASE_INVERSE, 1))
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(codes[data[lo:hi]] * up[:hi - lo], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        hashes[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(hashes)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, one array per row.

    A text with fewer than ``size`` words has one shingle, all its words; a text
    without words, or null, has none.
    """
    for _, data, offsets in text_steps(texts):
        _, _, hashes, first = words(data, offsets)
        n = max(0, len(hashes) - size + 1)
        combined = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            combined += hashes[k:k + n] * _SALTS[k]
        combined = mix(combined)
        for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
            if hi - lo >= size:
                yield np.unique(combined[lo:hi - size + 1])
            elif hi > lo:
                parts = np.append(hashes[lo:hi] * _SALTS[:hi - lo], _SALTS[63 - (hi - lo)])
                yield mix(parts.sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.zeros(0, dtype=np.uint64)
