"""Hashes of words and of word runs, computed over whole texts with numpy.

A run's hash depends only on its words in order, not on the white space
between them, and takes constant time from prefix sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0xD6E8FEB86659FD93  # odd, so that powers can be undone modulo 2**64
_BLOCK = 1 << 20  # bytes hashed at once; longer texts are cut between words
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in _LOWER.tolist()], np.uint8)
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers 0 to n of the base and of its inverse."""
    global _powers
    if _powers.shape[1] <= n:
        size = 1 << n.bit_length()
        steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        _powers = np.cumprod(np.hstack([np.ones((2, 1), np.uint64), np.repeat(steps, size, axis=1)]), axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums that let ``run_hashes`` hash any stretch of ``values`` at once."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(len(values))[0, : len(values)], out=out[1:])
    return out


def run_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``[start, end)`` of the values behind ``prefix``."""
    return mix((prefix[end] - prefix[start]) * _power_table(len(prefix))[1, start])


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end; words are split at ASCII white space only."""
    edge = np.ones(len(text) + 2, bool)
    edge[1:-1] = _SPACE[text]
    at = np.flatnonzero(edge[1:] != edge[:-1])
    return at[::2], at[1::2]


def _blocks(text: np.ndarray) -> Iterator[np.ndarray]:
    while len(text) > _BLOCK:
        inside = np.flatnonzero(_SPACE[text[:_BLOCK]])
        if len(inside):
            cut = int(inside[-1]) + 1
        else:
            later = np.flatnonzero(_SPACE[text[_BLOCK:]])
            cut = _BLOCK + int(later[0]) + 1 if len(later) else len(text)
        yield text[:cut]
        text = text[cut:]
    yield text


def word_hashes(text: np.ndarray, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word; ``lower`` folds A to Z first."""
    out = []
    for part in _blocks(text):
        start, end = word_bounds(part)
        part = _LOWER[part] if lower else part
        out.append(run_hashes(prefix_sums(part.astype(np.uint64) + np.uint64(1)), start, end))
    return np.concatenate(out)


def plain(text: np.ndarray) -> np.ndarray:
    """A to Z folded, and ASCII marks replaced by spaces, so that they part words."""
    return _PLAIN[text]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is built from a batch stays small."""
    for batch in batches:
        for i in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(i, rows)


def texts(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of a string column, without copying them; null gives none."""
    values = batch.column(column).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else []
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    for i in range(len(values)):
        yield data[at[i] : at[i + 1]] if values[i].is_valid else data[:0]


def longs(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's signed long."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
