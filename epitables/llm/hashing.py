"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of word bytes in the UTF-8 text.  Both word classes used
here treat every byte from 0x80 as part of a word, so a class of characters can be
tested byte by byte.  A-Z counts as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_CHUNK_BYTES = 1 << 20

_SPACE = {0x20, *range(0x09, 0x0E)}
# Everything but blanks; letters, digits and non-ASCII characters; and these without digits.
NON_BLANK = np.array([b not in _SPACE for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))[LOWER]


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. 2**bits of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.ones(1, dtype=U64)
        for k in range(bits):
            table = np.concatenate([table, table * U64(pow(base, 1 << k, 1 << 64))])
        out.append(np.append(table, U64(pow(base, 1 << bits, 1 << 64))))
    return out[0], out[1]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about one megabyte.

    Yields first row, row after the last, the UTF-8 bytes of the run and the byte
    offset of each of its rows (one more than rows).  NULL counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of the rows in `data`: byte positions `starts` and `ends`, and `bounds`,
    each row's first word (one more entry than rows).  Words never reach over a row's end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        inside = word_bytes[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
        self.ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        up, self._down = _powers(max(20, int(len(data)).bit_length()))
        self._total = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=self._total[1:])

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first `most_bytes` bytes."""
        ends = self.ends if most_bytes is None else np.minimum(self.ends, self.starts + most_bytes)
        return mix((self._total[ends] - self._total[self.starts]) * self._down[self.starts] + (ends - self.starts).astype(U64))


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `width` consecutive words of each row, with the rows'
    bounds.  A row with fewer words has its whole sequence as its one shingle; a row
    without words has none."""
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(out_bounds[-1]) - out_bounds[row] + bounds[row]
    length = np.minimum(counts, width)[row]
    out = length.astype(U64)
    padded = np.concatenate([hashes, np.zeros(width, dtype=U64)])
    for k in range(width):
        out = np.where(k < length, mix(out * U64(_BASE) + padded[at + k]), out)
    return out, out_bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values within each row, with the rows' new bounds."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[new], row[new]
    return values, np.searchsorted(row, np.arange(len(bounds)))
