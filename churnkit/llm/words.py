"""Words of whole Arrow columns of text as 64-bit hashes, computed byte by byte with NumPy.

Used inside Arrow-batched Spark tasks, where splitting texts into Python
strings would cost most of the time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


class Texts(NamedTuple):
    """Consecutive rows of a column: their bytes, and where each row's text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One hash per word; ``bounds[i]`` to ``bounds[i + 1]`` are the words of row i."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_pieces(column: pa.Array | pa.ChunkedArray, max_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """The column in runs of rows of about ``max_bytes``; a longer text makes a run of its own.  Nulls become empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
    if len(data) > PIECE_BYTES:
        release_memory()


def byte_table(separators: bytes) -> np.ndarray:
    """A value per byte for :func:`hash_words`: 0 for separators, the same for a letter in either case."""
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


#: Words between white space, and words of letters and digits only.
BY_SPACE = byte_table(b" \t\n\x0b\x0c\r")
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole of each 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the factor and of its inverse, kept for the next pieces."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_FACTOR, np.uint64(pow(int(_FACTOR), -1, 1 << 64)))):
            _POWERS[i] = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base)]))
    return _POWERS[0], _POWERS[1]


def hash_words(texts: Texts, table: np.ndarray) -> Words:
    """Hash every maximal run of non-separator bytes, as a polynomial in the bytes' table values.

    Running sums over the whole piece give each word's polynomial times a power
    of the factor, which its inverse takes off again.
    """
    size = len(texts.data)
    powers, inverse = _powers(size + 1)
    values = table[texts.data]
    inside = np.zeros(size + 1, bool)
    np.not_equal(values, 0, out=inside[:-1])
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1][(texts.offsets[1:-1] > 0) & (texts.offsets[1:-1] < size)]
    starts[edges], stops[edges - 1] = inside[edges], inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(stops)
    np.multiply(values, powers[:size], out=values)
    before = values[first]
    np.cumsum(values, out=values)
    hashes = mix((values[last] - values[first] + before) * inverse[first])
    return Words(hashes, np.searchsorted(first, texts.offsets))


def release_memory() -> None:
    """Give freed memory back to the system, since idle Python workers stay alive for a while."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


class Lookup:
    """Finds hashes among sorted distinct ones by their first 20 bits."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.first = np.searchsorted(terms >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        self.longest = int(np.diff(self.first).max(initial=0))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the terms, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        slots = (hashes >> np.uint64(44)).astype(np.int32)
        first = self.first[slots]
        likely = np.flatnonzero(first < self.first[slots + 1])
        first, wanted = first[likely], hashes[likely]
        for k in range(self.longest):
            places = np.minimum(first + k, len(self.terms) - 1)
            hit = self.terms[places] == wanted
            found[likely[hit]] = places[hit]
        return found


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of ``values[bounds[i]:bounds[i + 1]]``, zero for empty rows."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled])
    return out
