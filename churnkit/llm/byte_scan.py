"""Texts read once as UTF-8 bytes by a table-driven transducer, and a hash table of the words it finds.

The transducer has two states, outside and inside a word.  Its table says for
each state and byte what is emitted: a word start or end, a code point, a
capital or a symbol.  The next state depends on the byte alone, so NumPy can
apply the table to a whole piece of text at a time.  Used inside Arrow-batched
Spark tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from churnkit.llm.words import Texts, mix

WORD_START, WORD_END, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
SPACE_BYTES = b" \t\n\x0b\x0c\r"
#: Longer words are hashed and compared one by one.
SHORT_WORD = 64
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


class Scan(NamedTuple):
    """What each byte emitted, where words start and end, and ``bounds[i]`` to ``bounds[i + 1]`` as the words of row i."""

    emitted: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def transducer(symbols: bytes = b"") -> np.ndarray:
    """The table ``[state, byte]`` of emitted flags; capitals are A to Z."""
    table = np.zeros((2, 256), np.uint8)
    byte = np.arange(256)
    space = np.isin(byte, list(SPACE_BYTES))
    table[:, (byte & 0xC0) != 0x80] |= CODE_POINT
    table[:, ord("A") : ord("Z") + 1] |= CAPITAL
    table[:, list(symbols)] |= SYMBOL
    table[0, ~space] |= WORD_START
    table[1, space] |= WORD_END
    return table


def scan(texts: Texts, table: np.ndarray) -> Scan:
    """Run the transducer over every row, starting each one outside a word."""
    size = len(texts.data)
    inside = (table[0] & WORD_START > 0)[texts.data]
    state = np.zeros(size, np.uint16)
    state[1:] = inside[:-1]
    edges = texts.offsets[texts.offsets > 0]
    state[edges[edges < size]] = 0
    emitted = table.ravel()[(state << 8) | texts.data]
    ended = np.zeros(size + 1, bool)
    ended[:-1] = emitted & WORD_END
    ended[edges] |= inside[edges - 1]
    starts = np.flatnonzero(emitted & WORD_START)
    return Scan(emitted, starts, np.flatnonzero(ended), np.searchsorted(starts, texts.offsets))


def count_emitted(found: Scan, flag: int, offsets: np.ndarray) -> np.ndarray:
    """How often each row emitted ``flag``."""
    total = np.concatenate([[0], np.cumsum(found.emitted & flag > 0)])
    return np.diff(total[offsets])


class WordTable:
    """An open-addressing hash table of word spans; equal hashes are verified byte by byte."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = data
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.starts, self.lengths = starts, ends - starts
        self.hashes = self._hash()

    def _eight(self, words: np.ndarray, k: int) -> np.ndarray:
        """The eight bytes of each word from byte 8k on, zero beyond its end."""
        return self.eights[self.starts[words] + 8 * k] & _LOW_BYTES[np.minimum(self.lengths[words] - 8 * k, 8)]

    def _bytes(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.starts[word] + self.lengths[word]].tobytes()

    def _hash(self) -> np.ndarray:
        hashes, words = self.lengths.astype(np.uint64), np.arange(len(self.starts))
        for k in range(SHORT_WORD // 8):
            hashes[words] = mix((hashes[words] ^ self._eight(words, k)) + np.uint64(0x9E3779B97F4A7C15))
            words = words[self.lengths[words] > 8 * k + 8]
        for word in words:
            hashes[word] = xxhash.xxh64_intdigest(self._bytes(word))
        return hashes

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` have the same bytes, pair by pair."""
        equal = (self.hashes[a] == self.hashes[b]) & (self.lengths[a] == self.lengths[b])
        pairs = np.flatnonzero(equal)
        for k in range(SHORT_WORD // 8):
            same = self._eight(a[pairs], k) == self._eight(b[pairs], k)
            equal[pairs[~same]] = False
            pairs = pairs[same & (self.lengths[a[pairs]] > 8 * k + 8)]
        for pair in pairs[a[pairs] != b[pairs]]:
            equal[pair] = self._bytes(a[pair]) == self._bytes(b[pair])
        return equal

    def first_equal(self, owners: np.ndarray | None = None) -> np.ndarray:
        """For each word, one word that stands for all equal ones, or for all equal ones of the same owner."""
        n = len(self.starts)
        hashes = self.hashes if owners is None else mix(self.hashes + owners.astype(np.uint64))
        size = 1 << (2 * n).bit_length()
        slots = np.full(size, -1, np.int64)
        step = ((hashes >> np.uint64(32)) | np.uint64(1)).astype(np.int64)
        place, home, waiting = hashes.astype(np.int64) & (size - 1), np.empty(n, np.int64), np.arange(n)
        while len(waiting):
            at = place[waiting]
            free = slots[at] < 0
            slots[at[free]] = waiting[free]
            resident = slots[at]
            done = self._equal(waiting, resident)
            if owners is not None:
                done &= owners[waiting] == owners[resident]
            home[waiting[done]] = resident[done]
            waiting = waiting[~done]
            place[waiting] = (place[waiting] + step[waiting]) & (size - 1)
        return home
