"""Periodic runs of words, found in a grammar of the texts.

Re-Pair replaces pairs of neighbouring symbols that occur more than once by new
symbols, round after round, until no pair repeats; what is left of each text is
folded into one symbol.  A run that lies inside a symbol's words and crosses
the border between its two halves is computed once for the symbol and then
copied to every place where the symbol occurs.  Each run of a text crosses the
border of the smallest symbol that holds all of it, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnkit.llm.byte_scan import SPACE_BYTES, Scan, WordTable, scan, transducer
from churnkit.llm.words import Texts, text_pieces

MIN_WORDS = 24
MIN_PERIODS = 3
#: Half a run is longer than a period by at least this many words.
SEED_WORDS = MIN_WORDS // 2 - MIN_WORDS // MIN_PERIODS
PRIMES = (np.uint64(2_147_483_647), np.uint64(2_147_483_629))
BASES = (911_382_323, 972_663_749)

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers repeated by ``counts``, and the place 0, 1, 2... within each row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


class Nodes:
    """Occurrences of the symbols made in one round: words ``start`` to ``end``, halves meeting at ``middle``."""

    def __init__(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray, symbol: np.ndarray):
        self.start, self.middle, self.end, self.symbol = start, middle, end, symbol


def _choose(places: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The places of pairs that outrank the pairs they overlap."""
    apart = np.diff(places) > 1
    first = np.flatnonzero(np.concatenate([[True], apart | (rank[1:] != rank[:-1])]))  # a symbol repeated in a row overlaps itself
    top = np.ones(len(first), bool)
    higher = rank[first[1:]] > rank[first[1:] - 1]
    touching = ~apart[first[1:] - 1]
    top[1:] &= higher | ~touching
    top[:-1] &= ~(higher & touching)
    size = np.diff(np.append(first, len(rank)))[top]
    rows, place = _spread((size + 1) // 2)
    return places[first[top][rows] + 2 * place]


def build_grammar(words: np.ndarray, bounds: np.ndarray) -> Iterator[Nodes]:
    """The symbols that derive each row's words (``bounds[i]`` to ``bounds[i + 1]``), round by round.

    A pair that occurs once never repeats later, so each round only counts the
    pairs that repeated before or that hold a new symbol.
    """
    symbols, start, fresh = words.copy(), np.arange(len(words)), int(words.max(initial=0)) + 1
    end = start + 1
    last = np.zeros(len(words), bool)
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    live = ~last
    while not last.all():
        left = places = np.flatnonzero(live)
        if len(places):
            keys, numbers, counts = np.unique(symbols[places] * fresh + symbols[places + 1], return_inverse=True, return_counts=True)
            repeated = counts[numbers] > 1
            live[places[~repeated]] = False
            places, numbers = places[repeated], numbers[repeated]
            if len(places):
                bits = len(keys).bit_length()
                tie = (numbers * 0x9E3779B1) & ((1 << bits) - 1)  # equally frequent pairs rank in scattered order
                left = _choose(places, (counts[numbers] << bits) + tie)
                names = fresh + numbers[np.searchsorted(places, left)]
                fresh += len(keys)
        if not len(places):
            row_start = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            place = np.arange(len(last)) - np.repeat(row_start, np.diff(np.append(row_start, len(last))))
            left = np.flatnonzero(~last & (place % 2 == 0))
            names = fresh + np.arange(len(left))
            fresh += len(left)
        yield Nodes(start[left], start[left + 1], end[left + 1], names)
        folding = not len(places)
        symbols[left], end[left], last[left] = names, end[left + 1], last[left + 1]
        kept = np.ones(len(symbols), bool)
        kept[left + 1] = False
        symbols, start, end, last, live = symbols[kept], start[kept], end[kept], last[kept], live[kept]
        if not folding:
            new = left - np.arange(len(left))
            live[new] = True
            live[new[new > 0] - 1] = True
            live &= ~last


@cache
def _powers(size: int) -> list[np.ndarray]:
    """Powers of both bases modulo their primes."""
    out = []
    for base, prime in zip(BASES, PRIMES, strict=True):
        powers = np.ones(1, np.uint64)
        while len(powers) < size:
            powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), int(prime))) % prime])
        out.append(powers)
    return out


class Likeness:
    """How far the words from two places on, or before them, agree; stretches are compared by two modular hashes."""

    def __init__(self, words: np.ndarray):
        self.powers = _powers(1 << (len(words) + 1).bit_length())
        values = words.astype(np.uint64) + np.uint64(1)
        self.sums = [
            np.concatenate([[np.uint64(0)], np.cumsum(values * power[: len(words)] % prime)]) % prime
            for power, prime in zip(self.powers, PRIMES, strict=True)
        ]

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        equal = np.ones(len(a), bool)
        for power, sums, prime in zip(self.powers, self.sums, PRIMES, strict=True):
            one, other = (sums[x + length] + prime - sums[x] for x in (a, b))
            equal &= one % prime * power[b - a] % prime == other % prime
        return equal

    def extent(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """The greatest length up to ``limit`` for which the words after ``a`` and ``b`` (or before them) are equal; a < b."""
        low, high = np.zeros(len(a), np.int64), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            equal = self._equal(a - shift, b - shift, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _smallest_periods(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """One place for each distinct stretch: that of its smallest period."""
    order = np.lexsort((period, end, start))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (start[order[1:]] != start[order[:-1]]) | (end[order[1:]] != end[order[:-1]])
    return order[fresh]


def _crossing_runs(nodes: Nodes, seeds: np.ndarray, likeness: Likeness) -> tuple[np.ndarray, ...]:
    """``node, start, end, period`` of the runs that lie in a node and cross its middle.

    The longer part of such a run, beside the middle, holds the first or last
    few words of that side twice, one period apart.
    """
    reach = (nodes.end - nodes.start) // MIN_PERIODS
    room = [np.minimum(nodes.end - SEED_WORDS - nodes.middle, reach), np.minimum(nodes.middle - SEED_WORDS - nodes.start, reach)]
    found = []
    for forward, space in zip((True, False), room, strict=True):
        node, period = _spread(np.maximum(space, 0))
        period += 1
        anchor = nodes.middle[node] if forward else nodes.middle[node] - SEED_WORDS
        hit = np.flatnonzero(seeds[anchor] == seeds[anchor + period if forward else anchor - period])
        node, period = node[hit], period[hit]
        found.append((node, nodes.middle[node] - (0 if forward else period), period))
    node, a, period = (np.concatenate(x) for x in zip(*found, strict=True))
    b = a + period
    end = b + likeness.extent(a, b, nodes.end[node] - b)
    start = a - likeness.extent(a, b, a - nodes.start[node], back=True)
    good = (start < nodes.middle[node]) & (end > nodes.middle[node]) & (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
    good = np.flatnonzero(good)
    good = good[_smallest_periods(start[good], end[good], period[good])]
    return node[good], start[good], end[good], period[good]


def _maximal(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Drop stretches inside a longer one of the same period, and all but the smallest period of a stretch."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (end.max(initial=0) + 1) + end)
    whole = np.ones(len(start), bool)
    whole[1:] = reach[1:] > reach[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    smallest = _smallest_periods(start, end, period)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """``start, end, period`` of every run in rows of word ids, by start, then period."""
    if len(words) < MIN_WORDS:
        return (np.zeros(0, np.int64),) * 3
    likeness, found = Likeness(words), []
    seeds = np.zeros(len(words), np.uint64)
    for k in range(SEED_WORDS):
        seeds[: len(words) - k] = seeds[: len(words) - k] * np.uint64(0x9E3779B97F4A7C15) + words[k:].astype(np.uint64)
    for nodes in build_grammar(words, bounds):
        long = nodes.end - nodes.start >= MIN_WORDS
        if not long.any():
            continue
        places, symbols = nodes.start[long], nodes.symbol[long]
        _, one, number, count = np.unique(symbols, return_index=True, return_inverse=True, return_counts=True)
        single = Nodes(places[one], nodes.middle[long][one], nodes.end[long][one], symbols[one])
        symbol, start, end, period = _crossing_runs(single, seeds, likeness)
        by_symbol = places[np.argsort(number, kind="stable")]
        run, place = _spread(count[symbol])
        shift = by_symbol[(np.cumsum(count) - count)[symbol][run] + place] - single.start[symbol][run]
        found.append((start[run] + shift, end[run] + shift, period[run]))
    return _maximal(*(np.concatenate(x) for x in zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 3


def _without_repeats(texts: Texts, found: Scan, runs: tuple[np.ndarray, ...]) -> pa.Array:
    """Each text without the repeated periods of its runs, its words joined by one space."""
    start, end, period = runs
    depth = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    words = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    bounds = np.searchsorted(words, found.bounds)
    final = np.zeros(len(words), bool)
    final[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    edge = np.zeros(len(texts.data) + 2, np.int8)
    edge[found.starts[words]] += 1
    edge[found.ends[words] + ~final] -= 1  # the white space after a word stays, except at the end
    kept = np.cumsum(edge[:-2], dtype=np.int8) > 0
    data = np.where(np.isin(texts.data, list(SPACE_BYTES)), np.uint8(32), texts.data)[kept]
    offsets = np.concatenate([[0], np.cumsum(kept)])[texts.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words lie between white space and are numbered from 0.  A run is a stretch
    of words that repeats with a smallest period, at least ``MIN_PERIODS``
    times and over at least ``MIN_WORDS`` words, and that no neighbouring word
    continues.  ``runs`` has them by start, then period; overlapping runs all
    count.  ``collapsed`` is the text's words joined by one space, without
    those that any run holds after its first period.

    A null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows and rows without ``doc_id`` are treated like any other, an
    empty table gives an empty result, and further columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = transducer()
        for batch in batches:
            for texts in text_pieces(batch.column("text")):
                rows = len(texts.offsets) - 1
                found = scan(texts, table)
                words = WordTable(texts.data, found.starts, found.ends).first_equal()
                start, end, period = runs = find_runs(words, found.bounds)
                bounds = np.searchsorted(start, found.bounds)
                first = found.bounds[np.searchsorted(found.bounds, start, "right") - 1]
                items = pa.StructArray.from_arrays([pa.array(x) for x in (start - first, end - start, period)], fields=list(_RUN))
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(texts.first_row, rows),
                        pa.array(np.diff(found.bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items),
                        _without_repeats(texts, found, runs).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)
