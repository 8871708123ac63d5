"""Language identification by prediction by partial matching.

For each language, trees of byte contexts of length 0 to ``ORDER`` hold how
often each byte followed each context in the training texts.  A byte seen after
the longest context gets its share there; any other byte pays the escape
probability and is looked up after the next shorter context, and at last among
all bytes alike.  The statistics are frozen after training.  Only contexts that
were seen are stored, each with its final code lengths in all languages, so most
bytes of a text take one look-up.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import Texts, row_sums, text_pieces

ORDER = 4
UNKNOWN = "und"

#: Letters in lower case; every other ASCII byte counts as a space.
_FOLD = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


class Rows:
    """The row number of each of many distinct keys, found by hashing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        waiting, place = np.arange(len(keys), dtype=np.int32), self._first_slot(keys)
        while len(waiting):
            free = self.slots[place] < 0
            self.slots[place[free]] = waiting[free]
            left = self.slots[place] != waiting
            waiting, place = waiting[left], self._next_slot(place[left])

    def _first_slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next_slot(self, place: np.ndarray) -> np.ndarray:
        return (place + 1) & ((1 << self.bits) - 1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Row numbers, -1 for keys that are not there."""
        place = self._first_slot(wanted)
        rows = self.slots[place]
        other = np.flatnonzero((rows >= 0) & (self.keys[rows] != wanted))
        while len(other):
            place[other] = self._next_slot(place[other])
            rows[other] = self.slots[place[other]]
            other = other[(rows[other] >= 0) & (self.keys[rows[other]] != wanted[other])]
        return rows


@dataclass
class Contexts:
    """All contexts of one length, with code lengths per language."""

    grams: Rows  # a context and the byte after it, as one number
    bits: np.ndarray
    contexts: Rows
    escapes: np.ndarray  # what a byte costs that never followed the context, besides its cost after a shorter one


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Contexts]  # the longest contexts first
    single: np.ndarray  # byte x language -> code length without a context


def _folded(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes with a space before each text and without repeated spaces, and where each text begins."""
    data = np.insert(_FOLD[texts.data], texts.offsets[:-1], 32)
    offsets = texts.offsets + np.arange(len(texts.offsets))
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[offsets[:-1]] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` before it as one number; a space is 0, and spaces lie before the first."""
    padded = np.concatenate([np.zeros(ORDER, np.int64), (data ^ 32).astype(np.int64)])
    total = np.zeros(len(data), np.int64)
    for k in range(ORDER + 1):
        total = total << 8 | padded[k : k + len(data)]
    return total


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch.column("lang").unique():
            rows = batch.filter(pa.compute.equal(batch.column("lang"), language))
            for texts in text_pieces(rows.column("text")):
                data, _ = _folded(texts)
                grams, counts = np.unique(_grams(data), return_counts=True)
                yield pa.record_batch([pa.array([language.as_py()] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def _shares(counts: np.ndarray, lower: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of bytes after their contexts, and the factor for bytes not listed after a context.

    ``counts`` and ``lower``, the probabilities after the next shorter context,
    have a row per context and byte, and ``context`` numbers the contexts.
    """
    total, kinds, known = (np.zeros((context.max() + 1, counts.shape[1])) for _ in range(3))
    np.add.at(total, context, counts)
    np.add.at(kinds, context, counts > 0)
    np.add.at(known, context, np.where(counts > 0, lower, 0.0))
    # Where every byte has been seen nothing can escape, and where none has been all of it does.
    escape = np.where(total > 0, np.where(kinds < 256, kinds / np.maximum(total + kinds, 1), 0.0), 1.0)
    factor = escape / np.maximum(1 - known, 1e-12)
    seen = counts / np.maximum(total, 1)[context] * (1 - escape)[context]
    return np.where(counts > 0, seen, factor[context] * lower), factor


def build_model(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """A model from how often each gram, a byte after ``ORDER`` others, occurs in each language (by number)."""
    tables = np.zeros((256, len(languages)))
    np.add.at(tables, (grams & 255, language), counts)
    shares, _ = _shares(tables, np.full(tables.shape, 1 / 256), np.zeros(256, int))
    single, levels, shorter = -np.log2(shares), [], np.arange(256)
    for order in range(1, ORDER + 1):
        keys, row = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        tables = np.zeros((len(keys), len(languages)))
        np.add.at(tables, (row, language), counts)
        contexts, context = np.unique(keys >> 8, return_inverse=True)
        lower = shares[np.searchsorted(shorter, keys & ((1 << 8 * order) - 1))]
        shares, factor = _shares(tables, lower, context)
        escapes = -np.log2(np.maximum(factor, 1e-300))
        levels.insert(0, Contexts(Rows(keys), -np.log2(shares).astype(np.float32), Rows(contexts), escapes.astype(np.float32)))
        shorter = keys
    return LanguageModel(languages, levels, single.astype(np.float32))


def code_lengths(model: LanguageModel, grams: np.ndarray) -> np.ndarray:
    """What each gram's last byte costs in each language, in bits."""
    lengths = np.zeros((len(grams), len(model.languages)), np.float32)
    left, rest = np.arange(len(grams)), grams
    for order, level in zip(range(ORDER, 0, -1), model.levels, strict=True):
        rest = rest & ((1 << 8 * (order + 1)) - 1)
        row = level.grams.find(rest)
        found = row >= 0
        lengths[left[found]] += level.bits[row[found]]
        left, rest = left[~found], rest[~found]
        row = level.contexts.find(rest >> 8)
        lengths[left[row >= 0]] += level.escapes[row[row >= 0]]
    lengths[left] += model.single[rest & 255]
    return lengths


def train_languages(docs: DataFrame, max_docs: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are ignored.

    Of each language about ``max_docs`` documents are used, chosen by a hash of
    the text, which bounds what reaches the driver whatever the size of the table.
    """
    labelled = docs.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], np.zeros((256, 0), np.float32))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    limit = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, int(1_000_000 * max_docs / n) + 1)])
    sample = labelled.where(draw < limit[F.col("lang")])
    counted = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow().to_pandas()

    languages = sorted(sizes)
    number = table["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    return build_model(languages, number, table["gram"].to_numpy(), table["n"].to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel, whole_rows: bool = False) -> DataFrame:
    """``doc_id, lang_pred, score, bits_per_byte`` for every row of ``docs``, from the text alone.

    With ``whole_rows``, a column ``doc`` holding the whole row takes the place
    of ``doc_id``, so that rows can be filtered without a join.

    ``lang_pred`` is ``und`` and the score 0 if the text is null or has no
    letter, or if the model knows no language.  The score is the language's
    probability given the text, all languages being equally likely beforehand.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            best, score, rate = [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0)]
            docs = batch.column("doc")
            for texts in text_pieces(docs.field("text")):
                data, bounds = _folded(texts)
                if model.languages:
                    lengths = row_sums(code_lengths(model, _grams(data)).astype(np.float64), bounds)
                else:
                    lengths = np.zeros((len(bounds) - 1, 1))
                shortest = lengths.min(1)
                best.append(lengths.argmin(1))
                score.append(1 / np.exp2(np.minimum(shortest[:, None] - lengths, 0)).sum(1))
                rate.append(shortest / np.maximum(np.diff(bounds), 1))
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & bool(model.languages)
            best = np.where(known, np.concatenate(best), len(model.languages))
            columns = [docs if whole_rows else docs.field("doc_id"), pa.array(names[best]), pa.array(np.where(known, np.concatenate(score), 0.0))]
            yield pa.record_batch([*columns, pa.array(np.concatenate(rate))], [first, "lang_pred", "score", "bits_per_byte"])

    first = "doc" if whole_rows else "doc_id"
    carried = F.struct(*[docs[c] for c in (docs.columns if whole_rows else ["doc_id", "text"])]).alias("doc")
    rows = docs.select(carried, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kind = rows.schema["doc"].dataType.simpleString() if whole_rows else "long"
    return rows.mapInArrow(predict, f"{first} {kind}, lang_pred string, score double, bits_per_byte double")
