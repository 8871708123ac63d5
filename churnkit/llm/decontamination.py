"""Documents that contain benchmark items, found by latent semantic retrieval.

1. All documents are read as passages of ``PASSAGE`` words over the words that
   the benchmark uses.  One pass counts how many passages each word occurs in and
   multiplies the passage matrix with random vectors and with its own transpose;
   from that product the driver gets the leading directions of the weighted
   (TF-IDF) matrix, as in randomised singular value decomposition.
2. A second pass compares windows of every document with the items in that latent
   space, by cosine.  Windows in which the benchmark's words carry too little
   weight cannot come close to any item and are skipped.
3. Each candidate is decided on its words: the longest common subsequence with the
   item, and for paraphrases also with the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import ALPHANUMERIC, Lookup, Words, hash_words, text_pieces

PASSAGE = 32
RANK = 64
#: Ranges of benchmark words whose sums are added up side by side.
WORD_RANGES = 16
#: Items are searched in blocks of this many, which bounds what one pass sends to the executors.
ITEM_BLOCK = 20_000
#: The share of a window's weight that the benchmark's words must carry, and then those of the item.
LEAST_SHARE = 0.5
LEAST_COSINE = 0.4
MARKS = 2048
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.5


@dataclass
class Items:
    """Benchmark items as word numbers; ``terms`` are the sorted hashes of all their words."""

    ids: list
    terms: np.ndarray
    texts: list[np.ndarray]
    answers: list[np.ndarray]


def _word_lists(texts: list[str]) -> list[np.ndarray]:
    out = []
    for piece in text_pieces(pa.array(texts, pa.large_string())):
        words = hash_words(piece, ALPHANUMERIC)
        out += np.split(words.hashes, words.bounds[1:-1])
    return out


def _last_sentence(text: str) -> str:
    parts = [p for p in text.replace("\n", " ").split(". ") if p.strip(" .")]
    return parts[-1] if len(parts) > 1 else ""


def read_items(rows: list) -> Items:
    """Items from rows with ``item_id``, ``text`` and perhaps ``answer``; without one, the last sentence is the answer."""
    rows = [(r["item_id"], r["text"], (r["answer"] if "answer" in r else None) or _last_sentence(r["text"])) for r in rows if r["text"]]
    texts = _word_lists([t for _, t, _ in rows]) if rows else []
    answers = _word_lists([a for _, _, a in rows]) if rows else []
    kept = [i for i, t in enumerate(texts) if len(t)]
    terms = np.unique(np.concatenate([texts[i] for i in kept])) if kept else np.zeros(0, np.uint64)
    return Items([rows[i][0] for i in kept], terms, [texts[i] for i in kept], [answers[i] for i in kept])


def _pack(part: int, *arrays: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([part], pa.int32()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)]
    return pa.record_batch(columns, ["part", "passages", "counts", "product"])


def fit_latent_space(docs: DataFrame, items: Items) -> np.ndarray:
    """A vector per benchmark word: its weight times its place in the space of the leading directions.

    Tasks hand on their sums in ranges of words, and each range is added up in
    one place, so a single copy of the product reaches the driver.
    """
    spark, size = docs.sparkSession, len(items.terms)
    rank = min(RANK, size)
    random = np.random.Generator(np.random.PCG64(3)).standard_normal((size, rank)).astype(np.float32)
    shared = spark.sparkContext.broadcast((items, random))
    edges = np.linspace(0, size, WORD_RANGES + 1).astype(int).tolist()
    ranges = [slice(*edge) for edge in zip(edges, edges[1:], strict=False)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, random = shared.value
        lookup = Lookup(items.terms)
        passages, counts, product = np.zeros(1), np.zeros(size), np.zeros((size, rank))
        for batch in batches:
            for texts in text_pieces(batch.column("text")):
                words = hash_words(texts, ALPHANUMERIC)
                sizes = np.diff(words.bounds)
                firsts = np.concatenate([[0], np.cumsum(-(-sizes // PASSAGE))])
                passages += firsts[-1]
                numbers = lookup.numbers(words.hashes)
                used = np.flatnonzero(numbers >= 0)
                if not len(used):
                    continue
                row = np.searchsorted(words.bounds, used, "right") - 1
                passage = firsts[row] + (used - words.bounds[row]) // PASSAGE
                # Each word once per passage, ordered by passage and then by word.
                by_passage = np.unique(passage * size + numbers[used])
                passage, number = np.divmod(by_passage, size)
                starts = np.flatnonzero(np.diff(passage, prepend=-1))
                projected = np.add.reduceat(random[number], starts)
                place = np.cumsum(np.diff(passage, prepend=-1) != 0) - 1
                order = np.argsort(number, kind="stable")
                starts = np.flatnonzero(np.diff(number[order], prepend=-1))
                distinct = number[order][starts]
                counts[distinct] += np.diff(np.append(starts, len(order)))
                product[distinct] += np.add.reduceat(projected[place[order]], starts)
        for part, words in enumerate(ranges):
            yield _pack(part, passages, counts[words], product[words])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for part, *values in zip(*batch.columns, strict=True):
                values = [np.frombuffer(v.as_buffer()) for v in values]
                known = totals.get(part.as_py())
                totals[part.as_py()] = values if known is None else [a + b for a, b in zip(known, values, strict=True)]
        for part, values in totals.items():
            yield _pack(part, *values)

    schema = "part int, passages binary, counts binary, product binary"
    sums = docs.select("text").mapInArrow(multiply, schema).repartition(WORD_RANGES, "part").mapInArrow(add, schema)
    passages, counts, product = np.zeros(1), np.zeros(size), np.zeros((size, rank))
    for row in sums.collect():
        words = ranges[row["part"]]
        passages = np.frombuffer(row["passages"])
        counts[words] = np.frombuffer(row["counts"])
        product[words] = np.frombuffer(row["product"]).reshape(-1, rank)
    weights = np.log((1 + passages) / (1 + counts)) + 1e-3
    directions, _, _ = np.linalg.svd(weights[:, None] * product, full_matrices=False)
    return (np.column_stack([weights, weights[:, None] * directions])).astype(np.float32)


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit per word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(item)) - 1
    row = everything
    for word in passage.tolist():
        if match := places.get(word):
            row = ((row + (row & match)) | (row & ~match)) & everything
    return len(item) - row.bit_count()


def _marks(items: Items) -> np.ndarray:
    """For each item, which remainders its words' numbers leave: a quick test that no word of the item fails."""
    marks = np.zeros((len(items.ids), MARKS + 1), bool)
    for i, text in enumerate(items.texts):
        marks[i, np.searchsorted(items.terms, text) % MARKS] = True
    return marks


def _candidates(
    words: Words, numbers: np.ndarray, vectors: np.ndarray, width: int, items: np.ndarray, marks: np.ndarray
) -> Iterator[tuple]:
    """``(row, item, cosine, start)`` of windows of ``width`` words that come close to an item and share words with it."""
    squares = np.append(vectors[:, 0].astype(np.float64) ** 2, 0.0)  # number -1, any other word, comes last
    inside = np.concatenate([[0], np.cumsum(squares[numbers])])
    outside = np.concatenate([[0], np.cumsum(numbers < 0)]) * vectors[:, 0].mean() ** 2
    step = max(1, width // 4)
    sizes = np.diff(words.bounds)
    counts = np.where(sizes > 0, -(-np.maximum(sizes - width, 0) // step) + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(sizes)), counts)
    start = words.bounds[row] + (np.arange(ends[-1]) - ends[row]) * step
    stop = np.minimum(start + width, words.bounds[row + 1])
    known = inside[stop] - inside[start]
    whole = known + outside[stop] - outside[start]
    likely = np.flatnonzero(known >= LEAST_SHARE * whole)
    places = np.vstack([vectors[:, 1:], np.zeros((1, vectors.shape[1] - 1), np.float32)])
    for some in np.array_split(likely, max(1, len(likely) // 1024)):
        within = start[some, None] + np.arange(width)
        chosen = np.where(within < stop[some, None], numbers[np.minimum(within, len(numbers) - 1)], -1)
        window = places[chosen].sum(1)
        cosines = (window / np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-9)) @ items.T
        i, item = np.nonzero(cosines >= LEAST_COSINE)
        common = np.where(marks[item[:, None], np.where(chosen < 0, MARKS, chosen % MARKS)[i]], squares[chosen[i]], 0.0).sum(1)
        near = common >= LEAST_SHARE * whole[some[i]]
        for i, item in zip(i[near], item[near], strict=True):
            yield int(row[some[i]]), int(item), float(cosines[i, item]), int(start[some[i]])


def _search(docs: DataFrame, items: Items, vectors: np.ndarray) -> DataFrame:
    item_vectors = np.stack([vectors[np.searchsorted(items.terms, t), 1:].sum(0) for t in items.texts])
    item_vectors /= np.maximum(np.linalg.norm(item_vectors, axis=1, keepdims=True), 1e-9)
    #: Items are met by windows of the largest power of two that is no longer than they are.
    widths = np.array([1 << (len(t).bit_length() - 1) for t in items.texts])
    shared = docs.sparkSession.sparkContext.broadcast((items, vectors, item_vectors, widths))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vectors, item_vectors, widths = shared.value
        lookup, marks = Lookup(items.terms), _marks(items)
        for batch in batches:
            doc_ids, hits = batch.column("doc_id"), []
            for texts in text_pieces(batch.column("text")):
                words = hash_words(texts, ALPHANUMERIC)
                numbers = lookup.numbers(words.hashes)
                for width in np.unique(widths):
                    own = np.flatnonzero(widths == width)
                    best: dict[tuple[int, int], tuple[int, float]] = {}
                    for row, k, cosine, start in _candidates(words, numbers, vectors, int(width), item_vectors[own], marks[own]):
                        item = int(own[k])
                        text, answer = items.texts[item], items.answers[item]
                        region = words.hashes[max(start - len(text), words.bounds[row]) : min(start + width + len(text), words.bounds[row + 1])]
                        if best.get((row, item), (-1, 0))[0] == len(text):
                            continue
                        there = set(region.tolist())
                        if sum(word in there for word in text.tolist()) < PARAPHRASE_SHARE * len(text):
                            continue
                        common = common_words(text, region)
                        if common < PARAPHRASE_SHARE * len(text):
                            continue
                        answered = len(answer) > 0 and common_words(answer, region) >= COPY_SHARE * len(answer)
                        if answered or common >= COPY_SHARE * len(text):
                            best[row, item] = max(best.get((row, item), (-1, 0)), (common, cosine))
                    for (row, item), (common, cosine) in best.items():
                        share = common / len(items.texts[item])
                        hits.append((doc_ids[texts.first_row + row].as_py(), items.ids[item], cosine, share, "copy" if share >= COPY_SHARE else "paraphrase"))
            columns = list(zip(*hits, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.string()]
            names = ["doc_id", "item_id", "cosine", "common_share", "kind"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, cosine double, common_share double, kind string")


def _without_case(text: str) -> Column:
    """Lower case, with ss for ß, whose upper case is SS."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, common_share, kind`` for every document and item that it contains.

    A ``copy`` has at least ``COPY_SHARE`` of the item's words in order; a
    ``paraphrase`` has ``PARAPHRASE_SHARE`` of them and the item's answer.
    Letters and digits count, their case does not, in any alphabet.  Null and empty texts
    contain nothing, and null or empty items are contained in nothing.  A row
    without ``doc_id`` is reported with a null id.  Repeated rows repeat their hits.
    """
    docs = docs.withColumn("text", _without_case("text"))
    benchmark = benchmark.withColumns({c: _without_case(c) for c in ("text", "answer") if c in benchmark.columns})
    blocks = -(-benchmark.count() // ITEM_BLOCK)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, common_share double, kind string")
    for block in range(blocks):
        items = read_items([r.asDict() for r in benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()])
        if items.ids:
            found = found.unionByName(_search(docs, items, fit_latent_space(docs, items)))
    return found
