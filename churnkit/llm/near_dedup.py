"""Near-duplicate documents by MinHash bands and odd sketches.

1. Each document becomes a set of hashed word shingles, of which MinHash takes
   ``SAMPLES`` samples.  Documents with equal sets form one class at once.
2. Bands of ``ROWS`` samples each put similar classes into common buckets.
3. The samples of a class are also folded into a parity bitmap, its odd sketch,
   and so is the whole set.  The number of bits in which two sketches differ tells
   closely how similar the sets are.  Inside a bucket only the edges of a spanning
   forest of close sketches are handed on, never all pairs.
4. These edges are confirmed on the full sets, and confirmed edges form
   components.  Close sketches in one bucket but in different components are
   then confirmed as well, so that no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import stored
from churnkit.llm.words import BY_SPACE, Texts, hash_words, mix, text_pieces

BANDS, ROWS = 42, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
WHOLE_BITS = 2048
#: Sampling errors of this many standard deviations do not lose a link.
SAFETY = 4.5
#: Larger buckets are compared in pairs of blocks of about this many members.
BLOCK = 4096
#: Marks which documents need their full sets; its size is fixed, and a wrong mark only costs time.
MARK_BITS = 1 << 25

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_SALTS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def shingle_sets(texts: Texts, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words than ``length`` is one shingle."""
    words = hash_words(texts, BY_SPACE)
    sizes = np.diff(words.bounds)
    counts = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    starts = np.repeat(words.bounds[:-1] - ends[:-1], counts) + np.arange(ends[-1])
    stops = np.repeat(words.bounds[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for k in range(length):
        word = words.hashes[np.minimum(starts + k, len(words.hashes) - 1)] if len(starts) else shingles
        shingles = mix(shingles) + np.where(starts + k < stops, word, np.uint64(0))
    for i in range(len(counts)):
        yield np.unique(shingles[ends[i] : ends[i + 1]])


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``SAMPLES`` permutations of 32-bit numbers."""
    values = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(values), 4096):
        block = _FACTORS[:, None] * values[None, i : i + 4096] + _SHIFTS[:, None]
        np.minimum(smallest, block.min(1), out=smallest)
    return smallest


def odd_sketch(values: np.ndarray, size: int) -> np.ndarray:
    """A bitmap of which bits an odd number of values falls on."""
    bits = (mix(values) % np.uint64(size)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=size).astype(np.uint8) & 1)


def most_differing_bits(differing: np.ndarray | float, size: int) -> np.ndarray:
    """How many bits differ between sketches of sets with that many elements of their own, but for very rare errors."""
    load = np.asarray(differing) / size
    spread = size / 4 * (1 - np.exp(-4 * load)) - differing * np.exp(-4 * load)
    return np.ceil(size / 2 * (1 - np.exp(-2 * load)) + SAFETY * np.sqrt(np.maximum(spread, 0)) + 1)


class Sketches:
    """The classes of one bucket, and which of them can be similar enough to a given one."""

    def __init__(self, group: pa.Table, similarity: float):
        def bitmaps(name: str) -> np.ndarray:
            return np.frombuffer(b"".join(group.column(name).to_pylist()), np.uint64).reshape(group.num_rows, -1)

        self.sampled, self.whole, self.sizes = bitmaps("sketch"), bitmaps("whole"), group.column("n_shingles").to_numpy()
        error = math.sqrt(similarity * (1 - similarity) / SAMPLES)
        self.limit = most_differing_bits(2 * SAMPLES * min(1.0, 1 - similarity + SAFETY * error), SKETCH_BITS)
        self.apart = (1 - similarity) / (1 + similarity)

    def close(self, node: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``others`` that are close to ``node``, and in how many bits they differ from it."""
        bits = np.bitwise_count(self.sampled[others] ^ self.sampled[node]).sum(1, dtype=np.int64)
        near = np.flatnonzero(bits <= self.limit)
        others, bits = others[near], bits[near]
        differing = np.bitwise_count(self.whole[others] ^ self.whole[node]).sum(1, dtype=np.int64)
        near = differing <= most_differing_bits(self.apart * (self.sizes[others] + self.sizes[node]), WHOLE_BITS)
        return others[near], bits[near]


def _sign(length: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column("text")):
                sizes, sums, checks, sketches, wholes, bands = [], [], [], [], [], []
                for shingles in shingle_sets(texts, length):
                    samples = min_hashes(shingles)
                    sizes.append(len(shingles))
                    sums.append(mix(shingles).sum())
                    checks.append(mix(shingles ^ np.uint64(0xA5A5A5A5)).sum())
                    sketches.append(odd_sketch(samples.astype(np.uint64) + _SALTS, SKETCH_BITS).tobytes())
                    wholes.append(odd_sketch(shingles, WHOLE_BITS).tobytes())
                    bands.append(samples)
                keys = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones((len(bands), 1), np.uint64)
                for k in range(ROWS):
                    keys = mix(keys) + np.stack(bands)[:, k::ROWS].astype(np.uint64)
                columns = [
                    batch.column("doc_id").slice(texts.first_row, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(checks, np.uint64).view(np.int64)),
                    pa.array(sketches, pa.binary()),
                    pa.array(wholes, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * BANDS, pa.array(mix(keys).view(np.int64).ravel())),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_sum", "set_check", "sketch", "whole", "bands"])

    return sign


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, from batches in which such rows follow each other."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        columns = [table.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        bounds = [0, *changes.tolist()]
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            yield table.slice(start, stop - start)
        rest = table.slice(bounds[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _forest(sketches: Sketches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges of a spanning forest that joins each class to the closest one already in."""
    size = len(sketches.sizes)
    nearest, parent = np.full(size, SKETCH_BITS + 1), np.zeros(size, np.int64)
    outside, node = np.ones(size, bool), 0
    for _ in range(size - 1):
        outside[node] = False
        others, bits = sketches.close(node, np.flatnonzero(outside))
        closer = bits < nearest[others]
        nearest[others[closer]], parent[others[closer]] = bits[closer], node
        node = int(np.where(outside, nearest, SKETCH_BITS + 2).argmin())
        if nearest[node] <= SKETCH_BITS:
            yield parent[node : node + 1], np.array([node])


def _across(sketches: Sketches, components: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs from different components."""
    for node in range(len(components) - 1):
        others, _ = sketches.close(node, node + 1 + np.flatnonzero(components[node + 1 :] != components[node]))
        if len(others):
            yield np.full(len(others), node), others


def _close_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a < b`` to confirm, from bucket members with sketches and, if known, components.

    A pair counts only in the lowest of the buckets that it shares.  An edge left
    out so has both its ends in a lower bucket, whose own forest joins them.
    """
    split = "component" in members.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches, ["bucket", "low", "high"]):
            if group.num_rows < 2:
                continue
            ids = group.column("id").to_numpy()
            sketches = Sketches(group, similarity)
            pairs = list(_across(sketches, group.column("component").to_numpy()) if split else _forest(sketches))
            if pairs:
                a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
                bands = group.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
                first = np.where(bands[a] == bands[b], bands[a], np.iinfo(np.int64).max).min(1)
                here = first == group.column("bucket")[0].as_py()
                a, b = ids[a[here]], ids[b[here]]
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = (
        members.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("blocks", "own", "other", "members")
    )
    ordered = spread.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return ordered.mapInArrow(compare, "a long, b long").where("a < b").distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets share at least ``similarity`` of their union."""
    percent = round(100 * similarity)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "shingles_a", "shingles_b").mapInArrow(check, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of the edges ``(a, b)``: the smallest id that it can reach.

    Alternately ties each node's larger neighbours, then its smaller ones, to
    the smallest of them, until only stars are left.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARK_BITS))


def _marked(ids: DataFrame) -> np.ndarray:
    """A bitmap of ``MARK_BITS`` bits with one bit set for each id."""
    place = _slot(F.col("id")) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((MARK_BITS // (8 * 4096), 4096), np.uint8)
    for row in parts.collect():
        marks[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``similarity``; words are separated by ASCII
    white space, and the case of A to Z does not matter.  ``component_id`` is
    the smallest ``doc_id`` reachable over links, and the document of that id
    is the one to keep.  Null texts and texts without words are linked with
    nothing; so are rows without ``doc_id``, whose component is null and which
    are kept.  Repeated rows share a component and are kept or not alike.
    """
    rows = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_sum long, set_check long, sketch binary, whole binary, bands array<long>"
    signed = stored(rows.mapInArrow(_sign(shingle_words), schema), "signatures")
    same_set = ["n_shingles", "set_sum", "set_check"]
    linkable = signed.where("doc_id is not null and n_shingles > 0")
    classes = stored(linkable.groupBy(*same_set).agg(F.min("doc_id").alias("id")), "set-classes")
    firsts = stored(
        linkable.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi").select(
            F.col("doc_id").alias("id"), "n_shingles", "sketch", "whole", "bands"
        ),
        "class-signatures",
    )

    in_bands = firsts.select("id", F.explode("bands").alias("bucket"))
    buckets = in_bands.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")
    )
    # Buckets with the same members are compared once.
    buckets = buckets.where("members > 1").groupBy("members", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "members")
    members = stored(in_bands.join(buckets, "bucket").join(firsts, "id"), "bucket-members")

    pairs = stored(_close_pairs(members, similarity), "close-pairs")
    marks = docs.sparkSession.sparkContext.broadcast(_marked(pairs.select(F.explode(F.array("a", "b")).alias("id"))))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            wanted = batch.filter(pa.array((marks.value[slots >> 3] >> (slots & 7)) & 1 == 1))
            for texts in text_pieces(wanted.column("text")):
                sets = [s.tobytes() for s in shingle_sets(texts, shingle_words)]
                yield pa.record_batch([wanted.column("id").slice(texts.first_row, len(sets)), pa.array(sets, pa.binary())], ["id", "shingles"])

    slotted = rows.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text", _slot(F.col("doc_id")).alias("slot"))
    sets = stored(slotted.mapInArrow(full_sets, "id long, shingles binary"), "shingle-sets")
    links = stored(_confirm(pairs, sets, similarity), "links")
    components = stored(connected_components(links), "components")

    placed = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("bucket")
    more = _confirm(stored(_close_pairs(placed.join(split, "bucket", "left_semi"), similarity), "close-pairs"), sets, similarity)
    components = stored(connected_components(links.unionByName(more)), "components")

    known = classes.join(components, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    found = signed.select("doc_id", *same_set).join(known, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
