"""Shards of nearly equal size, as the leaves of a k-d tree over document metadata.

All copies of a text form one unit.  The units are split again and again, each
time at the weighted median of the dimension along which the node is widest,
until every leaf has its share of the bytes.  The medians come from a histogram
that Spark sums over fine cells of the metadata; its size depends on the number
of shards, not on the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.text import stored

#: Cells of the histogram before heavy ones are divided, as a power of two over all dimensions.
CELL_BITS = 16
#: A cut may miss its place by this part of a shard.
PIECES = 500


def _place(value: Column, kind: str, low: float, high: float, bits: int) -> Column:
    """A value's place along its dimension: numbers on a logarithmic scale, strings by hash, nulls first."""
    if kind == "string":
        place = F.pmod(F.xxhash64(value), F.lit((1 << bits) - 1))
    else:
        share = F.log1p(value.cast("double") - low) / max(float(np.log1p(high - low)), 1e-9)
        place = F.floor(share * ((1 << bits) - 2))
    return F.coalesce(place.cast("int") + 1, F.lit(0))


def _fill(weights: np.ndarray, goal: float, slack: float) -> np.ndarray:
    """Which units go left: those before the cut at ``goal``.

    A unit that lies across the cut and is too heavy to stand on either side of
    it takes one side, and the cut moves so that others even it out.  If none
    of these cuts comes within ``slack``, the nearest one counts.
    """
    left, rest = np.zeros(len(weights), bool), np.arange(len(weights))
    best, error = left, goal
    while len(rest) and error > slack:
        sums = np.cumsum(weights[rest])
        k = min(int(np.searchsorted(sums, goal)), len(rest) - 1)
        over, weight = sums[k] - goal, weights[rest[k]]
        if min(abs(over), abs(weight - over)) < error:
            error, best = min(abs(over), abs(weight - over)), left.copy()
            best[rest[: k + (abs(over) <= abs(weight - over))]] = True
        if weight <= goal:
            left[rest[k]] = True
            goal -= weight
        rest = np.delete(rest, k)
    return best


def _split(places: np.ndarray, weights: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every cell; ``places`` has a column per dimension and a last one that orders cells of equal places."""
    shard, slack = np.zeros(len(weights), np.int64), weights.sum() / shards / PIECES
    nodes = [(np.arange(len(weights)), 0, shards)]
    while nodes:
        cells, first, size = nodes.pop()
        shard[cells] = first
        if size == 1 or not len(cells):
            continue
        here, weight = places[cells], weights[cells]
        mean = (here * weight[:, None]).sum(0) / weight.sum()
        widest = int(((here - mean) ** 2 * weight[:, None]).sum(0)[:-1].argmax())
        order = np.lexsort((here[:, -1], here[:, widest]))
        left = _fill(weight[order], weight.sum() * (size // 2) / size, slack)
        nodes += [(cells[order[left]], first, size // 2), (cells[order[~left]], first + size // 2, size - size // 2)]
    return shard


def assign_shards(
    docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = ("size", "lang"), overhead: int = 16
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    A document's size is its UTF-8 length plus ``overhead`` bytes; a null text
    has length 0.  ``dimensions`` are columns of ``docs`` or ``size``.  Slots
    number the documents of a shard from 0 without gaps.

    Copies of a text share a shard, whatever their metadata, unless together
    they are larger than a shard.  Repeated rows and rows without ``doc_id``
    are documents like any other; an empty table has no shards.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    size = (F.length(data) + overhead).cast("long")
    names = {d: "size" if d == "size" else f"own_{d}" for d in dimensions}
    own = [F.col(d).alias(c) for d, c in names.items() if d != "size"]
    meta = stored(
        docs.select("doc_id", size.alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64("text").alias("copy"), *own), "document-sizes"
    )
    total = meta.agg(F.sum("size")).first()[0] or 0
    # fewer texts than there are shards can be larger than a shard
    large = [r["copy"] for r in meta.groupBy("copy").agg(F.sum("size").alias("w")).where(F.col("w") > total / shards).collect()]
    unit = F.when(F.col("copy").isin(large), F.xxhash64("copy", "doc_id")).otherwise(F.col("copy")).alias("unit")
    values = [F.min(c).alias(f"at_{c}") for c in names.values()]
    units = stored(meta.groupBy(unit).agg(F.sum("size").alias("weight"), *values), "document-units")

    kinds = dict(units.dtypes)
    numeric = [f"at_{c}" for c in names.values() if kinds[f"at_{c}"] != "string"]
    ends = units.agg(F.count("*"), *[f(c).cast("double").alias(f"{k}_{c}") for c in numeric for k, f in (("lo", F.min), ("hi", F.max))]).first()
    bits, cell = CELL_BITS // len(names), F.lit(0)
    for c in (f"at_{c}" for c in names.values()):
        low, high = (ends[f"{k}_{c}"] or 0.0 if c in numeric else 0.0 for k in ("lo", "hi"))
        cell = F.shiftleft(cell, bits) + _place(F.col(c), kinds[c], low, high, bits)
    placed = units.select("unit", "weight", cell.alias("cell"))

    slack = max(total / shards / PIECES, 1)
    heavy = [(r["cell"], int(r["weight"] // slack) + 1) for r in placed.groupBy("cell").agg(F.sum("weight").alias("weight")).collect()]
    parts = spark.createDataFrame(heavy, "cell int, parts int")  # at most 2 ** CELL_BITS rows
    part = F.pmod(F.xxhash64("unit", F.lit(1)), "parts").cast("int").alias("part")
    fine = placed.join(F.broadcast(parts), "cell").select("unit", "weight", "cell", part)
    sums = np.array([tuple(r) for r in fine.groupBy("cell", "part").agg(F.sum("weight")).collect()], np.int64).reshape(-1, 3)
    along = [(sums[:, 0] >> bits * i) & ((1 << bits) - 1) for i in range(len(names))]
    shard = _split(np.column_stack([*along, sums[:, 1]]).astype(float), sums[:, 2].astype(float), shards)
    table = spark.createDataFrame(np.column_stack([sums[:, :2], shard]).tolist(), "cell int, part int, shard int")
    chosen = fine.join(F.broadcast(table), ["cell", "part"]).select("unit", "shard")

    # Slots are counted in stretches, so that no task has to hold a whole shard.
    stretch = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(64)).alias("stretch")
    rows = stored(meta.select("doc_id", "size", "text_crc32", unit, stretch).join(chosen, "unit").drop("unit"), "document-shards")
    counts = rows.groupBy("shard", "stretch").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("doc_id")) - 1
    return (
        rows.withColumn("within", within)
        .join(F.broadcast(offsets), ["shard", "stretch"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"))
    )
