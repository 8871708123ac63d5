"""How text filters interact: what each one removes in every order in which they could be applied."""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.byte_scan import CAPITAL, CODE_POINT, SYMBOL, WordTable, count_emitted, scan, transducer
from churnkit.llm.words import text_pieces

SYMBOLS = b"#$%&*|"
MEASURES = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]

#: SQL conditions under which a document fails, on the counts of :func:`measure_texts`.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}
#: The filter that fails every copy of a text but the first.
COPIES = "E"


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest`` and counts of words, distinct words, capitals, code points and symbols for every row.

    ``part`` is the language, empty where it is null.  ``digest`` is the
    SHA-256 of the text.  A null text counts as an empty one, with all counts 0.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = transducer(SYMBOLS)
        for batch in batches:
            for texts in text_pieces(batch.column("text")):
                found, rows = scan(texts, table), len(texts.offsets) - 1
                words = np.diff(found.bounds)
                owners = np.repeat(np.arange(rows), words)
                first = WordTable(texts.data, found.starts, found.ends).first_equal(owners)
                distinct = np.bincount(owners[first == np.arange(len(first))], minlength=rows)
                counts = [words, distinct, *(count_emitted(found, flag, texts.offsets) for flag in (CAPITAL, CODE_POINT, SYMBOL))]
                spans = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)
                digests = [hashlib.sha256(texts.data[a:b]).digest() for a, b in spans]
                yield pa.record_batch(
                    [
                        *(batch.column(c).slice(texts.first_row, rows) for c in ("doc_id", "part")),
                        pa.array(digests, pa.binary()),
                        *(pa.array(c.astype(np.int64)) for c in counts),
                    ],
                    ["doc_id", "part", "digest", *MEASURES],
                )

    part = F.coalesce(F.col("lang"), F.lit("")).alias("part")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, digest binary, " + ", ".join(f"{m} long" for m in MEASURES)
    return docs.select("doc_id", "text", part).mapInArrow(measure, schema)


def _sum_where(condition: Column, value: str = "rows") -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))


def _failures(measured: DataFrame, labels: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """``part, fails, rows, good, toxic``: documents by the set of filters they fail, one bit for each.

    Copies are found without bringing them together: rows are counted by text
    and document first, and of each text only its smallest id is kept back.
    """
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("long")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("long")), F.lit(0)).alias("toxic"),
    )
    bits = [F.when(F.expr(fails), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    flagged = measured.select("doc_id", "part", "digest", sum(bits, F.lit(0)).alias("fails"))
    rows = flagged.join(known, F.col("doc_id") == F.col("labelled"), "left").na.fill(0, ["good", "toxic"])
    kind = ["digest", "part", "fails", "good", "toxic"]
    place = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id")  # rows without an id come last
    documents = rows.groupBy(*kind, place.alias("place")).agg(F.count("*").alias("rows"))
    kinds = documents.groupBy(*kind).agg(F.sum("rows").alias("rows"), F.min(F.struct("place", "rows")).alias("first"))
    texts = kinds.groupBy("digest").agg(F.min("first.place").alias("original"), F.collect_list(F.struct(*kind[1:], "rows", "first")).alias("kinds"))
    kept = F.when(F.col("kind.first.place") == F.col("original"), F.col("kind.first.rows")).otherwise(0)
    split = F.array(
        F.struct(F.col("kind.fails").alias("fails"), kept.alias("rows")),
        F.struct((F.col("kind.fails") + (1 << len(filters))).alias("fails"), (F.col("kind.rows") - kept).alias("rows")),
    )
    counted = texts.select("original", F.explode("kinds").alias("kind")).select("kind", F.explode(split).alias("split"))
    return counted.groupBy("kind.part", "split.fails").agg(
        F.sum("split.rows").alias("rows"),
        F.sum(F.col("split.rows") * F.col("kind.good")).alias("good"),
        F.sum(F.col("split.rows") * F.col("kind.toxic")).alias("toxic"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS) -> DataFrame:
    """What every filter removes at each step of every order, in each part of ``docs``.

    A part is the documents of one language; those without one make the part
    with the empty name.  ``filters`` maps a letter to the condition under
    which a document fails, and ``COPIES`` is added to them: it fails documents
    whose text a smaller ``doc_id`` has too, removed or not.  Rows of the same
    ``doc_id`` are no copies of each other, and rows without one come after
    all others.

    One row per part, ``filter_order`` and ``step``: the documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing it, but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here, with that label), and ``shapley``: what the
    filter removes, summed over all orders.  ``labels`` may name a document
    more than once; one label of a kind is enough.  An empty table has no
    parts and so no rows.
    """
    letters = [*filters, COPIES]
    steps = [
        ("".join(order), step + 1, sum(1 << letters.index(x) for x in order[:step]), 1 << letters.index(letter))
        for order in itertools.permutations(letters)
        for step, letter in enumerate(order)
    ]
    names = ["filter_order", "step", "before", "filter"]
    orders = F.from_json(
        F.lit(json.dumps([dict(zip(names, step, strict=True)) for step in steps])),
        "array<struct<filter_order:string,step:int,before:int,filter:int>>",
    )
    # a document that fails k filters is removed by each of them in one k-th of all orders
    everywhere = F.col("rows") * math.factorial(len(letters)) / F.bit_count("fails")
    failures = _failures(measure_texts(docs), labels, filters)
    fails, here = F.col("fails"), F.col("s.filter")
    failing = fails.bitwiseAND(here) != 0
    removed = failing & (fails.bitwiseAND(F.col("s.before")) == 0)
    return (
        failures.withColumn("everywhere", F.when(fails != 0, everywhere.cast("long")))
        .withColumn("s", F.explode(orders))
        .groupBy("part", "s.filter_order", "s.step")
        .agg(
            _sum_where(fails.bitwiseAND(F.col("s.before").bitwiseOR(here)) == 0).alias("kept"),
            _sum_where(removed).alias("removed"),
            _sum_where(failing & ~removed).alias("redundant"),
            _sum_where(fails == here).alias("unique_fails"),
            _sum_where(removed, "good").alias("good_lost"),
            _sum_where(removed, "toxic").alias("toxic_lost"),
            _sum_where(failing, "everywhere").alias("shapley"),
        )
    )
