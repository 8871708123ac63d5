"""Removal of lines that many documents repeat, with an index of line hashes kept in sorted runs.

Documents arrive in batches, newest first.  Each batch becomes a sorted run of
(line hash, number of documents, keeper).  A merge anti-join with the runs
already stored tells which lines are new; the newest document of the batch
that holds such a line becomes its keeper.  When a level has ``fanout`` runs
they are merged into one run of the next level, so a new batch never meets
more than ``fanout`` runs on each of a few levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import SPACES, lines_of, lower_ascii, stored


def _key(line):
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def _hash(key):
    """128 bits, so that different lines of a very large corpus do not meet."""
    return F.unhex(F.md5(key))


class LineRuns:
    """Sorted runs of line hashes in levels; every level holds fewer than ``fanout`` runs."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def rows(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(reduce(DataFrame.unionByName, full)), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line), whose documents are all older than those stored before."""
        batch = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        known = self.rows()
        if known is not None:
            batch = stored(batch, "line-batch")
            new = batch.join(known.hint("merge"), "line", "left_anti")
            seen = batch.join(known.hint("merge"), "line", "left_semi")
            batch = new.unionByName(seen.withColumn("keeper", F.lit(None).cast("long")))
        self._store(batch, 0)

    def repeated(self, min_docs: int) -> DataFrame:
        """The lines found in at least ``min_docs`` documents, with the document that keeps them."""
        return self._merged(self.rows()).where(F.col("n_docs") >= min_docs).select("line", "keeper")


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 5,
    min_length: int = 40,
    batches: int = 4,
    fanout: int = 3,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from all but the one with the largest ``doc_id``.

    Lines are compared without surrounding white space and without regard to
    the case of A to Z; those under ``min_length`` characters stay.  Returns
    ``doc_id, text, n_lines, n_dropped``, one row per row of ``docs``.  A null
    text counts as one empty line.  A row without ``doc_id`` comes back
    unchanged and is not counted; repeated rows count as separate documents.
    """
    rows = docs.select("doc_id", "text")
    keys = F.array_distinct(F.filter(F.transform(lines_of(F.col("text")), _key), lambda key: F.length(key) >= min_length))
    shares = [i / batches for i in range(batches)]
    edges = rows.select(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []
    older = reduce(lambda n, edge: n + (F.col("doc_id") <= edge).cast("int"), edges[1:], F.lit(0))
    exploded = rows.where("doc_id is not null").select("doc_id", older.alias("batch"), F.explode(keys).alias("key"))
    lines = stored(exploded.select("doc_id", "batch", _hash(F.col("key")).alias("line")), "document-lines")

    runs = LineRuns(fanout)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("doc_id", "line"))

    doomed = (
        lines.join(runs.repeated(min_docs), "line")
        .where("doc_id < keeper")
        .groupBy(F.col("doc_id").alias("_doc_id"))
        .agg(F.collect_set("line").alias("_doomed"))
    )
    marked = rows.join(doomed, F.col("doc_id") == F.col("_doc_id"), "left").withColumn("_lines", lines_of(F.col("text")))
    kept = F.when(F.col("_doomed").isNull(), F.col("_lines")).otherwise(
        F.filter(
            "_lines",
            lambda line: (F.length(_key(line)) < min_length) | ~F.array_contains(F.col("_doomed"), _hash(_key(line))),
        )
    )
    return marked.withColumn("_kept", kept).select(
        "doc_id",
        F.array_join("_kept", "\n").alias("text"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"),
    )
