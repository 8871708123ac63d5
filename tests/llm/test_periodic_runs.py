"""Periodic runs against a search of every period, and the text without their repeats."""

import random

import numpy as np

from churnkit.llm.periodic_runs import find_periodic_runs, find_runs
from tests.llm.samples import ODD, documents, prose


def plain_runs(words):
    """``(start, length, period)`` of every run, by comparing the words with themselves shifted by each period."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive(rng):
    """Made-up words with nested repeats."""
    words, size, names = [], rng.randrange(300), rng.choice([1, 2, 3, 50])
    while len(words) < size:
        words += [rng.randrange(names) for _ in range(rng.randrange(1, 40))] * rng.choice([1, 2, 3, 9])
        if rng.random() < 0.3:
            words += words[-60:]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    for _ in range(100):
        rows = [repetitive(rng) for _ in range(rng.randrange(1, 6))]
        bounds = np.cumsum([0, *map(len, rows)])
        start, end, period = find_runs(np.array(sum(rows, []), np.int64), bounds)
        row = np.searchsorted(bounds, start, "right") - 1
        found = [[] for _ in rows]
        for r, a, b, p in zip(row, start, end, period, strict=True):
            found[r].append((a - bounds[r], b - a, p))
        assert found == [plain_runs(words) for words in rows]


def test_documents_keep_the_first_period(spark):
    rng = random.Random(6)
    texts = [*ODD, prose(3, 300), prose(3, 300) + " tail tail", "again  and\tagain " * 40, "x " * 23, "x " * 24]
    texts += [" ".join(f"w{w}" for w in repetitive(rng)) for _ in range(20)]
    got = {r.doc_id: r for r in find_periodic_runs(documents(spark, texts, extra=True)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
        runs = plain_runs(words)
        repeats = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert got[i].n_words == len(words)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "b"), (1, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.runs)) for r in find_periodic_runs(docs).collect()) == [(0, 1), (1, 0), (1, 0)]
    assert find_periodic_runs(docs.limit(0)).count() == 0
