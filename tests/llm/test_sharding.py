"""Shards: equal bytes, copies together, gapless slots."""

import zlib
from collections import defaultdict

import numpy as np

from churnkit.llm.sharding import _fill, _split, assign_shards
from tests.llm.samples import ODD, documents, prose


def check(rows, texts, shards, tolerance):
    assert len(rows) == len(texts)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(shards))
    mean = sum(sizes.values()) / shards
    assert max(abs(s - mean) for s in sizes.values()) <= tolerance * mean


def test_equal_bytes_and_copies_together(spark):
    texts = [prose(i % 1800, 10 + i % 37) for i in range(2400)] + ODD[:-3]
    docs = documents(spark, texts, ["en", "de", None, "fr"] * 700, extra=True)
    rows = assign_shards(docs, 7, ("size", "n_chars")).collect()
    check(rows, texts, 7, 0.02)
    shard_of = defaultdict(set)
    for r in rows:
        shard_of[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())


def test_copies_stay_together_by_size_and_language(spark):
    # 600 of the 1,800 texts occur twice, each pair with about half a per cent of a shard.
    texts = [prose(i % 1800, 10 + i % 1800 % 37) for i in range(2400)]
    rows = assign_shards(documents(spark, texts, ["en", "de", None, "fr"]), 7).collect()
    check(rows, texts, 7, 0.02)
    shard_of = {r.doc_id: r.shard for r in rows}
    assert [i for i in range(600) if shard_of[i] != shard_of[i + 1800]] == []


def test_a_huge_group_of_copies_is_split(spark):
    texts = ["the same text again and again"] * 3000 + [prose(i, 9) for i in range(1000)]
    check(assign_shards(documents(spark, texts), 8).collect(), texts, 8, 0.03)


def test_tiny_and_empty_tables(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    assert {r.doc_id for r in assign_shards(documents(spark, ["a", None]), 5).collect()} == {0, 1}


def test_copies_with_other_metadata_and_rows_without_id(spark):
    rows = [(i if i % 9 else None, prose(i % 150, 5 + i % 150 % 40), ["en", "de", None][i % 3]) for i in range(450)]
    docs = spark.createDataFrame([*rows, rows[1], rows[1]], "doc_id long, text string, lang string")
    got = assign_shards(docs, 6).collect()
    assert len(got) == 452
    shard_of = defaultdict(set)
    for r in got:
        shard_of[r.text_crc32].add(r.shard)
    assert len(shard_of) == 150 and all(len(s) == 1 for s in shard_of.values())


def test_cuts_equal_a_plain_weighted_median():
    rng = np.random.default_rng(2)
    for _ in range(10):
        weights = rng.integers(1, 5, 20_000).astype(float)
        places = np.column_stack([rng.permutation(20_000), np.zeros(20_000), np.zeros(20_000)]).astype(float)
        shard = _split(places, weights, 4)
        order = np.argsort(places[:, 0])
        assert (np.diff(shard[order]) >= 0).all()  # one dimension only: shards are stretches of it
        quarters = np.searchsorted(np.cumsum(weights[order]), weights.sum() * np.arange(1, 4) / 4)
        assert np.abs(np.flatnonzero(np.diff(shard[order])) - quarters).max() <= 60


def test_a_heavy_text_is_evened_out_by_others():
    weights = np.array([10.0] * 50 + [400.0] + [10.0] * 50)
    left = _fill(weights, weights.sum() / 2, 5)
    assert abs(weights[left].sum() - weights.sum() / 2) <= 5
