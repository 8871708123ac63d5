"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from churnkit.llm import near_dedup
from churnkit.llm.near_dedup import link_near_duplicates
from tests.llm.samples import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(texts, length):
    sets = []
    for text in texts:
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def edited(text, edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_matches_comparison_of_all_pairs(spark, monkeypatch):
    base, chain = prose(1, 150), prose(2, 120)
    texts = [*ODD, "two words", "TWO  words", *[prose(i, 60) for i in range(10, 20)], base.upper(), base, *[base] * 5]
    texts += [edited(base, i % 14, i) for i in range(60)]
    for i in range(12):  # each text is close to the next one, but not to those further on
        chain = edited(chain, 5, 100 + i)
        texts.append(chain)
    want = plain_groups(texts, 2)
    docs = documents(spark, texts, extra=True)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_duplicates(docs, 2).collect()}
    assert got == want
    monkeypatch.setattr(near_dedup, "BLOCK", 16)  # large buckets are compared block by block
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_duplicates(docs, 2).collect()}
    assert got == want


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [prose(1, 50)] * 4).selectExpr("nullif(doc_id, 3) doc_id", "text")
    got = sorted((r.doc_id is None, r.doc_id, r.component_id, r.kept) for r in link_near_duplicates(docs.union(docs.where("doc_id = 0"))).collect())
    assert [g[1:] for g in got] == [(0, 0, True), (0, 0, True), (1, 0, False), (2, 0, False), (None, None, True)]
    assert link_near_duplicates(docs.limit(0)).count() == 0
