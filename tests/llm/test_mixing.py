"""Mixing: expected tokens reach their targets on labelled documents made up for the test."""

import random

from pyspark.sql import functions as F

from churnkit.llm.mixing import mix_documents
from tests.llm.samples import ODD, documents, prose


def corpus():
    """Three kinds of documents: plain prose, prose with a telling word, and prose full of symbols."""
    texts, kinds = [], []
    for i in range(900):
        kind, text = ("plain", "marked", "noisy")[i % 3], prose(i, 60, 300)
        if kind == "marked":
            words = text.split()
            words[random.Random(i).randrange(60)] = ("telltale", "giveaway")[i % 2]
            text = " ".join(words)
        texts.append(text if kind != "noisy" else text.replace(" ", " ### "))
        kinds.append(kind)
    return texts, kinds


def test_targets_are_met(spark):
    texts, kinds = corpus()
    docs = documents(spark, texts + ODD, extra=True)
    examples = spark.createDataFrame([(i, k) for i, k in enumerate(kinds) if i < 600] + [(None, "plain"), (700, None)], "doc_id long, domain string")
    rows = mix_documents(docs, examples, {"plain": 0.75, "noisy": 0.25}).collect()
    assert len(rows) == len(texts) + len(ODD)
    expected = dict.fromkeys(("plain", "marked", "noisy"), 0.0)
    for r in rows:
        assert 0 <= r.rate <= 1
        if r.doc_id < 900:
            expected[kinds[r.doc_id]] += r.tokens * r.rate
    total = sum(expected.values())
    assert abs(expected["plain"] / total - 0.75) < 0.05
    assert abs(expected["noisy"] / total - 0.25) < 0.05
    assert expected["marked"] / total < 0.03
    assert sum(r.kept for r in rows if r.doc_id < 900 and kinds[r.doc_id] == "plain") >= 290


def test_scarce_and_absent_domains_cost_no_other_documents(spark):
    texts, kinds = corpus()
    docs = documents(spark, texts)
    examples = spark.createDataFrame([*enumerate(kinds)], "doc_id long, domain string").where("domain != 'marked'")
    plain = {i for i, kind in enumerate(kinds) if kind == "plain"}
    for noisy in (0, 3):
        some = docs.where(F.col("doc_id").isin(*plain, *[i for i, kind in enumerate(kinds) if kind == "noisy"][:noisy]))
        rows = mix_documents(some, examples, {"plain": 0.9, "noisy": 0.1}).collect()
        assert len(rows) == len(plain) + noisy
        assert sum(r.rate for r in rows if r.doc_id in plain) > 0.99 * len(plain)


def test_without_examples_everything_stays(spark):
    docs, none = documents(spark, ["a", None]), spark.createDataFrame([], "doc_id long, domain string")
    assert [r.kept for r in mix_documents(docs, none, {"a": 1.0}).collect()] == [True, True]
    assert mix_documents(docs.limit(0), none, {}).count() == 0
