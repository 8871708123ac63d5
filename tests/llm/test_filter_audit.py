"""Filters applied one after the other in every order, in plain Python."""

import itertools
import re

from churnkit.llm.filter_audit import audit_filters
from tests.llm.samples import ODD, documents, prose

TEXTS = [*ODD, "", prose(1, 250), prose(1, 250), prose(2, 250), "word " * 300, "WORD $ " * 150, "Aa " * 210, prose(2, 250) + " #", "word"]
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(rows):
    """The letters of the filters that each row fails."""
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$&%*|]", text)),
            "E": doc_id > first[text],
        }
        yield {letter for letter, failed in fails.items() if failed}


def plain_audit(rows, good, toxic):
    out, total = {}, {}
    documents = [(row[0], row[2] or "", fails) for row, fails in zip(rows, failures(rows), strict=True)]
    for part in {p for _, p, _ in documents}:
        here = [(i, fails) for i, p, fails in documents if p == part]
        for order in itertools.permutations("ABCDE"):
            left = here
            for step, letter in enumerate(order):
                removed = [i for i, fails in left if letter in fails]
                left = [(i, fails) for i, fails in left if letter not in fails]
                failing = sum(letter in fails for _, fails in here)
                alone = sum(fails == {letter} for _, fails in here)
                lost = [sum(i in some for i in removed) for some in (good, toxic)]
                out[part, "".join(order), step + 1] = [len(left), len(removed), failing - len(removed), alone, *lost]
                total[part, letter] = total.get((part, letter), 0) + len(removed)
    return {(p, o, s): (*row, total[p, o[s - 1]]) for (p, o, s), row in out.items()}


def test_audit_equals_filtering_in_every_order(spark):
    docs = documents(spark, TEXTS, ["en", "de", None], extra=True)
    docs = docs.union(docs.where("doc_id in (3, 13)"))  # repeated rows
    rows = [tuple(r) for r in docs.collect()]
    labels = [(i, int(i % 3 > 0) if i % 5 else None, int(i % 4 == 0)) for i in range(0, len(TEXTS), 2)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    got = audit_filters(docs, spark.createDataFrame([*labels, labels[0], (None, 1, 1)], "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in got} == plain_audit(rows, good, toxic)
    assert len(got) == 3 * 600


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (5, "a", "en"), (None, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept) == (1, 2)
    assert audit_filters(docs.limit(0), labels).count() == 0
