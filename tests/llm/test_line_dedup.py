"""Repeated lines against a plain count over all documents."""

from collections import defaultdict

from churnkit.llm.line_dedup import drop_repeated_lines
from tests.llm.samples import ODD, documents, prose

SPACES = " \t\n\x0b\f\r"
LINE = "this line is made up and long enough to be counted"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain(texts):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key := lower(line.strip(SPACES))) >= 40:
                holders[key].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(lower(x.strip(SPACES)), ())) < 5 or i == max(h)]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_plain_count(spark):
    texts = list(ODD)
    texts += [f"{LINE}\n{prose(i, 30)}\n\t{LINE.upper()} \n{LINE} ä" for i in range(30)]
    texts += [prose(99, 50)] * 4 + [prose(98, 50)] * 5 + ["É" * 40, "é" * 40] * 3
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(documents(spark, texts, extra=True)).collect()}
    assert got == plain(texts)


def test_result_does_not_depend_on_batches(spark):
    texts = [f"{LINE} {i % 7} {'x' * (i % 3)}\n{prose(i, 5)}" for i in range(120)]
    for batches, fanout in ((1, 3), (7, 2)):
        got = drop_repeated_lines(documents(spark, texts), batches=batches, fanout=fanout).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == plain(texts)


def test_rows_without_id_and_empty_table(spark):
    docs = documents(spark, [LINE] * 6).selectExpr("nullif(doc_id, 5) doc_id", "text")
    got = {r.doc_id: r.n_dropped for r in drop_repeated_lines(docs).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 1, 4: 0, None: 0}
    assert drop_repeated_lines(docs.limit(0)).count() == 0
