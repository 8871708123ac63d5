"""Text counts against a plain count, and the guarantee of the certified cut-offs."""

import re

from churnkit.llm.quality_rules import binomial_tail, judge_quality
from tests.llm.samples import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines, seen, repeats = [x for x in text.split("\n") if WORD.search(x)], set(), 0
    for line in lines:
        repeats += line in seen
        seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = {w: windows.count(w) for w in set(windows)}
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered), failed


def test_counts_match_plain_counts(spark):
    texts = [*ODD, prose(1, 300), prose(2, 200, 6), prose(3, 60) + "\n" + prose(3, 60), "# a | b\n# a | b\n\n\n#", "a b c a b c d " * 9]
    labels = spark.createDataFrame([(0, 1), (1, None), (2, 0)], "doc_id long, quality int")
    got = judge_quality(documents(spark, texts, extra=True), labels).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (*row[1:6][:1], row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == plain_counts(texts[row.doc_id]), row
        assert not (row.base_failed and row.kept)


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    good = [prose(i, 80) for i in range(600)]
    junk = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(40)]
    docs = documents(spark, good + junk)
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(620)], "doc_id long, quality int")
    # With 5% allowed loss, 600 good labels suffice to certify strict cut-offs.
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels, max_loss=0.05).collect()}
    assert all(kept[i] for i in range(600))
    assert not any(kept[i] for i in range(600, 640))


def test_default_loss_rejects_junk_in_large_and_small_languages(spark):
    good = [prose(i, 80) for i in range(900)]
    junk = [" ".join(w + "#" for w in prose(i, 80).split()) for i in range(60)]
    # Two languages of 750 and 150 good documents; only the first can be certified by itself.
    docs = documents(spark, good + junk, ["en", "en", "en", "en", "en", "es"])
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(930)], "doc_id long, quality int")
    rows = judge_quality(docs, labels).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(900))


def test_few_labels_reject_nothing_and_empty_tables_work(spark):
    docs, labels = documents(spark, [prose(1, 80) + " ### ### ###"] * 3), spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert all(r.kept for r in judge_quality(docs, labels).collect())
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_binomial_tail():
    assert abs(binomial_tail(0, 10, 0.5) - 0.5**10) < 1e-12
    assert abs(binomial_tail(10, 10, 0.3) - 1) < 1e-9
