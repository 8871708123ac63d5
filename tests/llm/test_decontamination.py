"""Benchmark items planted in documents, whole, reworded or not at all."""

import random

from churnkit.llm.decontamination import common_words, find_benchmark_leaks
from tests.llm.samples import ODD, documents, prose


def sentence_item(seed):
    words = prose(seed, 40).replace(".", "").split()
    return " ".join(words[:30]) + ". " + " ".join(words[30:]) + "."


def reworded(item, seed):
    """Two fifths of the words before the answer are replaced."""
    question, answer = item.rstrip(".").split(". ")
    rng, words = random.Random(seed), question.split()
    for i in rng.sample(range(len(words)), 12):
        words[i] = f"other{i}"
    return " ".join(words) + ". " + answer


def test_copies_and_paraphrases_are_found_and_clean_documents_are_not(spark):
    items = [sentence_item(100 + i) for i in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    texts = [f"{prose(i, 200 + i)}\n{items[i].upper()}\n{prose(i + 500, 100)}" for i in range(20)]
    texts += [f"{prose(i, 90)} {reworded(items[i], i)} {prose(i + 300, 90)}" for i in range(20, 30)]
    texts += [prose(i, 300) for i in range(2000, 2050)] + [items[0]] + ODD
    hits = find_benchmark_leaks(documents(spark, texts, extra=True), benchmark).collect()
    found = {(r.doc_id, r.item_id): r.kind for r in hits}
    assert found == {**{(i, i): "copy" for i in range(20)}, **{(i, i): "paraphrase" for i in range(20, 30)}, (80, 0): "copy"}


def test_case_of_accented_letters_does_not_count(spark):
    items = [sentence_item(i).replace("w", accent) for i, accent in enumerate(["é", "ñ", "ü", "ß"])]
    texts = [f"{prose(i + 50, 80)}\n{item.upper()}\n{prose(i + 90, 80)}" for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    hits = find_benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.kind) for r in hits} == {(i, i, "copy") for i in range(4)}


def test_empty_tables(spark):
    docs, benchmark = documents(spark, ["a b c"]), spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert find_benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_common_words():
    import numpy as np

    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(1, 90)), rng.integers(0, 6, rng.integers(0, 120))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
        assert common_words(a, b) == table[-1][-1]
