"""Accuracy on held-out sentences of three languages made up from syllables, and odd texts."""

import random

import numpy as np

from churnkit.llm.language_id import ORDER, build_model, code_lengths, identify_languages, train_languages
from tests.llm.samples import ODD, documents

SYLLABLES = {"aa": ["the", "ing", "and", "er", "wh"], "bb": ["ión", "que", "ado", "la", "er"], "cc": ["sch", "ung", "ß", "ein", "er"]}


def sentence(language, seed, n=8):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    langs = [sorted(SYLLABLES)[i % 3] for i in range(300)]
    texts = [sentence(lang, i) for i, lang in enumerate(langs)]
    docs = documents(spark, texts + ODD + ["123 !?"], langs + [None] * (len(ODD) + 1), extra=True)
    model = train_languages(docs.where("doc_id < 150"))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert np.mean([got[i].lang_pred == langs[i] for i in range(150, 300)]) >= 0.98
    for i, text in enumerate([*ODD, "123 !?"]):
        assert (got[300 + i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_everything_is_unknown(spark):
    docs = documents(spark, ["abc", None], [None, None])
    got = identify_languages(docs, train_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * 2
    assert identify_languages(docs.limit(0), train_languages(docs.limit(0))).count() == 0


def test_probabilities_add_up_after_every_context():
    rng = np.random.default_rng(1)
    texts = rng.integers(0, 4, (2, 300)) * np.array([[1], [2]])
    grams = [[int.from_bytes(bytes(t[i : i + ORDER + 1].tolist()), "big") for i in range(300 - ORDER)] for t in texts]
    model = build_model(["a", "b"], np.repeat([0, 1], 300 - ORDER), np.concatenate(grams), np.ones(2 * (300 - ORDER), int))
    for context in {g >> 8 for g in sum(grams, [])} | {0x09090909, 0x09090901, 0x09010201}:
        lengths = code_lengths(model, (context << 8) + np.arange(256))
        assert np.allclose(np.exp2(-lengths.astype(float)).sum(0), 1, atol=1e-3)


def test_a_byte_after_a_long_context_has_its_share_there():
    # "abcde" three times and "abcdf" once: 4 counts and 2 kinds, so e gets 3 / 4 of what does not escape.
    grams = np.array([int.from_bytes(text.encode(), "big") for text in ("abcde", "abcdf")])
    model = build_model(["a"], np.zeros(2, int), grams, np.array([3, 1]))
    assert np.allclose(np.exp2(-code_lengths(model, grams)[:, 0]), [3 / 4 * 4 / 6, 1 / 4 * 4 / 6])
