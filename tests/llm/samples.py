"""Small documents made up for the tests, odd ones included."""

import random

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, langs=None, extra=False):
    """A documents table; with ``extra`` it has further columns whose names operators might use themselves."""
    rows = [
        (i, t, langs[i % len(langs)] if langs else "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, DOCS_SCHEMA)
    if extra:
        for name in ("keeper", "line", "words", "rule", "hash", "kept", "rate", "shard", "component_id"):
            df = df.selectExpr("*", f"'x' as {name}")
    return df


def prose(seed, n, vocabulary=3000):
    """Random made-up words, one sentence per line."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}x" for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


ODD = [None, "", " ", "\n\n", "word", "two words", "\t A\x0bB\x0cC\r\n", "ÄÖ ß é\u00a0x", "a a a a a a", "x" * 100_000, "no\u2028break"]
