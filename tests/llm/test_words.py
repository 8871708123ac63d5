"""Word hashes against plain splitting."""

import re

import numpy as np
import pyarrow as pa

from churnkit.llm.words import ALPHANUMERIC, BY_SPACE, Lookup, hash_words, text_pieces
from tests.llm.samples import ODD, prose


def test_equal_words_have_equal_hashes():
    texts = [*ODD, prose(1, 500), "", "A", prose(2, 100).upper(), "", None]
    column = pa.chunked_array([pa.array([*texts, "x"])[1:-1], pa.array(["last one"])])
    texts = [*texts[1:], "last one"]
    for table, pattern in ((BY_SPACE, rb"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, rb"[A-Za-z0-9\x80-\xff]+")):
        hashes, row = {}, 0
        for max_bytes in (1, 500, 1 << 21):
            row = 0
            for piece in text_pieces(column, max_bytes):
                words = hash_words(piece, table)
                assert piece.first_row == row
                for i in range(len(piece.offsets) - 1):
                    plain = re.findall(pattern, (texts[row] or "").encode().lower())
                    found = words.hashes[words.bounds[i] : words.bounds[i + 1]].tolist()
                    assert len(found) == len(plain)
                    for word, value in zip(plain, found, strict=True):
                        assert hashes.setdefault(word, value) == value
                    row += 1
            assert row == len(texts)
        assert len(set(hashes.values())) == len(hashes)


def test_lookup():
    terms = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    terms = np.unique(np.concatenate([terms, terms[:50] + np.uint64(1)]))
    other = terms + np.uint64(7)
    got = Lookup(terms).numbers(np.concatenate([terms, other]))
    assert (got[: len(terms)] == np.arange(len(terms))).all()
    assert (got[len(terms) :] == -1).all()
    assert (Lookup(terms[:0]).numbers(terms) == -1).all()
