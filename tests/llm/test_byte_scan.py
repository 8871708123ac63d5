"""Word spans, counts and equal words against Python's own strings."""

import re

import numpy as np
import pyarrow as pa

from churnkit.llm.byte_scan import CAPITAL, CODE_POINT, SYMBOL, WordTable, count_emitted, scan, transducer
from churnkit.llm.words import text_pieces
from tests.llm.samples import ODD, prose

LONG = "y" * 70
TEXTS = [*ODD, prose(4, 200), "AÄ a$ #", f"{LONG}a {LONG}b {LONG}a {LONG}", "abcdefgh abcdefghi abcdefgh", "é" * 40 + " " + "é" * 40]


def test_scan_equals_string_operations():
    table, row = transducer(b"#$"), 0
    for texts in text_pieces(pa.array(TEXTS), 300):
        found = scan(texts, table)
        counts = [count_emitted(found, flag, texts.offsets) for flag in (CODE_POINT, CAPITAL, SYMBOL)]
        same = WordTable(texts.data, found.starts, found.ends).first_equal()
        for i in range(len(texts.offsets) - 1):
            text = TEXTS[row] or ""
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            spans = range(found.bounds[i], found.bounds[i + 1])
            assert [texts.data[found.starts[w] : found.ends[w]].tobytes().decode() for w in spans] == words
            assert len({same[w] for w in spans}) == len(set(words))
            assert [c[i] for c in counts] == [len(text), len(re.findall("[A-Z]", text)), len(re.findall("[#$]", text))]
            row += 1
    assert row == len(TEXTS)


def test_words_with_equal_hashes_are_told_apart():
    data = np.frombuffer(b"ab cd ab", np.uint8)
    table = WordTable(data, np.array([0, 3, 6]), np.array([2, 5, 8]))
    table.hashes[:] = 1
    same = table.first_equal()
    assert same[0] == same[2] != same[1]
    assert len(set(table.first_equal(np.array([0, 0, 1])))) == 3
