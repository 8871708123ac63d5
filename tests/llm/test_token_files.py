"""Token files: exact round trip, selective reading and detection of damage."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnkit.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import ODD, documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs a tokenizer file")

TEXTS = [
    *ODD, prose(1, 400), " leading", "trailing ", "double  space", "a \n b\n c", "a\n\n b", "tab \tx", "it's we'll 'tis  '", "12 345,6 ½",
    "a  b", "a  b", "<|endoftext|> a <|endoftext|>b", "🙂 é́ 漢字 かな", "a\x85 b", "same same same", prose(1, 400), "　 x",
]


def test_round_trip_equals_the_tokenizer(spark):
    files = write_token_files(documents(spark, TEXTS, extra=True), PATH)
    tokenizer, start = Tokenizer.from_file(PATH), 0
    got = {r.doc_id: r for r in read_token_files(files).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want, repr(text)
        assert got[i].start == start
        start += len(want)
    some = read_token_files(files, [3, 20]).collect()
    assert {(r.doc_id, r.start, bytes(r.ids)) for r in some} == {(i, got[i].start, bytes(got[i].ids)) for i in (3, 20)}


def test_damage_is_detected(spark):
    files = write_token_files(documents(spark, [prose(i, 50) for i in range(3)]), PATH)
    path = files.first()["path"]
    with open(path, "r+b") as file:
        file.seek(40)
        byte = file.read(1)[0]
        file.seek(40)
        file.write(bytes([byte ^ 0xFF]))
    with pytest.raises(Exception, match="damaged|Zstd|zstd|decompress"):
        read_token_files(files).collect()


def test_rows_without_id_and_empty_table(spark):
    docs = documents(spark, ["a", "b"]).selectExpr("nullif(doc_id, 1) doc_id", "text")
    assert sorted((r.doc_id is None, r.start) for r in read_token_files(write_token_files(docs, PATH)).collect()) == [(False, 2), (True, 0)]
    assert read_token_files(write_token_files(docs.limit(0), PATH)).count() == 0
