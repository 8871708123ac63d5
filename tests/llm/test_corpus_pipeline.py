"""The stages together: each keeps its columns, and the tokens of what is left are written."""

import os

import pytest

import corpus_pipeline

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_stages(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    columns, count = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, FOLDER), "stage")
        assert docs.dtypes == columns
        assert 0 < docs.count() <= count
        count = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, FOLDER).count() == count
