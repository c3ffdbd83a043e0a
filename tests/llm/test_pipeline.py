"""The whole pipeline on a small corpus that is made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from rankscope.session import work_dir

ITEM = "A farmer walks 12 km to the market of Lyon with 30 eggs and sells 18 of them before noon; how many eggs does he carry home?"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents of random words; ids from 1000 copies, 2000 leaks, 3000 toxic ones, 4000 odd ones."""
    draw, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    words = [f"word{k}" for k in range(500)]
    text = lambda n=60: " ".join(draw.choices(words, k=n))
    docs = [(k, text()) for k in range(200)]
    docs += [(1000 + k, docs[k][1] + (" more" if k % 2 else "")) for k in range(20)]
    docs += [(2000 + k, f"{text(30)} {ITEM.replace('30', str(40 + k))} {text(30)}") for k in range(5)]
    toxic = [(3000 + k, f"{text(30)} you wretch {text(5)} scoundrel {text(5)}") for k in range(40)]
    docs += [*toxic, (4000, None), (4001, ""), (4002, "word1")]
    rows = [(i, t, "en", "big" if i % 3 else None, len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(3000 <= i < 4000)) for i, _ in docs], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_its_own_and_nothing_else(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, ids = docs.columns, lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path, before = f"{work_dir(spark, 'test-pipeline')}/{name}", ids(docs)
        stage(spark, docs, corpus).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and docs.count() == len(ids(docs))
        gone.append(before - ids(docs))
    assert gone == [set(range(3000, 3040)), set(range(1000, 1020)), set(range(2000, 2005)), set()]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_the_last_stage_writes_all_that_is_left(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in rows} == {*range(200), 4000, 4001, 4002}
    assert all(r.n_tokens >= 1 for r in rows)
