"""Working on a large batch of texts takes little more memory than on a small one."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from rankscope.llm import ngram_join, toxicity, words


def scored(batch: pa.RecordBatch) -> None:
    lexicon = toxicity.Lexicon(["stupid", "others"])
    words.by_parts(batch.column(1), lambda part: toxicity._features(part, lexicon))


def described(batch: pa.RecordBatch) -> None:
    for _ in ngram_join._describe(iter([batch]), 5, 80):
        pass


@pytest.mark.parametrize("work", [scored, described])
def test_arrays_stay_small(work):
    texts = [" ".join(f"others{k * n % 9973}" for n in range(100)) for k in range(4000)]
    batch = pa.record_batch([pa.array(range(4000)), pa.array(texts), pa.array(range(4000))], names=["doc_id", "text", "text_hash"])
    tracemalloc.start()
    try:
        work(batch)
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("work", [ngram_join.linked_groups, toxicity.ToxicityModel({"stupid": 1.0}, [0.0] * 6).score])
def test_python_gets_a_few_megabytes_at_once(spark, work):
    session = spark.newSession()
    work(session.createDataFrame([(1, "made up")], "doc_id long, text string"))
    sizes = lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches)
    texts = session.range(0, 8000, 1, 1).select(F.repeat(F.lit("word "), F.lit(1000)).alias("text"))
    assert max(r["size"] for r in texts.mapInArrow(sizes, "size long").collect()) < 6 << 20


def test_near_copies_that_miss_each_other_form_few_pairs(spark, monkeypatch):
    rnd, rows, settled = random.Random(1), [], []
    for k in range(1000):  # one text made up for the test, each copy with one to three words of its own
        own = rnd.sample(range(200), rnd.choice([1, 2, 3, 3, 3]))
        rows.append((k, " ".join(f"own{k}" if i in own else f"word{i}" for i in range(200))))
    settle = ngram_join.settled
    monkeypatch.setattr(ngram_join, "settled", lambda df: settled.append(settle(df)) or settled[-1])
    groups = ngram_join.linked_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in groups.collect()} == {0}
    assert max(df.count() for df in settled) < 5 * len(rows)
