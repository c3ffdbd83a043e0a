"""Classifiers on made-up labelled texts, and the lexicon against plain edit distances."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from rankscope.llm import quality_model, toxicity


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_every_term_within_one_edit():
    terms = ["scum", "idiot", "stupid", "worthless", "dégoûtant"]
    draw = random.Random(1)
    words = terms + ["scam", "table", "idle"]
    for term in terms:
        for _ in range(60):
            k = draw.randrange(len(term) + 1)
            words.append(term[:k] + draw.choice(["", "x", "e"]) + term[k + draw.choice([0, 1]) :])
    got = toxicity._features(pa.array(words), toxicity.Lexicon(terms)).to_pylist()
    for word, counts in zip(words, got):
        near = min(distance(word, t) if len(t) >= toxicity.FUZZY_FROM else 2 * (word != t) for t in terms)
        assert (counts[0] > 0, counts[2] > 0) == (near == 0, near == 1), word


def test_capitals_of_every_alphabet_and_short_terms_are_found():
    lexicon = toxicity.Lexicon(["идиот", "ass", "x"])
    words = ["ИДИОТ", "Идиот", "ASS", "as", "X", "y", "идиоты", ""]
    got = toxicity._features(pa.array(words), lexicon).to_pylist()
    assert [(c[0] > 0, c[2] > 0) for c in got] == [(True, False)] * 3 + [(False, False), (True, False), (False, False), (False, True), (False, False)]


def test_quotation_is_told_from_abuse():
    plain, quoted = toxicity._features(pa.array(["you are an idiot", 'they wrote "what an idiot" once']),
                                       toxicity.Lexicon(["idiot"])).to_pylist()
    assert plain[0] > 0 == plain[1] and quoted[1] > 0 == quoted[0]


def labelled(spark, good: str, bad: str):
    """Texts of random words; those with label 1 also hold words of their own."""
    draw = random.Random(2)
    own = {0: bad.split(), 1: good.split()}
    rows = [(" ".join(draw.choices("red green blue house river stone".split(), k=30) + draw.choices(own[k % 2], k=6)), k % 2)
            for k in range(400)]
    return spark.createDataFrame(rows, "text string, label int")


def test_quality_model_learns_the_words_of_each_class(spark):
    weights = quality_model.train(labelled(spark, "therefore moreover evidence", "click subscribe buy"))
    odd = [("evidence moreover the river",), ("buy click the river",), (None,), ("",)]
    good, bad, null, empty = [r.score for r in quality_model.score_quality(
        spark.createDataFrame(odd, "text string"), weights).collect()]
    assert good > 0.5 > bad and null == empty and 0 < null < 1


def test_toxicity_model_learns_its_lexicon(spark):
    model = toxicity.ToxicityModel.fit(labelled(spark, "wretch scoundrel", "kind polite"))
    odd = [("what a scoundrel, what a wretch",), ("a polite river",), (None,), ("",)]
    toxic, clean, null, empty = [r.score for r in model.score(spark.createDataFrame(odd, "text string")).collect()]
    assert toxic > 0.5 > clean and clean == null == empty


def test_toxic_terms_of_a_rare_language_are_learned(spark):
    # made-up words: 5 of 205 toxic texts are in a second language
    rare = [(f"rojo verde {words} casa", label) for words, label in [("malvado cruel bobo", 1), ("amable bueno", 0)] for _ in range(5)]
    sample = labelled(spark, "wretch scoundrel", "kind polite").unionAll(spark.createDataFrame(rare, "text string, label int"))
    model = toxicity.ToxicityModel.fit(sample)
    texts = [("una casa bobo malvado cruel",), ("una casa amable",), ("un malvado en la casa",)]
    toxic, clean, weak = [r.score for r in model.score(spark.createDataFrame(texts, "text string")).collect()]
    assert {"malvado", "cruel", "bobo"} <= set(model.terms) and toxic > 0.5 > weak > clean


def test_models_without_labels_still_score(spark):
    none = spark.createDataFrame([], "text string, label int")
    texts = spark.createDataFrame([("any text",)], "text string")
    assert toxicity.ToxicityModel.fit(none).score(texts).first().score < 0.5
    assert 0 <= quality_model.score_quality(texts, quality_model.train(none)).first().score <= 1


@pytest.mark.parametrize("labels", [[], [(k, 1, 0) for k in range(9)]], ids=["none", "none-toxic"])
def test_all_documents_stay_if_no_term_was_learned(spark, tmp_path, labels):
    docs = spark.createDataFrame([(k, f"text number {k}", "en") for k in range(9)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 9
    assert {r.predicted for r in toxicity.toxicity_scores(spark, str(tmp_path)).collect()} == {0}
