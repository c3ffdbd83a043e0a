"""A text quality classifier on learned subword vectors.

Every word, pair of neighbouring words and run of three characters is hashed to one
of ``BUCKETS`` vectors. A document is the average of its vectors, and a
softmax of that average gives its class. Vectors and softmax are trained
together by stochastic gradient descent on labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labels import held_out, training_sample
from .tables import packed, read, unpacked
from .words import EXACT, NOT_SPACE, by_parts, mix, run_hashes, runs, text_bytes

BUCKETS = 1 << 16
WIDTH, EPOCHS, RATE = 8, 8, 0.5
#: Labelled documents that the model is trained on, at most.
SAMPLE = 4_000


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of all texts, and the text that it belongs to, in runs of one kind."""
    data, offsets = text_bytes(texts)
    at, to = runs(NOT_SPACE[data], offsets)
    words = run_hashes(data, at, to, EXACT)
    first = np.searchsorted(at, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    # The difference makes one feature of all words that follow themselves.
    pairs = mix(words[1:] - words[:-1] + np.uint64(7))
    inner = owner[1:] == owner[:-1] if len(owner) else np.zeros(0, bool)
    # Bytes 128 to 191 continue a character.
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    source = np.searchsorted(offsets, chars, side="right") - 1
    ends = np.append(chars[3:], len(data))[: max(0, len(chars) - 2)]
    runs3 = run_hashes(data, chars[: len(ends)], ends, EXACT)
    whole = source[: len(ends)] == source[2:]
    mask = np.uint64(BUCKETS - 1)
    buckets = np.concatenate([(x & mask).astype(np.int32) for x in (words, pairs[inner], runs3[whole])])
    return buckets, np.concatenate([owner, owner[1:][inner], source[: len(ends)][whole]])


def _arrow(work, kind: str):
    def run(texts: pa.Array) -> pa.Array:
        return by_parts(texts, work)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, kind)


def _counts(texts: pa.Array) -> pa.Array:
    """Of each text the share of each bucket that it has: bucket numbers, then shares."""
    buckets, owner = _hashed(texts)
    order = np.argsort(owner, kind="stable")
    buckets, ends = buckets[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        found, n = np.unique(buckets[a:b], return_counts=True)
        out.append(np.concatenate([found, n / max(b - a, 1)]).astype(np.float32))
    return pa.array(out, pa.list_(pa.float32()))


def train(sample: DataFrame, seed: int = 1) -> np.ndarray:
    """What each bucket adds to the log odds of label 1, and last the constant.

    ``sample`` (``text``, ``label``) is collected as packed feature counts, so it must
    be bounded. Averages and the softmax of two classes are linear in the
    vectors, so only each vector's product with the difference of the class
    weights is kept.
    """
    table = sample.select(F.col("label").cast("int"), _arrow(_counts, "array<float>")("text").alias("x")).toArrow()
    docs = []
    for labels, counts in zip(table["label"].chunks, table["x"].chunks):
        # Views of what was collected: no number is copied.
        values, ends = counts.values.to_numpy(), counts.offsets.to_numpy()
        docs += [(*np.split(values[a:b], 2), label) for a, b, label in zip(ends[:-1], ends[1:], labels.to_pylist())]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    classes, constant = np.zeros((2, WIDTH), np.float32), np.zeros(2, np.float32)
    steps, step = max(1, EPOCHS * len(docs)), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(docs)):
            found, share, label = docs[k]
            found = found.astype(np.int64)
            rate = RATE * (1 - step / steps)
            step += 1
            mean = share @ vectors[found]
            odds = classes @ mean + constant
            wrong = np.exp(odds - odds.max())
            wrong = wrong / wrong.sum()
            wrong[label] -= 1
            change = wrong @ classes
            classes -= rate * np.outer(wrong, mean)
            constant -= rate * wrong
            vectors[found] -= (rate * 50) * np.outer(share, change)
    return np.append(vectors @ (classes[1] - classes[0]), constant[1] - constant[0]).astype(np.float32)


def quality(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1; that of the constant alone for null and empty texts."""
    def score(texts: pa.Array) -> pa.Array:
        buckets, owner = _hashed(texts)
        n = np.bincount(owner, minlength=len(texts))
        total = np.bincount(owner, weights[buckets], minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-(total / np.maximum(n, 1) + float(weights[-1])))), pa.float64())

    return _arrow(score, "double")(text)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Documents with ``score``, the probability that ``text`` is of good quality.

    Null and empty texts have the score of a text without features. Repeated
    rows stay, with the same score; a column ``score`` of the input is replaced.
    """
    rows = packed(docs, quality=quality(F.col("text"), weights))
    return unpacked(rows, docs.columns, score=F.col("quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it was held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    sample = training_sample(docs, read(spark, folder, "labels"), "quality", SAMPLE)
    return score_quality(docs, train(sample)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
