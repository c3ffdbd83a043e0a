"""Rank all documents for each query, exactly, and skip those that can't be among the best.

Documents are indexed in segments. A segment holds the postings of every term
that a query has, with the most that the term adds to any score (its maximum
impact), and for each pair of terms that a query holds side by side the list
of documents with both, with the most that they add together. The most that a
pair can add is often less than the sum of what its terms can, so fewer
documents need a look once ten good ones are known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankscope.session import work_dir

from .tables import read
from .words import CASELESS, by_parts, run_hashes, runs, text_bytes

#: Documents returned for each query.
BEST = 10
#: Documents and postings of a segment, about, and queries that are searched for at once.
SEGMENT, POSTINGS, QUERIES = 1 << 15, 1 << 22, 2_000

#: Bytes of terms: ASCII letters and digits, and all of characters beyond ASCII.
_TERM = np.zeros(256, bool)
_TERM[list(range(48, 58)) + list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term of all texts, A-Z as a-z, and the index of each text's first one."""
    data, offsets = text_bytes(texts)
    at, to = runs(_TERM[data], offsets)
    return run_hashes(data, at, to, CASELESS), np.searchsorted(at, offsets)


def query_terms(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted hashes of all terms of the queries, and the numbers of each query's terms, once each."""
    hashes, first = _terms(pa.array(texts, pa.string()))
    vocabulary = np.unique(hashes)
    return vocabulary, [np.unique(np.searchsorted(vocabulary, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: its number of terms ``n``, and how often it has each term of the vocabulary."""
    def count(texts: pa.Array) -> pa.Array:
        hashes, first = _terms(texts)
        at = np.searchsorted(vocabulary, hashes)
        known = at < len(vocabulary)
        known[known] = vocabulary[at[known]] == hashes[known]
        owner = np.repeat(np.arange(len(texts)), np.diff(first))[known]
        found, times = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
        ends = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(first), pa.int64()),
             pa.ListArray.from_arrays(ends, pa.array(found % max(1, len(vocabulary)), pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["n", "terms", "times"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = by_parts(batch.column(1), count)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.flatten()], ["doc_id", "n", "terms", "times"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(work, "doc_id long, n long, terms array<int>, times array<int>"))


class Weights:
    """What a term adds to the score of a document, from counts over all documents."""

    def __init__(self, found: DataFrame, size: int):
        """``found`` has ``postings`` of a vocabulary of ``size`` terms."""
        total = found.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
        self.docs, self.terms = total.docs, total.terms or 0
        holders = np.zeros(size, np.int64)
        for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[r.term] = r["count"]
        self.weights = np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    def impacts(self, n: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Of each posting, from the length of its document, its term and how often it occurs."""
        length = 10 + 90 * n * self.docs // self.terms
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))


class Segment:
    """Postings of some documents by term, and the lists of documents that hold both terms of a pair."""

    def __init__(self, doc_ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int,
                 pairs: set[tuple[int, int]]):
        self.doc_ids = doc_ids
        order = np.argsort(terms, kind="stable")
        ends = np.searchsorted(terms[order], np.arange(size + 1))
        self.docs = [owner[order[a:b]] for a, b in zip(ends[:-1], ends[1:])]
        self.impacts = [impacts[order[a:b]] for a, b in zip(ends[:-1], ends[1:])]
        self.most = np.array([i.max(initial=0) for i in self.impacts], np.int64)
        #: The most that both terms of a pair add to a score together.
        self.joint = {pair: self._joint(*pair) for pair in pairs}

    def _joint(self, a: int, b: int) -> int:
        _, at_a, at_b = np.intersect1d(self.docs[a], self.docs[b], assume_unique=True, return_indices=True)
        return int((self.impacts[a][at_a] + self.impacts[b][at_b]).max(initial=0))

    def bound(self, unit: tuple[int, ...]) -> int:
        """The most that a term, or a pair of them, adds to the score of any document here."""
        return int(max(self.most[list(unit)].max(), self.joint.get(unit, 0)))

    def search(self, units: list[tuple[int, ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that can be among the best, given that a score below ``least`` can't be.

        Terms that can add most come first. Once the others can't lift a new
        document to ``least``, only the documents found so far are looked at.
        """
        bounds = sorted(((self.bound(u), u) for u in units), reverse=True)
        rest = sum(b for b, _ in bounds)
        scores, at = np.zeros(len(self.doc_ids), np.int64), 0
        while at < len(bounds) and rest >= max(least, 1):
            for t in bounds[at][1]:
                scores[self.docs[t]] += self.impacts[t]
            rest -= bounds[at][0]
            at += 1
            if len(scores) > BEST:
                least = max(least, int(np.partition(scores, -BEST)[-BEST]))
        found = np.flatnonzero(scores)
        for bound, unit in bounds[at:]:
            found = found[scores[found] + rest >= least]
            for t in unit:
                where = np.searchsorted(self.docs[t], found)
                has = where < len(self.docs[t])
                has[has] = self.docs[t][where[has]] == found[has]
                scores[found[has]] += self.impacts[t][where[has]]
            rest -= bound
        found = found[scores[found] >= max(least, 1)]
        return self.doc_ids[found], scores[found]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, docs, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        docs, size = docs + len(batch), size + len(batch.column("terms").flatten())
        if docs >= SEGMENT or size >= POSTINGS:
            yield pa.Table.from_batches(held)
            held, docs, size = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def best_of(found: DataFrame, weights: Weights, queries: list[np.ndarray]) -> DataFrame:
    """The ``BEST`` documents of every task for each query, as query number, ``doc_id`` and ``score``."""
    size = len(weights.weights)
    # A query's terms by weight: neighbours are about as rare, so that both matter to a pair.
    ordered = [q[np.argsort(-weights.weights[q], kind="stable")].tolist() for q in queries]
    units = [[tuple(q[k : k + 2]) for k in range(0, len(q), 2)] for q in ordered]
    pairs = {u for q in units for u in q if len(u) == 2}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in units]
        for table in _segments(batches):
            table = table.combine_chunks()
            lists = table.column("terms").combine_chunks()
            owner = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
            terms = lists.flatten().to_numpy()
            times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            impacts = weights.impacts(table.column("n").to_numpy()[owner], terms, times)
            segment = Segment(table.column("doc_id").to_numpy(), owner, terms, impacts, size, pairs)
            for k, (ids, scores) in enumerate(best):
                more, their = segment.search(units[k], int(scores[-1]) if len(scores) == BEST else 0)
                ids, scores = np.concatenate([ids, more]), np.concatenate([scores, their])
                top = np.lexsort((ids, -scores))[:BEST]
                best[k] = ids[top], scores[top]
        for k, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), k)), pa.array(ids), pa.array(scores)],
                                             ["query", "doc_id", "score"])

    return found.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(work, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each item.

    Items are searched for ``QUERIES`` at a time, over all documents. Those
    without a term or without a match have no row; equal items each have
    theirs. A document without an id counts in all statistics but isn't
    returned; repeated rows are documents of their own.
    """
    spark, out = docs.sparkSession, None
    rows = items.select("item_id", "text").toLocalIterator()
    while (block := [r for _, r in zip(range(QUERIES), rows)]) or out is None:
        vocabulary, queries = query_terms([r.text for r in block])
        path = work_dir(spark, "search-postings")
        postings(docs, vocabulary).write.parquet(path)
        found = spark.read.parquet(path)
        best = best_of(found, Weights(found, len(vocabulary)), queries)
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
        ids = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(block)],
                                    f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
