"""Score texts for toxicity: terms of a lexicon, misspelled ones too, in their context.

The lexicon is learned from labelled documents: words that several toxic ones
have and clean ones hardly ever, weighed by their odds. How many toxic
documents are needed doesn't grow with the sample, so a language with few of
them has its terms too. Terms are indexed with each of their letters left out,
which finds all of them within one edit of a word. Each hit is then judged by
the words around it: inside quotation marks it is reported speech, next to
further hits it is abuse. A logistic model judges the summed weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labels import held_out, training_sample
from .tables import in_small_batches, packed, read, unpacked
from .words import CASELESS, by_parts, run_hashes, runs, text_bytes

#: Labelled documents that the lexicon and the weights are learned from, at most.
SAMPLE = 20_000
#: Toxic documents that hold a term of the lexicon, and its log odds unless no clean document holds it, at least.
SUPPORT, LEAST_ODDS = 3, 3
#: Odds of toxic to clean documents from which a term has its full weight: several weaker ones are needed to flag a text.
FULL_ODDS = 20
#: Letters from which a term may be misspelled by one edit, and bytes of context on either side.
FUZZY_FROM, WINDOW = 5, 60
#: Words that a task keeps the nearest terms of.
REMEMBERED = 100_000
FEATURES = ("exact", "exact_quoted", "misspelled", "misspelled_quoted", "together")

_WORD = np.zeros(256, bool)
_WORD[list(range(48, 58)) + list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
#: Signs that stand for letters when they have letters on both sides.
_MASK = np.zeros(256, bool)
_MASK[list(b"*@$!")] = True
QUOTES = ('"', "“", "”", "«", "»", "„")


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """All terms and their weights (by the odds of toxic to clean, 1 at most), from ``text`` and ``label``."""
    spaced = F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ")
    words = sample.select("label", F.explode(F.array_distinct(F.split(spaced, " "))).alias("term"))
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = (words.where(F.length("term") > 0).groupBy("term")
              .agg(F.sum(F.col("label")).alias("t"), F.sum(1 - F.col("label")).alias("c")))
    odds = (F.col("t") + 0.5) / (F.col("c") + 0.5)
    telling = (F.col("c") == 0) | (F.log(odds * (clean + 1) / (toxic + 1)) > LEAST_ODDS)
    rows = (counts.where((F.col("t") >= SUPPORT) & telling)
            .select("term", F.least(odds / FULL_ODDS, F.lit(1.0)).alias("weight")).collect())
    return {r.term: r.weight for r in rows}


def _three(a, b, c):
    """Three bytes as a number below 65,536, equal ones as the same."""
    return ((a << 16 | b << 8 | c) * 40503 >> 8) & 0xFFFF


class Node:
    """A node of the trie: its children by letter, the term that ends here, and
    its grandchildren by their own letter alone, which is how a letter is skipped.
    Under the empty letter stand the children that end a term.
    """

    __slots__ = ("children", "skipped", "term")

    def __init__(self):
        self.children: dict[str, Node] = {}
        self.skipped: dict[str, list[Node]] = {}
        self.term: str | None = None


class Lexicon:
    """Terms, found by words within one edit of them; without ``weights`` all weigh 1."""

    def __init__(self, terms: list[str], weights: list[float] | None = None):
        self.weights = dict(zip(terms, weights or [1.0] * len(terms)))
        #: The root of all terms that may be misspelled.
        self.trie = Node()
        #: Two edits would be needed to change both the first and the last letters of a term: two
        #: and three letters if it has five, three and three if it has more; shorter ones aren't misspelled.
        self.heads, self.long_heads, self.tails = (np.zeros(1 << 16, bool) for _ in range(3))
        for term in terms:
            raw = np.frombuffer(term.encode(), np.uint8).astype(np.int64)
            if len(term) > FUZZY_FROM:
                self.long_heads[_three(*raw[:3])] = True
            elif len(raw) > 1:
                self.heads[raw[0] << 8 | raw[1]] = True
            if len(term) >= FUZZY_FROM:
                self.tails[_three(*raw[-3:])] = True
                self._add(term)
        sizes = [len(term.encode()) for term in terms] or [0]
        self.least, self.most = min(sizes) - 4, max(sizes) + 4
        self.known: dict[int, tuple[int, float]] = {}

    def _add(self, term: str) -> None:
        parent, node = None, self.trie
        for letter in term:
            if letter not in node.children:
                node.children[letter] = Node()
                if parent:
                    parent.skipped.setdefault(letter, []).append(node.children[letter])
            parent, node = node, node.children[letter]
        if node.term is None:
            node.term = term
            parent.skipped.setdefault("", []).append(node)

    def misspelled(self, word: str) -> list[str]:
        """Terms of the trie one edit from a word that is no term.

        The word's automaton has two rows of states: before the edit it follows
        the word down the trie, and at every letter it may move to the second
        row by leaving the letter out, replacing it or reading one more. From
        there it can only follow the rest of the word.
        """
        found, node = [], self.trie
        for at in range(len(word) + 1):
            after = word[at + 1 : at + 2]
            states = [(node, at + 1)] if at < len(word) else []
            states += [(below, at + 2) for below in node.skipped.get(after, ())] if at < len(word) else []
            states += [(below, at + 1) for below in node.skipped.get(word[at : at + 1], ())]
            for state, read in states:
                while read < len(word) and state:
                    state, read = state.children.get(word[read]), read + 1
                if state and state.term:
                    found.append(state.term)
            node = node.children.get(word[at]) if at < len(word) else None
            if not node:
                break
        return found

    def nearest(self, word: str) -> tuple[int, float]:
        """0 if the word is a term, 1 if it is one edit from a term that may be misspelled, else 2; and the term's weight.

        Of several terms one edit away, the one with the largest weight counts.
        """
        if word in self.weights:
            return 0, self.weights[word]
        near = self.misspelled(word)
        return (1, max(self.weights[term] for term in near)) if near else (2, 0.0)


def _quoted(data: bytes, at: int, to: int) -> bool:
    """Whether quotation marks stand on both sides of a hit, an odd number of them before it on its line."""
    before = data[max(0, at - WINDOW) : at].decode(errors="ignore").rpartition("\n")[2]
    after = data[to : to + WINDOW].decode(errors="ignore").partition("\n")[0]
    return sum(map(before.count, QUOTES)) % 2 == 1 and any(q in after for q in QUOTES)


def _features(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    data, offsets = text_bytes(pc.utf8_lower(texts))
    out = np.zeros((len(texts), len(FEATURES)))
    inside = _WORD[data]
    if len(data) > 2:
        inside[1:-1] |= _MASK[data[1:-1]] & inside[:-2] & inside[2:]
    at, to = runs(inside, offsets)
    size = to - at
    fits = (size >= lexicon.least) & (size <= lexicon.most)
    at, to = at[fits], to[fits]
    low = np.concatenate([data, [0, 0]]).astype(np.int64)
    fits = (lexicon.heads[low[at] << 8 | low[at + 1]] | lexicon.long_heads[_three(low[at], low[at + 1], low[at + 2])]
            | lexicon.tails[_three(low[to - 3], low[to - 2], low[to - 1])] | (to - at < 3))
    at, to = at[fits], to[fits]
    keys, first, which = np.unique(run_hashes(data, at, to, CASELESS), return_index=True, return_inverse=True)
    raw = data.tobytes()
    if len(lexicon.known) > REMEMBERED:
        lexicon.known.clear()
    edits, weights = np.empty(len(keys), np.int64), np.empty(len(keys))
    for k, key in enumerate(keys.tolist()):
        found = lexicon.known.get(key)
        if found is None:
            found = lexicon.known[key] = lexicon.nearest(raw[at[first[k]] : to[first[k]]].decode(errors="ignore"))
        edits[k], weights[k] = found
    edits, weights = (edits[which], weights[which]) if len(which) else (edits, weights)
    hits = np.flatnonzero(edits < 2)
    docs = np.searchsorted(offsets, at[hits], side="right") - 1
    last = (-1, -WINDOW)
    for hit, doc in zip(hits.tolist(), docs.tolist()):
        a, b = int(at[hit]), int(to[hit])
        start, end = int(offsets[doc]), int(offsets[doc + 1])
        quoted = _quoted(raw[max(start, a - WINDOW) : min(end, b + WINDOW)], min(a - start, WINDOW), min(a - start, WINDOW) + b - a)
        out[doc, 2 * edits[hit] + quoted] += weights[hit]
        out[doc, 4] += weights[hit] * (last[0] == doc and a - last[1] < WINDOW and not quoted)
        last = (doc, b)
    return pa.FixedSizeListArray.from_arrays(pa.array(np.log1p(out).ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))


def context_counts(text: Column, terms: dict[str, float]) -> Column:
    """Logarithms of the hits named in FEATURES, each with the weight of its term; all 0 for null and empty texts."""
    lexicon = Lexicon(list(terms), list(terms.values()))

    def count(texts: pa.Array) -> pa.Array:
        return by_parts(texts, lambda part: _features(part, lexicon))

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "array<double>")(text)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the last one its constant; Newton's steps with a small penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


class ToxicityModel:
    """A lexicon and the weights of what it finds; ``fit`` learns both."""

    def __init__(self, terms: dict[str, float], weights: list[float]):
        self.terms, self.weights = terms, weights

    @classmethod
    def fit(cls, sample: DataFrame) -> ToxicityModel:
        """Learn from ``text`` and ``label``, which must be bounded; where nothing can be learned no text counts as toxic."""
        terms = learn_lexicon(in_small_batches(sample))
        rows = sample.select("label", context_counts(F.col("text"), terms).alias("x")).collect() if terms else []
        if not rows:
            return cls(terms, [0.0] * len(FEATURES) + [-1.0])
        weights = _fit(np.array([r.x for r in rows]), np.array([r.label for r in rows], float))
        return cls(terms, weights.tolist())

    def score(self, docs: DataFrame) -> DataFrame:
        """Documents with ``score``, the probability that ``text`` is toxic.

        Null and empty texts have the score of a text without hits. Repeated
        rows stay, with the same score; a column ``score`` of the input is replaced.
        """
        rows = packed(in_small_batches(docs), x=context_counts(F.col("text"), self.terms))
        total = sum((F.col("x")[k] * w for k, w in enumerate(self.weights[:-1])), start=F.lit(self.weights[-1]))
        return unpacked(rows, docs.columns, score=1 / (1 + F.exp(-total)))


def fitted(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model learned from the labelled documents of a folder."""
    sample = training_sample(read(spark, folder, "documents"), read(spark, folder, "labels"), "toxic", SAMPLE)
    sample = sample.persist()
    model = ToxicityModel.fit(sample)
    sample.unpersist()
    return model


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return fitted(spark, folder).score(docs).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
