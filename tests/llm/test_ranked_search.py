"""Ranked search against scores worked out for every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rankscope.llm import ranked_search
from tests.llm.plain import lower

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def best(docs: list[tuple], items: list[tuple], k: int = 10) -> set[tuple]:
    counted = [(i, Counter(TERM.findall(lower(t or "")))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    docs_n, terms_n = len(counted), sum(n for _, _, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 10 + 90 * n * docs_n // terms_n
            score = sum(math.floor(1000 * math.log((2 * docs_n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall(lower(text or ""))) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def rows(found) -> set[tuple]:
    listed = found.collect()
    assert len(listed) == len({(r.item_id, r.rank) for r in listed})
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in listed}


def test_queries_in_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 2)
    docs, items = [(1, "a b"), (2, "b c c")], [(k, t) for k, t in enumerate(["a", "b", "c", "a c", "d"])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert rows(ranked_search.search(df, asked)) == best(docs, items)
    assert ranked_search.search(df.limit(0), asked).count() == ranked_search.search(df, asked.limit(0)).count() == 0


def test_pairs_bound_scores_tighter_than_terms():
    owner, terms = np.array([0, 1, 1, 2]), np.array([0, 0, 1, 1])
    segment = ranked_search.Segment(np.array([7, 8, 9]), owner, terms, np.array([90, 10, 20, 80]), 2, {(0, 1)})
    assert segment.bound((0, 1)) == 90 < segment.bound((0,)) + segment.bound((1,)) == 170
    assert segment.search([(0, 1)], 91)[0].tolist() == [] and sorted(segment.search([(0, 1)], 80)[0].tolist()) == [7, 9]
