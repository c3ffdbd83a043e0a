"""Decontamination, mixing and the handling of odd rows, over small made-up tables."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest

from rankscope.llm import decontamination, mixing

ITEM = ("A train leaves the old station of Paris at 9 o'clock and covers 120 km before it meets the slow "
        "freight train that left 45 minutes earlier; how fast did both of them go")


def test_items_are_found_under_other_numbers_and_names(spark):
    docs = [(1, f"Some words before. {ITEM}. And some after."),
            (2, ITEM.replace("Paris", "Lyon").replace("9", "7").replace("120", "310")),
            (3, "A train leaves the old station, which nobody would call a benchmark item at all, whatever it says."),
            (4, None), (5, ""), (1, f"Some words before. {ITEM}. And some after.")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contamination(df, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert sorted(r.doc_id for r in decontamination.decontaminate(df, items).collect()) == [3, 4, 5]
    assert decontamination.decontaminate(df, items.limit(0)).count() == len(docs)


REPEATED = ("the shop sells apples to Anna and pears to Bert before noon, then Anna pays for the apples while Bert "
            "carries his pears home in a basket")


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.001}, {"big": 9.5} | {f"s{k}": 1.0 for k in range(19)},
    {"big": 99.5} | {f"s{k}": 1.0 + k % 7 / 10 for k in range(199)}], ids=["four", "twenty", "two-hundred"])
def test_no_source_is_a_block_off_its_share(weights):
    total, seen = sum(weights.values()), Counter()
    names, order = mixing.schedule(weights, {s: int(40_000 * w / total) + 2 for s, w in weights.items()})
    for at, k in enumerate(order[:40_000].tolist(), 1):
        seen[names[k]] += 1
        if at % 97 == 0 or at < 2000:
            assert all(abs(seen[s] - at * w / total) < 1 + 1e-9 for s, w in weights.items())


def test_sources_that_run_out_leave_their_share_to_the_others():
    names, order = mixing.schedule({"a": 1.0, "b": 2.0, "c": 1.0}, {"a": 300, "b": 30, "c": 300, "new": 2})
    assert Counter(names[k] for k in order) == {"a": 300, "b": 30, "c": 300, "new": 2}
    assert abs(Counter(order[:400].tolist())[0] - Counter(order[:400].tolist())[2]) <= 3


def test_mix_gives_each_document_its_own_place(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 10 < 7, 'big', if(id % 10 < 9, 'mid', null)) AS source")
    rows = mixing.mix(docs, {"big": 1.0, "mid": 1.0}, block_rows=10).collect()
    assert len({(r.slot, r.place, r.source) for r in rows}) == len(rows) == 5000
