"""Connected components, in one task and over many."""

from __future__ import annotations

import random

import pytest

from rankscope.llm import components as parts


def _least_reachable(links):
    least = {v: v for link in links for v in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {v: r for v, r in least.items() if v != r}


@pytest.mark.parametrize("rows_per_task", [7, 1 << 18])
def test_every_vertex_gets_the_least_it_reaches(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(3)
    links = [(i + 1, i) for i in range(100, 130)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    links += [(5, 5), (400, 401), (401, 400), (400, 401)]
    found = parts.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.vertex for r in found})
    assert {r.vertex: r.root for r in found} == _least_reachable(links)


def test_no_links_give_no_rows(spark):
    assert parts.components(spark.createDataFrame([], "a long, b long")).count() == 0
